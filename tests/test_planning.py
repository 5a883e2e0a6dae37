"""Tests for elasticity-based staffing and joint optimization of seats and attempt limits."""

import itertools

import numpy as np
import pytest
from dialyield.plans import staffing
from tests.awkward_tables import CAMPAIGNS
from tests.support import make_dial, to_sorted_tuples, write_tables


def max_reach_for_budget(steps, dial_budget):
    """Return the maximum reach per lead for a dial budget, interpolating any two attempt limits."""
    dials, reach = np.array(
        [(0, 0), *((step["dials"], step["reach"]) for step in steps)]
    ).T
    within_budget = dials <= dial_budget
    over_budget = dials > dial_budget
    weight = (dial_budget - dials[within_budget, None]) / (
        dials[over_budget] - dials[within_budget, None]
    )
    interpolated = reach[within_budget, None] + weight * (
        reach[over_budget] - reach[within_budget, None]
    )
    return interpolated.max(initial=reach[within_budget].max())


def test_joint_staffing_allows_high_limits_and_retains_products_without_dials(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[
            make_dial(
                100 * lead + n,
                "2025-10-01 10:00",
                id_lead=lead,
                id_disposition=1 + (n == 40),
            )
            for lead in range(5)
            for n in range(1, 61)
        ],
        capacity_plan=[
            (1, "morning", f"Core_Product_{letter}", 1, 100.0, 20.0, 0.1, None)
            for letter in "AC"
        ],
        shift_roster=[(1, "morning", email) for email in "xy"],
        analyst_rate_sheet=[
            {"email": email, "c2o_indicaai_90d": "10"} for email in "xy"
        ],
    )
    result = staffing.joint_cutoff_staffing(spark, source)
    assert to_sorted_tuples(
        result, "macro_product", "seats", "attempt_limit", "leads_reached"
    ) == [
        ("Core_Product_A", 2, 40, 100.0),
        ("Core_Product_C", 0, 0, 0.0),
    ]
