"""Tests that check jobs against hand-computed results for a small synthetic call centre."""

from dataclasses import replace
from datetime import date

import pytest

from dialyield.operators import elasticity
from dialyield.plans import reports, staffing
from dialyield.settings import DEFAULTS, CurveRules
from dialyield.sources.inputs import literal_table
from tests.awkward_tables import CAMPAIGNS
from tests.support import make_dial, parse_local_time, to_sorted_tuples, write_tables

A = "Core_Product_A"
# Connect curve: 2 of 5 leads connect at attempt 1, 1 of 2 at attempt 2, and 0 of 1 at attempt 3.
# Relative to a 40% baseline, the scores are 100, 125 * sqrt(0.4) = 79.06 and 0.
SETTINGS = replace(DEFAULTS, curves=CurveRules(rollups=(), min_leads=5))
# Lead ID, day of October, agent ID, and whether the dial connected.
DIALS = [
    (1, 1, 1, True),
    (2, 1, 2, True),
    (3, 1, 1, False),
    (3, 2, 1, True),
    (4, 1, 1, False),
    (4, 2, 1, False),
    (4, 6, 1, False),
    (5, 6, 2, False),
]
# Lead ID, day of October, and converting user ID.
OPPORTUNITIES = [(1, 3, 10), (2, 5, 10), (4, 5, 20)]


def october(day):
    return date(2025, 10, day)


def write_call_centre_tables(folder, extra_dials=()):
    def make_funnel_event(lead, step, step_date, **extra_fields):
        loaded_at = parse_local_time("2025-10-10")
        return {
            "sk_lead": lead,
            "cd_funnel_step": step,
            "step_date": step_date,
            "ts_loaded": loaded_at,
        } | extra_fields

    return write_tables(
        folder,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[*extra_dials]
        + [
            make_dial(
                dial_id,
                f"{october(day)} 10:00",
                id_lead=lead,
                id_agent=agent,
                id_disposition=1 + connected,
            )
            for dial_id, (lead, day, agent, connected) in enumerate(DIALS)
        ],
        mailing=[
            (lead, 1, "list", parse_local_time("2025-10-01 09:00"))
            for lead in range(1, 7)
        ],
        obt_supply=[
            *(
                make_funnel_event(lead, "lead", october(1), company_report_origin="ads")
                for lead in (1, 3)
            ),
            *(
                make_funnel_event(
                    lead, "opportunity", october(day), sk_user_conversion=user
                )
                for lead, day, user in OPPORTUNITIES
            ),
        ],
        dialer_users=[
            (1, "Ana", "ana", "Ana@floor.example"),
            (2, "Bo", "bo", "bo@floor.example"),
        ],
        dim_user=[
            (10, "ANA@floor.example"),
            (11, "ana@floor.example"),
            (20, "bo@floor.example"),
        ],
        analyst_rate_sheet=[
            {
                "email": email,
                "c2o_price_90d": price_rate,
                "c2o_indicaai_90d": indicaai_rate,
                "c2o_owner_90d": price_rate,
            }
            for email, price_rate, indicaai_rate in [
                ("a", "10", "30"),
                ("b", "20", "150"),
                ("c", "15", "12,5"),
            ]
        ],
    )


@pytest.fixture(scope="module")
def centre(tmp_path_factory):
    return write_call_centre_tables(tmp_path_factory.mktemp("centre"))


def test_forecast_backtest(spark, tmp_path):
    # One of Ana's two connects converted, but only the unconverted one falls in November's
    # 30-day lookback window.
    source = write_call_centre_tables(
        tmp_path, [make_dial(50, "2025-11-03 10:00", id_lead=5, id_disposition=2)]
    )
    expected_forecast = pytest.approx(0.6 * 0.5 * 0.85)
    assert to_sorted_tuples(staffing.forecast_backtest(spark, source)) == [
        (A, october(1), 2, 2, 3, 0.0, 2, 2.0),
        (A, date(2025, 11, 1), 1, 0, 1, expected_forecast, 0, expected_forecast),
    ]


def test_import_to_first_dial(spark, centre):
    assert to_sorted_tuples(reports.import_to_first_dial(spark, centre)) == [
        (1, october(1), 6, 1, 4, 3600.0)
    ]


def test_opportunity_last_touch(spark, centre):
    assert to_sorted_tuples(reports.opportunity_last_touch(spark, centre)) == [
        (1, 10, october(3), 1, 0, A, "ana@floor.example", 2),
        (2, 10, october(5), 1, 1, A, "bo@floor.example", 4),
        (4, 20, october(5), 2, None, None, None, None),
    ]


def test_converter_credit(spark, centre):
    assert to_sorted_tuples(reports.converter_credit(spark, centre)) == [
        ("ana@floor.example", 11, 2, 1, 1, 0),
        ("bo@floor.example", 20, 1, 0, 0, 1),
    ]


def test_time_to_opportunity(spark, centre):
    assert [
        row[1:] for row in to_sorted_tuples(reports.time_to_opportunity(spark, centre))
    ] == [
        (2, 5, 1, 0, pytest.approx(0.2)),
        (4, 4, 2, 0, pytest.approx(0.6)),
        (96, 2, 0, 1, pytest.approx(0.6)),
        (101, 1, 0, 1, pytest.approx(0.6)),
    ]


def test_missing_rate_estimates(spark, centre):
    assert to_sorted_tuples(staffing.missing_rate_estimates(spark, centre)) == [
        ("c", A, pytest.approx(90))
    ]


def test_rate_sheet_audit(spark, centre):
    audit_df = staffing.rate_sheet_audit(spark, centre).filter(
        "rate_column LIKE 'c2o_indicaai%'"
    )
    assert to_sorted_tuples(audit_df) == [
        ("c2o_indicaai_30d", "blank", 3, None),
        ("c2o_indicaai_90d", "out_of_range", 1, "150"),
        ("c2o_indicaai_90d", "unreadable", 1, "12,5"),
        ("c2o_indicaai_90d", "usable", 1, "30"),
    ]


def test_elasticity_gap(spark):
    matrix_rows = [
        ("wide", "Q1", 10, 5),
        ("wide", "q2", 30, 7),
        ("wide", "Q4", 10, 1),
        ("wide", "trainee", 5, 5),
        ("flat", "Q1", 10, 1),
        ("flat", "Q3", 20, 2),
        ("one-sided", "Q1", 4, 1),
    ]
    schema = "planning_cluster_obt string, quartil_analista string, vol_conectadas long, vol_opps long"
    assert to_sorted_tuples(
        elasticity.elasticity_gap(literal_table(spark, matrix_rows, schema))
    ) == [
        ("flat", 10.0, 10.0, 0.0, False, 2),
        ("one-sided", 25.0, None, None, None, None),
        ("wide", 30.0, 10.0, 20.0, True, 1),
    ]


def test_elasticity_gap_ranks_segments_across_range_partitions(spark, as_if_large):
    """Rank 400 segments, with two tied at each gap from 0 to 199."""
    matrix_df = spark.range(400).selectExpr(
        "string(id) AS planning_cluster_obt",
        "100L AS vol_conectadas",
        "stack(2, 'Q1', id div 2, 'Q4', 0L) AS (quartil_analista, vol_opps)",
    )
    assert to_sorted_tuples(
        elasticity.elasticity_gap(matrix_df), "gap_pp", "is_elastic", "priority"
    ) == [(n // 2, n >= 200, 200 - n // 2) for n in range(400)]
