"""Staffing plans beyond a single allocation: seats by elasticity, and seats with attempt limits."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero, rounded_quotient
from dialyield.operators.allocation import NOT_ALLOCATED
from dialyield.operators.bucket_counts import DEPTH
from dialyield.operators.capacity import SITE_SHIFT, staffed_plan_rows
from dialyield.operators.elasticity import (
    BOTTOM,
    TOP,
    elasticity_gap,
    classify_skill_half,
)
from dialyield.operators.skew import (
    HotKeySplit,
    explode_range,
    skew_join,
    with_running_total,
)
from dialyield.operators.tiers import FUNNEL_SEGMENT, HISTORIC_QUADRANT
from dialyield.operators.valuation import blend_rates
from dialyield.settings import Product, Staffing
from dialyield.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-6  # As a fraction of one attempt


def count_peak_seats(plan: DataFrame, products: Sequence[Product]) -> int:
    """Return the company's total seats, summing the largest shift at each site."""
    shift_seats = (
        staffed_plan_rows(plan, products)
        .groupBy(*SITE_SHIFT)
        .agg(F.sum("hcs_totais").alias("seats"))
    )
    site_peaks = shift_seats.groupBy("id_site").agg(F.max("seats").alias("seats"))
    return site_peaks.agg(or_zero(F.sum("seats"))).first()[0]


def rank_analysts(analyst_sheet: DataFrame, staffing: Staffing) -> DataFrame:
    """Rank analysts by skill half (top first), then by descending mean blended rate."""
    mean_rate = sum(F.col(p.rate_column) for p in staffing.products) / len(
        staffing.products
    )
    skill_half = F.coalesce(classify_skill_half(HISTORIC_QUADRANT), F.lit(BOTTOM))
    analysts = blend_rates(analyst_sheet, staffing).select(
        "email", skill_half.alias("skill_half"), mean_rate.alias("blended_rate")
    )
    sort_keys = [F.col("skill_half") != TOP, 0 - F.col("blended_rate"), F.col("email")]
    return with_running_total(
        materialize(analysts, "analyst-skill"), sort_keys, F.lit(1), "skill_rank"
    )


def allocate_seats_by_elasticity(
    analysts: DataFrame, matrix: DataFrame, seats: int
) -> DataFrame:
    """Assign the top ``seats`` analysts to funnel segments, highest ranked to most elastic.

    Each segment gets seats in proportion to its connects, so all of them stay staffed. Segments
    are filled in descending order of elasticity gap, treating a null gap as zero. For these head
    counts, this maximises the total gap assigned to top-half analysts.
    """
    matrix = materialize(matrix, "elasticity-matrix")
    workload = matrix.groupBy(FUNNEL_SEGMENT).agg(
        F.sum("vol_conectadas").alias("connects")
    )
    total_connects = F.lit(workload.agg(or_zero(F.sum("connects"))).first()[0])
    segments = materialize(
        elasticity_gap(matrix).join(workload, FUNNEL_SEGMENT), "segments"
    )
    sort_keys = [0 - or_zero("gap_pp"), F.col(FUNNEL_SEGMENT)]
    cumulative_connects = F.col("through")
    segments = with_running_total(
        segments, sort_keys, F.col("connects"), "through"
    ).withColumns(
        {
            "first": rounded_quotient(
                (cumulative_connects - F.col("connects")) * seats, total_connects
            )
            + 1,
            "last": rounded_quotient(cumulative_connects * seats, total_connects),
        }
    )
    staffed_segments = segments.where(F.col("first") <= F.col("last"))
    staffed_segments = staffed_segments.withColumn(
        "segment_seats", F.col("last") - F.col("first") + 1
    )
    ranked_seats = explode_range(
        staffed_segments, F.col("first"), F.col("last"), "skill_rank"
    )
    return analysts.join(ranked_seats.hint("merge"), "skill_rank", "left").select(
        "email",
        "skill_rank",
        "skill_half",
        "blended_rate",
        F.coalesce(FUNNEL_SEGMENT, F.lit(NOT_ALLOCATED)).alias("allocated_segment"),
        "priority",
        "gap_pp",
        "is_elastic",
        "segment_seats",
    )


def optimize_limits_and_seats(
    facts: DataFrame, plan: DataFrame, rostered_analysts: DataFrame, staffing: Staffing
) -> DataFrame:
    """Jointly optimise each product's seats and attempt limit for every site and shift.

    The unique, numbered ``facts`` give the cost in dials and the yield in reached leads of each
    limit, up to the highest observed attempt number. The plan gives the lead volume and dials per
    seat, so each extra seat allows more attempts per lead, with diminishing returns. Reached leads
    convert at the mean rate of the shift's analysts. Seats are filled greedily by marginal value,
    capped by both the shift's seats and its analysts. A product that never reached a lead keeps
    its row, but its seats are released to other products.
    """
    rate_entries = [
        x for p in staffing.products for x in (F.lit(p.name), F.avg(p.rate_column))
    ]
    teams = (
        blend_rates(rostered_analysts, staffing)
        .groupBy(*SITE_SHIFT)
        .agg(F.count("*").alias("analysts"), F.create_map(*rate_entries).alias("rates"))
    )
    attempt_yields = materialize(_compute_attempt_yields(facts), "attempt-yields")
    products = (
        skew_join(
            staffed_plan_rows(plan, staffing.products),
            attempt_yields.drop("runs"),
            ["macro_product"],
        )
        .join(teams, SITE_SHIFT, "left")
        .withColumns(
            {
                "steps": F.coalesce("steps", F.array()),
                "workforce": F.least(
                    or_zero("analysts"),
                    F.sum("hcs_totais").over(Window.partitionBy(*SITE_SHIFT)),
                ),
                "rate": or_zero(F.try_element_at("rates", "macro_product"))
                * staffing.penalty,
                "seat_dials": F.col("spin_medio") / F.col("hcs_totais"),
            }
        )
    )
    products = materialize(products, "shift-products")
    max_dials_per_lead = or_zero(F.array_max("steps.dials_through"))

    def dials_per_lead(seats: Column) -> Column:
        return F.least(seats * F.col("seat_dials"), max_dials_per_lead)

    def leads_reached(seats: Column) -> Column:
        def add_step_reach(acc: Column, step: Column) -> Column:
            step_dials = (
                F.least(dials_per_lead(seats), step.dials_through) - step.dials_before
            )
            return acc + step.reach_per_dial * F.greatest(step_dials, F.lit(0.0))

        return F.col("topo_leads") * F.aggregate("steps", F.lit(0.0), add_step_reach)

    seat = F.col("seat")
    max_seats = F.least(
        "workforce", or_zero(F.ceil(F.try_divide(max_dials_per_lead, "seat_dials")))
    )
    candidates = explode_range(
        products.where(max_seats > 0), F.lit(1), max_seats, "seat"
    ).select(
        *SITE_SHIFT,
        "macro_product",
        seat,
        "workforce",
        ((leads_reached(seat - 1) - leads_reached(seat)) * F.col("rate")).alias(
            "loss_if_empty"
        ),
    )
    candidates = materialize(
        candidates.where(F.col("loss_if_empty") < 0), "seat-values"
    )
    split = HotKeySplit.search(
        candidates, SITE_SHIFT, ["loss_if_empty", "macro_product", "seat"]
    )
    seat_counts = (
        split.sum_before(split.spread(candidates), {"better_seats": F.lit(1)})
        .where(F.col("better_seats") < F.col("workforce"))
        .groupBy(*SITE_SHIFT, "macro_product")
        .count()
    )
    seats = or_zero("count")
    last_run = F.array_max(
        F.filter("runs", lambda run: run.dials_before < dials_per_lead(seats))
    )
    attempts_in_run = F.ceil(
        (dials_per_lead(seats) - last_run.dials_before) / last_run.dials_each
        - _ROUNDING_TOLERANCE
    )
    allocations = products.join(seat_counts, [*SITE_SHIFT, "macro_product"], "left")
    return skew_join(
        allocations, attempt_yields.drop("steps"), ["macro_product"], like=products
    ).select(
        *SITE_SHIFT,
        "macro_product",
        F.col("hcs_totais").alias("planned_seats"),
        seats.cast("int").alias("seats"),
        or_zero(last_run.depth_before + attempts_in_run)
        .cast("int")
        .alias("attempt_limit"),
        dials_per_lead(seats).alias("dials_per_lead"),
        leads_reached(seats).alias("leads_reached"),
        (leads_reached(seats) * F.col("rate")).alias("opps_expected"),
    )


def _compute_attempt_yields(facts: DataFrame) -> DataFrame:
    """Compute each product's per-lead cost (``runs``) and yield (``steps``) of further attempts.

    Only attempt numbers at which a lead's history ends or first connects matter; those in between
    are pooled losslessly. Having k such numbers requires at least k * k / 4 dials, which bounds
    the size of each product's group.
    """
    first_connect_depth = F.min(F.when(F.col("is_connect") == 1, F.col(DEPTH)))
    lead_histories = facts.groupBy("macro_product", "id_lead").agg(
        F.max(DEPTH).alias("ended"), first_connect_depth.alias("reached")
    )
    events = lead_histories.unpivot(
        "macro_product", ["ended", "reached"], "event", "depth"
    ).dropna()
    counts = events.groupBy("macro_product", "depth").agg(
        *(
            F.count_if(F.col("event") == event).alias(event)
            for event in ("ended", "reached")
        )
    )
    return counts.groupBy("macro_product").applyInPandas(
        _fit_isotonic_yields,
        "macro_product string, "
        "runs array<struct<dials_before: double, dials_each: double, depth_before: long>>, "
        "steps array<struct<dials_before: double, dials_through: double, reach_per_dial: double>>",
    )


def _fit_isotonic_yields(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent steps until yield is non-increasing in depth (isotonic regression).

    This keeps noise at sparse, high attempt numbers from attracting seats, and makes greedy seat
    allocation optimal.
    """
    depth, ended, reached = (
        counts.sort_values("depth")[["depth", "ended", "reached"]].to_numpy().T
    )
    total_leads = ended.sum()
    dialled = ended[::-1].cumsum()[::-1]
    cum_dials = (
        np.append(0, (dialled * np.diff(depth, prepend=0)).cumsum()) / total_leads
    )
    cum_reach = np.append(0, reached.cumsum()) / total_leads

    def slope(start: int, end: int) -> float:
        return (cum_reach[end] - cum_reach[start]) / (cum_dials[end] - cum_dials[start])

    breakpoints = [0]
    for point in np.flatnonzero(reached) + 1:
        while len(breakpoints) > 1 and slope(*breakpoints[-2:]) <= slope(
            breakpoints[-1], point
        ):
            breakpoints.pop()
        breakpoints.append(point)
    runs = [
        {
            "dials_before": dials_before,
            "dials_each": lead_count / total_leads,
            "depth_before": depth_before,
        }
        for dials_before, lead_count, depth_before in zip(
            cum_dials, dialled, [0, *depth]
        )
    ]
    steps = [
        {
            "dials_before": cum_dials[a],
            "dials_through": cum_dials[b],
            "reach_per_dial": slope(a, b),
        }
        for a, b in zip(breakpoints, breakpoints[1:])
    ]
    return pd.DataFrame([{"macro_product": key[0], "runs": runs, "steps": steps}])
