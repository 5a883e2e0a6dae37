"""Elasticity: how much a funnel segment's conversion rate depends on analyst skill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.calls import grade_matches
from dialyield.functions.numeric import or_zero, percent, round_half_even, sum_if
from dialyield.operators.facts import get_row_weight
from dialyield.operators.skew import exact_median, skew_join, with_running_total
from dialyield.operators.tiers import (
    FUNNEL_SEGMENT,
    HISTORIC_QUADRANT,
    RECENT_QUADRANT,
    TIER,
)
from dialyield.sources.scratch import materialize
from dialyield.validation import require_columns

TOP, BOTTOM = "top", "bottom"

_REQUIRED_COLUMNS = (
    "id_lead",
    "is_connect",
    "is_opp",
    FUNNEL_SEGMENT,
    TIER,
    HISTORIC_QUADRANT,
    RECENT_QUADRANT,
)


def classify_skill_half(grade_column: str) -> Column:
    """Return ``top`` for grades Q1 and Q2, ``bottom`` for Q3 and Q4, and null otherwise."""
    return F.when(grade_matches(grade_column, "Q1|Q2"), TOP).when(
        grade_matches(grade_column, "Q3|Q4"), BOTTOM
    )


def elasticity_matrix(labelled_attempts: DataFrame) -> DataFrame:
    """Aggregate leads, connects and opportunities by segment, tier and 90-day quadrant.

    ``c2o_pct`` is the connect-to-opportunity rate. It can exceed 100 because every attempt before
    an opportunity counts as an opportunity, whether or not it connected. Attempts with a null in
    any of the three grouping columns are dropped.
    """
    require_columns(
        labelled_attempts, _REQUIRED_COLUMNS, "The table of labelled attempts"
    )
    weight = get_row_weight(labelled_attempts)
    cells = (
        labelled_attempts.dropna(subset=[FUNNEL_SEGMENT, TIER, HISTORIC_QUADRANT])
        .groupBy(
            FUNNEL_SEGMENT, TIER, F.col(HISTORIC_QUADRANT).alias("quartil_analista")
        )
        .agg(
            F.count_distinct("id_lead").alias("vol_leads"),
            F.sum(weight * F.col("is_connect")).alias("vol_conectadas"),
            F.sum(weight * F.col("is_opp")).alias("vol_opps"),
        )
    )
    conversion_rate = round_half_even(percent("vol_opps", "vol_conectadas"), 2)
    return cells.withColumn("c2o_pct", or_zero(conversion_rate))


def elasticity_gap(matrix: DataFrame, threshold_pp: float | None = None) -> DataFrame:
    """Compute each segment's conversion rate gap between top-half and bottom-half analysts.

    The gap is in percentage points. A segment is elastic if its gap exceeds ``threshold_pp``, which
    defaults to the median gap. ``priority`` is the dense rank of the gap in descending order.
    """
    skill_half = classify_skill_half("quartil_analista")
    rates = [
        percent(
            sum_if(skill_half == half, "vol_opps"),
            sum_if(skill_half == half, "vol_conectadas"),
        ).alias(f"{half}_c2o_pct")
        for half in (TOP, BOTTOM)
    ]
    gaps = (
        matrix.groupBy(FUNNEL_SEGMENT)
        .agg(*rates)
        .withColumn(
            "gap_pp", F.round(F.col("top_c2o_pct") - F.col("bottom_c2o_pct"), 6)
        )
    )
    gaps = materialize(gaps, "elasticity-gaps")
    gap = F.col("gap_pp")
    gap_counts = gaps.filter(gap.isNotNull()).groupBy(gap).count()
    gap_counts = materialize(gap_counts.withColumn("all", F.lit(0)), "gap-levels")
    if threshold_pp is None:
        median_gap = exact_median(gap_counts, ["all"], "gap_pp", "count")
        threshold_pp = median_gap.agg(F.max("median")).first()[0]
    gap_ranks = with_running_total(gap_counts, [0 - gap], F.lit(1), "priority")
    return skew_join(gaps, materialize(gap_ranks, "gap-ranks"), ["gap_pp"]).select(
        *gaps.columns,
        (gap > threshold_pp).alias("is_elastic"),
        F.col("priority").cast("int"),
    )
