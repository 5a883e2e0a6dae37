"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero
from dialyield.operators.attempts import deduplicate_attempts
from dialyield.operators.bucket_counts import AGE, SEGMENT, expand_segments, lead_age
from dialyield.operators.skew import get_shuffle_partitions
from dialyield.settings import Rollup

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this size overcounts by at most 0.05% of its rows.
_TRACKED_LEADS = 4096

_SKETCH_COLUMNS = ("dialled", "connected")


def build_lead_sketches(attempts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Build HLL sketches of ``dialled`` and ``connected`` leads per group, ignoring duplicates."""
    connected_lead = F.when(F.col("is_connect") == 1, F.col("id_lead"))
    return attempts.groupBy(*group_cols).agg(
        F.hll_sketch_agg("id_lead", _REGISTER_BITS).alias("dialled"),
        F.hll_sketch_agg(connected_lead, _REGISTER_BITS).alias("connected"),
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return or_zero(F.hll_sketch_estimate(sketch))


def estimate_age_reach(
    facts: DataFrame, rollups: Sequence[Rollup], zone: str
) -> DataFrame:
    """Estimate distinct leads per segment and lead age, merging product sketches for rollups."""
    product_sketches = build_lead_sketches(facts, SEGMENT, lead_age(zone))
    merged = (
        expand_segments(product_sketches, rollups)
        .groupBy(SEGMENT, AGE)
        .agg(*(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS))
    )
    segment_sketch = F.hll_union_agg("dialled").over(Window.partitionBy(SEGMENT))
    return merged.select(
        SEGMENT,
        AGE,
        *(
            _estimate_distinct_count(name).alias(f"leads_{name}")
            for name in _SKETCH_COLUMNS
        ),
        _estimate_distinct_count(segment_sketch).alias("segment_leads"),
    )


def estimate_reach_between(
    daily_sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct leads per product over an inclusive date range."""
    return (
        daily_sketches.filter(F.col("call_date").between(start, end))
        .groupBy("macro_product")
        .agg(
            *(
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            )
        )
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Estimate distinct leads per product over rolling windows that end on each day."""
    window = Window.partitionBy("macro_product").orderBy(F.unix_date("call_date"))
    estimates = [
        _estimate_distinct_count(
            F.hll_union_agg(name).over(window.rangeBetween(1 - days, 0))
        ).alias(f"{name}_{days}d")
        for days in periods
        for name in _SKETCH_COLUMNS
    ]
    # The rows are few but expensive to process, so they must not be coalesced into one partition.
    repartitioned = daily_sketches.repartition(
        get_shuffle_partitions(daily_sketches.sparkSession), "macro_product"
    )
    return repartitioned.select("macro_product", "call_date", *estimates)


def estimate_handle_time_quantiles(
    attempts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of handle time per campaign and outcome."""
    outcome = (
        F.when(F.col("is_connect") == 1, "connect")
        .when(F.col("is_alo") == 1, "answered")
        .otherwise("other")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = (
        deduplicate_attempts(
            attempts, "id_campaign", "is_connect", "is_alo", "handle_seconds"
        )
        .groupBy("id_campaign", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("attempts"),
            F.percentile_approx(
                "handle_seconds", probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    percentile_cols = {
        f"p{p}_seconds": F.get("quantiles", i) for i, p in enumerate(percentiles)
    }
    return aggregated.withColumns(percentile_cols).drop("quantiles")


def find_overdialled_leads(
    attempts: DataFrame, min_percent: float, min_attempts: int
) -> DataFrame:
    """Find leads that account for at least ``min_percent`` of a campaign's daily attempts.

    The sketch never undercounts, so there are no false negatives, but leads just below the
    threshold may be included.
    """
    if min_percent < 0.1:
        raise ValueError("Shares below 0.1% are within the error of the sketch")
    # At most this many leads can reach the threshold, even if each is overcounted by half of it.
    top_k = int(200 / min_percent) + 1
    top_leads = F.call_function(
        "approx_top_k", F.col("id_lead"), F.lit(top_k), F.lit(_TRACKED_LEADS)
    )
    daily_keys = ["id_campaign", "call_date"]
    daily = (
        deduplicate_attempts(attempts.dropna(subset="id_lead"), *daily_keys, "id_lead")
        .groupBy(*daily_keys)
        .agg(top_leads.alias("frequent"), F.count("*").alias("day_attempts"))
    )
    lead_cols = F.inline("frequent").alias("id_lead", "lead_attempts")
    lead_attempts = F.col("lead_attempts")
    is_overdialled = (lead_attempts >= min_attempts) & (
        lead_attempts * 100 >= F.col("day_attempts") * min_percent
    )
    return daily.select(*daily_keys, lead_cols, "day_attempts").filter(is_overdialled)
