"""Operational reports on the dial log. All take prepared attempts and count each dial once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.calls import normalised_route
from dialyield.functions.local_time import MICROS, micros_between
from dialyield.functions.numeric import flag, or_zero, percent
from dialyield.operators.attempts import (
    DIAL_ORDER,
    count_attempts,
    deduplicate_attempts,
)
from dialyield.operators.skew import HotKeySplit

# Campaign report grains from coarsest to finest, and the grouping key each finer grain adds.
_GRAINS = ("total", "product", "campaign", "day")
_GRAIN_KEYS = ("macro_product", "id_campaign", "call_date")


def kpi_rollup(attempts: DataFrame) -> DataFrame:
    """Roll up dials, distinct leads and agents, outcomes and handle time to every grain."""
    dials = deduplicate_attempts(
        attempts, *_GRAIN_KEYS, "is_alo", "is_connect", "handle_seconds"
    )
    daily = dials.groupBy(*_GRAIN_KEYS).agg(
        F.count("*").alias("attempts"),
        F.sum("is_alo").alias("answered"),
        F.sum("is_connect").alias("connects"),
        F.sum("handle_seconds").alias("handle_seconds"),
    )
    for id_col in ("id_lead", "id_agent"):
        daily = daily.unionByName(
            _count_first_occurrences(attempts, id_col), allowMissingColumns=True
        )
    level = len(_GRAIN_KEYS) - F.bit_count(F.grouping_id())

    def count_distinct(id_col: str) -> Column:
        return or_zero(
            F.get(F.array(*(F.sum(f"{id_col}_{grain}") for grain in _GRAINS)), level)
        )

    report = daily.rollup(*_GRAIN_KEYS).agg(
        F.get(F.lit(list(_GRAINS)), level).alias("grain"),
        F.sum("attempts").alias("attempts"),
        count_distinct("id_lead").alias("leads"),
        count_distinct("id_agent").alias("agents"),
        *(
            F.sum(name).alias(name)
            for name in ("answered", "connects", "handle_seconds")
        ),
    )
    return report.select("grain", *(name for name in report.columns if name != "grain"))


def _count_first_occurrences(attempts: DataFrame, id_col: str) -> DataFrame:
    """Count first occurrences of ``id_col`` values at each grain, per campaign and day.

    Unlike distinct counts these are additive, so the rollup doesn't replicate the log per grain.
    Each window partition has at most one row per campaign and day.
    """
    deduped = attempts.select(id_col, *_GRAIN_KEYS).dropna(subset=id_col).distinct()
    window = Window.partitionBy(id_col).orderBy(*_GRAIN_KEYS)
    is_first = [F.row_number().over(window) == 1]
    for key in _GRAIN_KEYS:
        is_first.append(is_first[-1] | (F.col(key) != F.lag(key).over(window)))
    flags = {
        f"{id_col}_{grain}": flag(cond)
        for grain, cond in zip(_GRAINS, is_first, strict=True)
    }
    return (
        deduped.withColumns(flags)
        .groupBy(*_GRAIN_KEYS)
        .agg(*(F.sum(c).alias(c) for c in flags))
    )


def call_hour_ranking(attempts: DataFrame, min_attempts: int) -> DataFrame:
    """Compute the connect rate per product, weekday and hour, and rank slots with enough dials."""
    with_weekday = attempts.withColumn("weekday", F.weekday("call_date") + 1)
    slots = count_attempts(with_weekday, "macro_product", "weekday", "call_hour").drop(
        "answered"
    )
    is_eligible = F.col("attempts") >= min_attempts
    rank_window = Window.partitionBy("macro_product", is_eligible).orderBy(
        F.desc("connect_pct")
    )
    return slots.withColumn("connect_pct", percent("connects", "attempts")).withColumn(
        "slot_rank", F.when(is_eligible, F.rank().over(rank_window))
    )


def route_pickups(attempts: DataFrame) -> DataFrame:
    """Compute each route's daily pick-up rate and its rate over the previous seven days."""
    # Pre-aggregate by raw route value, since normalising every row is expensive.
    raw_route_counts = count_attempts(attempts, "route", "call_date")
    daily = raw_route_counts.groupBy(
        normalised_route().alias("route_norm"), "call_date"
    ).agg(
        F.sum("attempts").alias("attempts"),
        F.sum(F.col("answered") + F.col("connects")).alias("picked_up"),
    )
    window = (
        Window.partitionBy("route_norm")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(-7, -1)
    )
    return daily.withColumns(
        {
            "pickup_pct": percent("picked_up", "attempts"),
            "prior_week_pct": percent(
                F.sum("picked_up").over(window), F.sum("attempts").over(window)
            ),
        }
    )


def redial_gaps(facts: DataFrame, edges_minutes: Sequence[int]) -> DataFrame:
    """Compute connect rate by time since a failed attempt. Requires the ``previous`` column."""
    gap_micros = micros_between("previous.ts_started", "ts_started")
    gap_bucket = F.coalesce(
        *(
            F.when(gap_micros >= m * 60 * MICROS, m)
            for m in sorted(edges_minutes, reverse=True)
        )
    )
    redials = (
        facts.filter(F.col("previous.is_connect") == 0)
        .groupBy("macro_product", gap_bucket.alias("gap_from_minutes"))
        .agg(F.count("*").alias("redials"), F.sum("is_connect").alias("connects"))
    )
    return redials.withColumn("connect_pct", percent("connects", "redials"))


def daily_occupancy(attempts: DataFrame) -> DataFrame:
    """Compute handle time, busy time (overlaps counted once) and elapsed time per agent and day."""
    attempts = attempts.dropna(subset="id_agent")
    split = HotKeySplit.plan(attempts, ["id_agent", "call_date"], DIAL_ORDER)
    start = F.unix_seconds("ts_started")
    end = start + F.col("handle_seconds")
    dials = split.max_before(split.spread_distinct(attempts), {"busy_until": end})
    return dials.groupBy(*split.keys).agg(
        F.count("*").alias("attempts"),
        F.sum("is_connect").alias("connects"),
        F.sum("handle_seconds").alias("handle_seconds"),
        F.sum(F.greatest(end - F.greatest(start, "busy_until"), F.lit(0))).alias(
            "busy_seconds"
        ),
        (F.max(end) - F.min(start)).alias("span_seconds"),
    )
