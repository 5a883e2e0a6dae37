"""Stability analysis of the depth cut-offs over time and under bootstrap resampling of leads."""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.functions.numeric import flag, sum_if
from dialyield.operators.bucket_counts import (
    DEPTH,
    MEASURES,
    SEGMENT,
    depth_count_increments,
    extract_milestones,
)
from dialyield.operators.curves import score_depth
from dialyield.operators.skew import skew_join, get_shuffle_partitions
from dialyield.settings import CurveRules
from dialyield.sources.scratch import materialize

# Number of attempt outcomes that fit in a non-negative 64-bit bitmask.
_PATTERN_BITS = 63


def cutoff_history(
    facts: DataFrame, dates: Sequence[date], rules: CurveRules
) -> DataFrame:
    """Compute cut-offs and total reach as of each weekly date from deduplicated, numbered facts.

    Attempt numbers don't change as later attempts arrive, so the facts are scanned once and the
    weekly count increments are summed up to each date.
    """
    start_date = F.lit(dates[0])
    week_offset = F.ceil(
        F.greatest(F.datediff("call_date", start_date), F.lit(0)) / 7
    ).cast("int")
    facts_with_week = facts.where(F.col("call_date") <= dates[-1]).withColumn(
        "week_end", F.date_add(start_date, week_offset * 7)
    )
    milestones = materialize(
        extract_milestones(facts_with_week, by=["week_end"]), "milestones"
    )
    increments = materialize(
        depth_count_increments(milestones, rules.rollups, "week_end"), "count-growth"
    )
    counts = (
        _truncate_to_horizon(increments, rules.min_leads)
        .withColumn("as_of", F.explode(F.lit(list(dates))))
        .where(F.col("as_of") >= F.col("week_end"))
        .groupBy("as_of", SEGMENT, DEPTH)
        .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
    )
    return (
        score_depth(counts, rules, ["as_of", SEGMENT])
        .select(
            "as_of",
            SEGMENT,
            "total_estoque_cluster",
            "raw_max_p2c",
            "n_start_ss",
            "n_end_ss",
            "max_reach_total",
        )
        .distinct()
    )


def stop_probabilities(
    facts: DataFrame, rules: CurveRules, n_resamples: int, seed: int
) -> DataFrame:
    """Compute the fraction of resamples that stop at or before each attempt number, per product.

    Uses a Poisson bootstrap over leads. Leads with the same history are interchangeable, and the
    weights of n of them sum to a single Poisson draw with mean n. Resampling cost therefore
    scales with the number of distinct histories, not the number of leads.
    """
    cohorts = materialize(_history_cohorts(facts), "cohorts")
    # Repartition explicitly for parallelism: there are few rows, but each is expensive to process.
    cohorts = cohorts.repartition(
        get_shuffle_partitions(facts.sparkSession), "cohort", "block"
    )
    dials = cohorts.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), "last_bit"))
    ).select(
        SEGMENT,
        "cohort",
        (F.col("block") * _PATTERN_BITS + F.col("bit") + 1).alias(DEPTH),
        F.col("size").alias("dialled"),
        (F.col("size") * F.bit_get("outcomes", "bit")).alias("connected"),
    )
    # A depth with under a quarter of `min_leads` is very unlikely to reach it in a resample.
    horizons = _compute_horizons(dials, rules.min_leads // 4)
    within_horizon = skew_join(dials, horizons, [SEGMENT]).where(
        F.col(DEPTH) <= F.col("horizon")
    )

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _resampled_sums(batch, n_resamples, seed) for batch in batches if len(batch)
        )

    partial_sums = within_horizon.mapInPandas(
        resample,
        f"{SEGMENT} string, {DEPTH} long, resample int, dialled long, connected long",
    )
    counts = partial_sums.groupBy(SEGMENT, "resample", DEPTH).agg(
        F.sum("dialled").alias("dialled"), F.sum("connected").alias("connected")
    )
    # Reach doesn't affect the cut-offs, so its inputs are placeholders.
    counts = counts.withColumns({"first_connected": F.lit(0), "leads": F.lit(0)})
    curves = score_depth(counts, rules, [SEGMENT, "resample"])
    cutoffs = curves.where(F.col(DEPTH) == 1)
    return (
        cutoffs.withColumn(
            DEPTH, F.explode(F.sequence(F.lit(1), F.lit(rules.depth_fallback)))
        )
        .groupBy(SEGMENT, DEPTH)
        .agg(F.avg(flag(F.col("n_end_ss") <= F.col(DEPTH))).alias("stop_probability"))
    )


def _compute_horizons(counts: DataFrame, min_leads: int) -> DataFrame:
    """Compute each segment's horizon: the highest attempt number that can affect a cut-off.

    Only depths with at least ``min_leads`` leads can set the benchmark, and a depth with no
    connects scores 0, which makes it an upper bound on the cut-offs.
    """
    depth = F.col(DEPTH)
    totals = counts.groupBy(SEGMENT, DEPTH).agg(
        F.sum("dialled").alias("dialled"), F.sum("connected").alias("connected")
    )
    last_eligible = F.max(F.when(F.col("dialled") >= min_leads, depth))
    first_zero = F.coalesce(F.min(F.when(F.col("connected") == 0, depth)), F.max(depth))
    horizons = totals.groupBy(SEGMENT).agg(
        F.greatest(last_eligible, first_zero).alias("horizon")
    )
    return materialize(horizons, "horizons")


def _truncate_to_horizon(increments: DataFrame, min_leads: int) -> DataFrame:
    """Drop depths beyond the horizon, moving their reach counts to depth 1 to preserve totals."""
    in_horizon = F.col(DEPTH) <= F.col("horizon")
    return (
        skew_join(increments, _compute_horizons(increments, min_leads), [SEGMENT])
        .groupBy(
            SEGMENT,
            "week_end",
            F.when(in_horizon, F.col(DEPTH)).otherwise(1).alias(DEPTH),
        )
        .agg(
            sum_if(in_horizon, "dialled").alias("dialled"),
            sum_if(in_horizon, "connected").alias("connected"),
            F.sum("first_connected").alias("first_connected"),
            F.sum("leads").alias("leads"),
        )
    )


def _history_cohorts(facts: DataFrame) -> DataFrame:
    """Encode attempt outcomes as bitmask blocks and count the leads that share each one.

    Leads with less than one full block of history are grouped by bitmask. Every other lead forms
    its own cohort, so that all its blocks get the same bootstrap weights.
    """
    position = F.col(DEPTH) - 1
    bit = (position % _PATTERN_BITS).cast("int")
    outcome_mask = F.call_function("shiftleft", F.col("is_connect").cast("long"), bit)
    block = F.floor(position / _PATTERN_BITS).alias("block")
    blocks = facts.groupBy(SEGMENT, "id_lead", block).agg(
        F.bit_or(outcome_mask).alias("outcomes"), F.max(bit).alias("last_bit")
    )
    is_short_history = (F.col("block") == 0) & (F.col("last_bit") < _PATTERN_BITS - 1)
    cohort = F.when(
        is_short_history, F.xxhash64(SEGMENT, "last_bit", "outcomes")
    ).otherwise(F.xxhash64(SEGMENT, "id_lead"))
    return blocks.groupBy(
        SEGMENT, cohort.alias("cohort"), "block", "outcomes", "last_bit"
    ).agg(F.count("*").alias("size"))


def _resampled_sums(batch: pd.DataFrame, n_resamples: int, seed: int) -> pd.DataFrame:
    """Sum dialled and connected leads per depth and resample for one batch of cohort attempts.

    Weights are seeded by the cohort's hash, so they are deterministic across tasks and retries.
    """
    cohorts, first_idx, cohort_idx = np.unique(
        batch["cohort"], return_index=True, return_inverse=True
    )
    sizes = batch["dialled"].to_numpy()[first_idx]
    weights = np.array(
        [
            np.random.default_rng([seed, int(cohort) % 2**64]).poisson(
                size, n_resamples
            )
            for cohort, size in zip(cohorts, sizes, strict=True)
        ]
    )
    dialled = pd.DataFrame(weights[cohort_idx], index=batch.index).rename_axis(
        columns="resample"
    )
    connected = dialled.mul(batch["connected"] > 0, axis="index")
    keys = [batch[SEGMENT], batch[DEPTH]]
    counts = {"dialled": dialled, "connected": connected}
    return pd.DataFrame(
        {k: v.groupby(keys).sum().stack() for k, v in counts.items()}
    ).reset_index()
