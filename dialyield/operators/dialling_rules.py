"""Derive call priorities and stop rules from the curves, and evaluate attempt limits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_date
from dialyield.functions.numeric import flag, percent, sum_if
from dialyield.operators.attempts import DIAL_ORDER
from dialyield.operators.bucket_counts import DEPTH, SEGMENT, first_connect, lead_age
from dialyield.operators.skew import HotKeySplit, skew_join, top_n_per_group
from dialyield.settings import CurveRules


def build_stop_rules(depth_curve: DataFrame, age_curve: DataFrame) -> DataFrame:
    """Return one row per segment with its depth and age cut-offs and its reach before stopping."""
    reach_before_stop = F.when(
        F.col(DEPTH) < F.col("n_end_ss"), F.col("P2C_acumulado_pct")
    )
    depth_cutoffs = depth_curve.groupBy(
        SEGMENT, "total_estoque_cluster", "n_start_ss", "n_end_ss", "max_reach_total"
    ).agg(
        F.when(F.min(DEPTH) < F.col("n_end_ss"), F.max(reach_before_stop))
        .otherwise(0.0)
        .alias("reach_before_stop_pct")
    )
    age_cutoffs = age_curve.select(SEGMENT, "d_start_ss", "d_end_ss").distinct()
    return depth_cutoffs.join(age_cutoffs, SEGMENT, "left").select(
        SEGMENT,
        "total_estoque_cluster",
        "n_start_ss",
        "n_end_ss",
        "d_start_ss",
        "d_end_ss",
        "reach_before_stop_pct",
        "max_reach_total",
    )


def build_lead_histories(milestones: DataFrame, ts_col: str) -> DataFrame:
    """Return the depth, first connect and latest ``ts_col`` per non-null lead and product."""
    return (
        milestones.dropna(subset="id_lead")
        .groupBy("id_lead", SEGMENT)
        .agg(
            F.max(DEPTH).cast("int").alias("depth"),
            first_connect().cast("int").alias("first_connect"),
            F.max(ts_col).alias(ts_col),
        )
    )


def lead_statuses(
    histories: DataFrame, stop_rules: DataFrame, as_of: date, zone: str
) -> DataFrame:
    """Classify each lead as ``connected``, ``stop``, ``ease_off`` or ``call``."""
    age = F.datediff(F.lit(as_of), local_date("ts_imported", zone))

    def reaches_cutoff(depth_cutoff: str, age_cutoff: str) -> Column:
        return (F.col("depth") + 1 >= F.col(depth_cutoff)) | (age >= F.col(age_cutoff))

    status = (
        F.when(F.col("first_connect").isNotNull(), "connected")
        .when(reaches_cutoff("n_end_ss", "d_end_ss"), "stop")
        .when(reaches_cutoff("n_start_ss", "d_start_ss"), "ease_off")
        .otherwise("call")
    )
    return skew_join(histories, stop_rules, [SEGMENT]).select(
        "id_lead",
        SEGMENT,
        "depth",
        "first_connect",
        age.alias("age_days"),
        status.alias("status"),
    )


def call_priorities(
    histories: DataFrame, depth_curve: DataFrame, top_n: int
) -> DataFrame:
    """Return each product's ``top_n`` unreached leads by next-attempt score, then latest dial."""
    unreached = histories.filter(F.col("first_connect").isNull()).select(
        SEGMENT,
        "id_lead",
        (F.col("depth") + 1).alias("next_attempt"),
        F.col("ts_started").alias("last_started"),
    )
    # The next attempt may be one past the end of the curve; it is allowed but has a null score.
    allowed_attempts = (
        depth_curve.withColumn(
            "next_attempt", F.explode(F.array(DEPTH, F.col(DEPTH) + 1))
        )
        .filter(F.col("next_attempt") < F.col("n_end_ss"))
        .groupBy(SEGMENT, "next_attempt")
        .agg(
            F.max(
                F.when(F.col("next_attempt") == F.col(DEPTH), F.col("score_p2c"))
            ).alias("score_p2c")
        )
    )
    candidates = skew_join(
        unreached, allowed_attempts, [SEGMENT, "next_attempt"], "inner"
    )
    order = [F.desc_nulls_last("score_p2c"), F.desc("last_started"), F.asc("id_lead")]
    return top_n_per_group(candidates, [SEGMENT], order, top_n, "call_order").select(
        SEGMENT, "call_order", "id_lead", "next_attempt", "last_started", "score_p2c"
    )


def _depth_totals(facts: DataFrame, max_limit: int) -> DataFrame:
    """Aggregate by product and attempt number, with an overflow bucket at ``max_limit + 1``."""
    is_first_connect = F.col("is_first_connect")
    capped_depth = F.least(F.col(DEPTH), F.lit(max_limit + 1)).alias(DEPTH)
    return facts.groupBy(SEGMENT, capped_depth).agg(
        F.count("*").alias("attempts"),
        F.sum("handle_seconds").alias("seconds"),
        F.sum(is_first_connect).alias("reached"),
        F.sum(is_first_connect * F.col("is_opp")).alias("opps"),
    )


def limit_tradeoff(facts: DataFrame, max_limit: int) -> DataFrame:
    """Compute the savings, reach and losses under each attempt limit from 1 to ``max_limit``.

    ``facts`` must be deduplicated, numbered and flagged with first connects and opportunities.
    """
    limits = F.explode(F.sequence(F.lit(1), F.lit(max_limit)))
    exceeds_limit = F.col(DEPTH) > F.col("attempt_limit")
    return (
        _depth_totals(facts, max_limit)
        .withColumn("attempt_limit", limits)
        .groupBy(SEGMENT, "attempt_limit")
        .agg(
            sum_if(exceeds_limit, "attempts").alias("attempts_saved"),
            sum_if(exceeds_limit, "seconds").alias("seconds_saved"),
            sum_if(~exceeds_limit, "reached").alias("leads_reached"),
            sum_if(exceeds_limit, "reached").alias("leads_lost"),
            sum_if(exceeds_limit, "opps").alias("opps_lost"),
        )
    )


def replay_stop_rules(
    dials: DataFrame, stop_rules: DataFrame, curve_rules: CurveRules, zone: str
) -> DataFrame:
    """Backtest ``stop_rules`` on ``dials``, reporting savings and losses per product and policy.

    The policies block by depth, by age, or by either. A lead is lost if all its connects are
    blocked. Products without stop rules use the fallback cut-offs.
    """
    fallbacks = {
        "n_end_ss": curve_rules.depth_fallback,
        "d_end_ss": curve_rules.age_fallback,
    }
    depth_cond = F.col(DEPTH) >= F.col("n_end_ss")
    age_cond = lead_age(zone) >= F.col("d_end_ss")
    policies = {"depth": depth_cond, "age": age_cond, "either": depth_cond | age_cond}
    policy_flags = F.map_from_arrays(
        F.lit(list(policies)), F.array(*map(flag, policies.values()))
    )
    joined = skew_join(dials, stop_rules.select(SEGMENT, *fallbacks), [SEGMENT]).fillna(
        fallbacks
    )
    flagged = joined.select("*", F.explode(policy_flags).alias("policy", "blocked"))

    keys = [SEGMENT, "policy", *fallbacks]
    blocked = F.col("blocked")
    connect = F.col("is_connect")
    is_lost = F.max(connect) - F.max(connect * (1 - blocked))
    lead_aggs = {
        "attempts": F.count("*"),
        "attempts_saved": F.sum(blocked),
        "seconds_saved": F.sum(blocked * F.col("handle_seconds")),
        "leads_reached": F.max(connect),
        "leads_lost": is_lost,
        "opps_lost": is_lost * F.max(connect * F.col("is_opp")),
    }
    leads = flagged.groupBy(*keys, "id_lead").agg(
        *(v.alias(name) for name, v in lead_aggs.items())
    )
    return leads.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in lead_aggs))


def depth_age_grid(facts: DataFrame, zone: str) -> DataFrame:
    """Count dialled and connected leads per product, attempt number and lead age.

    Deduplicated facts have one row per lead and attempt number, so row counts are distinct counts.
    """
    counts = facts.groupBy(
        SEGMENT, F.col(DEPTH).cast("int").alias(DEPTH), lead_age(zone)
    ).agg(
        F.count("*").alias("leads_dialled"),
        F.sum("is_connect").alias("leads_connected"),
        F.sum("is_first_connect").alias("first_connects"),
    )
    return counts.withColumn("connect_pct", percent("leads_connected", "leads_dialled"))


def find_cap_breaches(attempts: DataFrame) -> DataFrame:
    """Return leads dialled beyond their campaign's cap, with excess attempt and connect counts."""
    keys = ["id_lead", "id_campaign"]
    attempts = attempts.dropna(subset="id_lead")
    split = HotKeySplit.plan(attempts, keys, DIAL_ORDER)
    dials = split.sum_before(split.spread_distinct(attempts), {"earlier": F.lit(1)})
    excess_dials = dials.filter(F.col("earlier") >= F.col("attempt_cap"))
    return excess_dials.groupBy(*keys, "attempt_cap").agg(
        (F.max("earlier") + 1).alias("attempts"),
        F.count("*").alias("excess_attempts"),
        F.sum("is_connect").alias("excess_connects"),
        F.min("ts_started").alias("first_breach"),
    )
