"""Estimate the effect of additional attempts on connect probability and on opportunities."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.numeric import flag, sum_if
from dialyield.operators.bucket_counts import DEPTH, SEGMENT, lead_age
from dialyield.operators.skew import skew_join
from dialyield.operators.tiers import FUNNEL_SEGMENT
from dialyield.sources.scratch import materialize

CHANNEL = "company_report_origin"

# Attempt numbers up to this value each get their own cell. Higher ones share narrow log-scale
# cells, which bounds the group size regardless of how often a lead is dialled. The mean and
# standard deviation summarise such a cell almost exactly.
_CELLS_PER_LOG_UNIT = 4096
_MAX_NEWTON_STEPS = 200


def fit_connect_decay(facts: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression of connects on log attempt number per product and channel."""
    log_depth = F.log(DEPTH)
    cells = facts.groupBy(
        SEGMENT, CHANNEL, F.floor(log_depth * _CELLS_PER_LOG_UNIT)
    ).agg(
        F.avg(log_depth).alias("log_depth"),
        F.stddev_pop(log_depth).alias("spread"),
        F.count("*").alias("attempts"),
        F.sum("is_connect").alias("connects"),
        F.sum(F.col("is_connect") * log_depth).alias("connect_log_depth"),
    )
    return cells.groupBy(SEGMENT, CHANNEL).applyInPandas(
        _fit_group_decay,
        f"{SEGMENT} string, {CHANNEL} string, attempts long, connects long, "
        "first_probability double, doubling_odds_ratio double",
    )


def _fit_group_decay(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one group by Newton's method, capping each step's change in fitted log odds at 1."""
    cells = cells.sort_values("log_depth")
    log_depths = np.concatenate(
        [cells["log_depth"] + sign * cells["spread"] for sign in (-1, 1)]
    )
    attempts = np.tile(cells["attempts"] / 2, 2)
    design = np.column_stack([np.ones(len(log_depths)), log_depths])
    observed = np.array([cells["connects"].sum(), cells["connect_log_depth"].sum()])
    coefficients = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (attempts * probability) - observed + coefficients
        hessian = (
            design.T * attempts * probability * (1 - probability)
        ) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design[probability > 1e-15] @ step).max(initial=0)
        coefficients -= step / max(max_logit_change, 1)
        # With very large counts, rounding error in the gradient stops the step size from shrinking.
        if np.abs(step).max() < 1e-11 or (np.abs(gradient) <= 1e-13 * observed).all():
            break
    else:
        raise RuntimeError(
            f"The decay fit of {key} did not settle in {_MAX_NEWTON_STEPS} steps"
        )
    intercept, slope = coefficients
    counts = cells[["attempts", "connects"]].sum()
    return pd.DataFrame([(*key, *counts, 1 / (1 + np.exp(-intercept)), 2**slope)])


def redial_decisions(
    facts: DataFrame,
    opportunities: DataFrame,
    horizon_days: int,
    pool_from: int,
    zone: str,
) -> DataFrame:
    """Return the days on which an unreached, unconverted lead was eligible for another attempt.

    After a dial, each day up to the horizon is a decision, until the lead is redialled or converts.
    ``converted`` covers the ``horizon_days`` after that day and excludes conversions attributed to
    a later attempt's connect. A lead that converts while waiting is therefore never compared with
    dials made after its conversion. Identical decisions are aggregated and counted in ``leads``.

    ``n_tentativa`` is the number the next attempt would have. Numbers from ``pool_from`` upwards
    are grouped into bands that double in width, each labelled by its lower bound.
    """
    depth = F.col(DEPTH)
    lead_keys = ["id_lead", SEGMENT]
    age_band = F.floor(F.log(4.0, lead_age(zone) + 1)).alias("age")
    dial_columns = (
        CHANNEL,
        FUNNEL_SEGMENT,
        DEPTH,
        "call_date",
        "is_alo",
        "is_first_connect",
    )
    dials = materialize(facts.select(*lead_keys, *dial_columns, age_band), "dials")
    (max_call_date,) = dials.agg(F.max("call_date")).first()

    next_dials = dials.select(
        *lead_keys, (depth - 1).alias(DEPTH), F.col("call_date").alias("redial")
    )
    first_connects = dials.where(F.col("is_first_connect") == 1).select(
        *lead_keys, depth.alias("reached_at"), F.col("call_date").alias("reached_on")
    )
    first_opps = opportunities.groupBy("id_lead").agg(
        F.min("first_opp_date").alias("won")
    )
    joined = dials.join(next_dials, [*lead_keys, DEPTH], "left")
    joined = skew_join(
        skew_join(joined, first_connects, lead_keys, like=dials),
        first_opps,
        ["id_lead"],
        like=dials,
    )

    def capped_days_to(end_date: Column | str, max_days: int) -> Column:
        return F.least(F.datediff(end_date, "call_date"), F.lit(max_days + 1))

    depth_band = pool_from * F.pow(2.0, F.floor(F.log2((depth + 1.5) / pool_from)))
    # Near the end of the log, compare only leads with equally long observation windows.
    weeks_observed = F.floor(
        capped_days_to(F.lit(max_call_date).cast("date"), 2 * horizon_days) / 7
    ).alias("weeks")
    attribution_offset = F.when(
        F.col("reached_on") <= F.col("won"), F.col("reached_at") - depth
    )
    wait_counts = (
        joined.where(flag(F.col("reached_at") <= depth) == 0)
        .groupBy(
            CHANNEL,
            F.when(depth + 1 < pool_from, depth + 1)
            .otherwise(depth_band.cast("long"))
            .alias(DEPTH),
            F.struct(SEGMENT, FUNNEL_SEGMENT, "is_alo", "age", weeks_observed).alias(
                "kind"
            ),
            capped_days_to("redial", horizon_days).alias("to_redial"),
            capped_days_to("won", 2 * horizon_days).alias("to_win"),
            flag(attribution_offset == 1).alias("next_claims"),
            flag(attribution_offset > 1).alias("later_claims"),
        )
        .count()
    )

    day = F.col("day")
    days_to_conversion = F.col("to_win")
    last_day = F.least("to_redial", F.lit(horizon_days))
    is_redialled = day == F.col("to_redial")
    # Opportunities have no time of day, so assume a same-day one came before the decision,
    # unless this attempt connected.
    is_eligible = (day < days_to_conversion) | (
        is_redialled & (F.col("next_claims") == 1)
    )
    is_attributable = (F.col("later_claims") == 0) & (
        is_redialled | (F.col("next_claims") == 0)
    )
    return (
        wait_counts.withColumn("day", F.explode(F.sequence(F.lit(0), last_day)))
        .where(is_eligible)
        .select(
            CHANNEL,
            DEPTH,
            F.struct("kind", "day").alias("stratum"),
            flag(is_redialled).alias("redialled"),
            flag(is_attributable & (days_to_conversion <= day + horizon_days)).alias(
                "converted"
            ),
            F.col("count").alias("leads"),
        )
    )


def estimate_extra_attempt_effect(decisions: DataFrame) -> DataFrame:
    """Estimate the opportunities that one more attempt adds per lead, by channel and attempt number.

    Redials are not randomly assigned, so ``naive_effect`` is confounded by which leads get them.
    ``effect`` compares decisions within each stratum and pools the strata using the
    Mantel-Haenszel risk difference. It is causal only to the extent that the strata capture why a
    lead is redialled. The standard error follows Sato (1989), which is valid for sparse strata but
    is an underestimate when the same waiting leads serve as controls on many days.
    """
    is_redialled = F.col("redialled") == 1
    conversions = F.col("converted") * F.col("leads")
    strata = decisions.groupBy(CHANNEL, DEPTH, "stratum").agg(
        sum_if(is_redialled, "leads").alias("redialled"),
        sum_if(~is_redialled, "leads").alias("left_alone"),
        sum_if(is_redialled, conversions).alias("won_redialled"),
        sum_if(~is_redialled, conversions).alias("won_alone"),
    )
    n1 = F.col("redialled").cast("double")
    n0 = F.col("left_alone").cast("double")
    x1 = F.col("won_redialled")
    x0 = F.col("won_alone")
    size = n1 + n0
    total_weight = F.sum(n1 * n0 / size)
    effect = F.try_divide(F.sum((x1 * n0 - x0 * n1) / size), total_weight)
    sato_p = F.sum((n1**2 * x0 - n0**2 * x1 + n1 * n0 * (n0 - n1) / 2) / size**2)
    sato_q = F.sum((x1 * (n0 - x0) + x0 * (n1 - x1)) / (2 * size))
    standard_error = F.try_divide(
        F.sqrt(F.greatest(effect * sato_p + sato_q, F.lit(0))), total_weight
    )
    naive_effect = F.try_divide(F.sum(x1), F.sum(n1)) - F.try_divide(
        F.sum(x0), F.sum(n0)
    )
    return (
        strata.groupBy(CHANNEL, DEPTH)
        .agg(
            F.sum("redialled").alias("leads_redialled"),
            F.sum("left_alone").alias("days_left_alone"),
            sum_if(n0 > 0, "redialled").alias("redials_compared"),
            naive_effect.alias("naive_effect"),
            effect.alias("effect"),
            standard_error.alias("standard_error"),
            (effect * F.sum(n1)).alias("opps_caused"),
        )
        .where(F.col("leads_redialled") > 0)
    )
