"""Analyse a randomised trial of dial limits.

Each lead is randomly assigned a limit on entering a campaign, independently of its attributes.
Differences between a campaign's arms are therefore causal and need no correction for redial
selection bias. The analysis is intention-to-treat: leads are grouped by their assigned limit,
whether or not the dialer enforced it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_date, local_instant
from dialyield.functions.numeric import or_zero, percent
from dialyield.operators.attempts import ATTEMPT_ID, campaigns_in_scope, count_attempts
from dialyield.operators.skew import skew_join
from dialyield.settings import Scope
from dialyield.sources.scratch import materialize

_ENTRY_KEY = ("id_lead", "id_campaign")


def get_trial_entries(
    assignments: DataFrame, campaign_map: DataFrame, scope: Scope
) -> DataFrame:
    """Return the first assignment per lead and in-scope campaign, breaking ties by lowest limit.

    Assignments with a null in any column and failed assignments (negative limit) are dropped.
    """
    start_ts = local_instant(scope.attempts_since, scope.time_zone)
    valid_assignments = assignments.filter(
        (F.col("ts_assigned") >= start_ts) & (F.col("attempt_limit") >= 0)
    )
    first_assignments = (
        valid_assignments.dropna(subset=_ENTRY_KEY)
        .groupBy(*_ENTRY_KEY)
        .agg(F.min(F.struct("ts_assigned", "attempt_limit")).alias("draw"))
        .select(*_ENTRY_KEY, "draw.*")
        .withColumn("drawn_on", local_date("ts_assigned", scope.time_zone))
    )
    caps = campaigns_in_scope(campaign_map, scope).select(
        "id_campaign", "macro_product", "attempt_cap"
    )
    return skew_join(
        first_assignments, caps, ["id_campaign"], "inner", like=valid_assignments
    )


def with_trial_outcomes(
    entries: DataFrame, attempts: DataFrame, opportunities: DataFrame, horizon_days: int
) -> DataFrame:
    """Add each trial entry's outcomes within ``horizon_days`` of assignment.

    ``attempts`` and ``connects`` count distinct dials in the entry's campaign. ``converted`` is true
    if the lead's first opportunity falls within that period.
    """
    assigned_date = F.col("drawn_on")
    horizon_end = F.date_add(assigned_date, horizon_days)
    assignment_times = entries.select(*_ENTRY_KEY, "ts_assigned", assigned_date)
    dials = skew_join(
        attempts, assignment_times, _ENTRY_KEY, "inner", spread_by=[ATTEMPT_ID]
    )
    in_horizon = (F.col("ts_started") >= F.col("ts_assigned")) & (
        F.col("call_date") <= horizon_end
    )
    dial_counts = count_attempts(dials.filter(in_horizon), *_ENTRY_KEY)
    first_opps = opportunities.groupBy("id_lead").agg(
        F.min("first_opp_date").alias("won")
    )
    return (
        entries.join(dial_counts, list(_ENTRY_KEY), "left")
        .join(first_opps, "id_lead", "left")
        .select(
            *entries.columns,
            *(or_zero(name).alias(name) for name in ("attempts", "connects")),
            F.col("won")
            .between(assigned_date, horizon_end)
            .eqNullSafe(True)
            .alias("converted"),
        )
    )


def estimate_limit_effects(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes per campaign and limit, and compare each arm with the control.

    The control arm uses the campaign's default cap. ``effect_pp`` is in opportunities per 100 leads.
    Its standard error uses the Agresti-Caffo (2000) adjustment, which stays positive when a small
    arm has no conversions. Differences are null for the control itself and for campaigns with no
    leads in the control arm.
    """
    limit = F.col("attempt_limit")
    is_control = (limit == F.col("attempt_cap")).alias("is_control")
    lead_count = F.count("*")
    converted_count = F.count_if("converted")
    smoothed_rate = (converted_count + 1) / (lead_count + 2)
    arms = outcomes.groupBy("macro_product", "id_campaign", limit, is_control).agg(
        lead_count.alias("leads"),
        (F.sum("attempts") / lead_count).alias("dials_per_lead"),
        percent(F.count_if(F.col("attempts") > limit), lead_count).alias(
            "over_limit_pct"
        ),
        percent(F.count_if(F.col("connects") > 0), lead_count).alias("reached_pct"),
        percent(converted_count, lead_count).alias("converted_pct"),
        (smoothed_rate * (1 - smoothed_rate) / (lead_count + 2)).alias("variance"),
    )
    arms = materialize(arms, "trial-arms")
    controls = arms.filter("is_control").select(
        "id_campaign", F.struct("*").alias("control")
    )
    control = F.when(~F.col("is_control"), F.col("control"))

    def diff_from_control(metric: str) -> Column:
        return F.col(metric) - control[metric]

    return skew_join(arms, controls, ["id_campaign"]).select(
        *arms.drop("variance").columns,
        diff_from_control("dials_per_lead").alias("extra_dials_per_lead"),
        diff_from_control("reached_pct").alias("extra_reach_pp"),
        diff_from_control("converted_pct").alias("effect_pp"),
        (100 * F.sqrt(F.col("variance") + control["variance"])).alias(
            "standard_error_pp"
        ),
    )
