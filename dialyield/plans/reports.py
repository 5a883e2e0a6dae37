"""Reporting jobs for dialer and sales operations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import is_auto_dial_with_lead
from dialyield.operators import conversion_reports, dial_reports, dimensions, imports
from dialyield.plans.call_log import CallLog
from dialyield.settings import DEFAULTS, LAST_CALL_DATE, Settings
from dialyield.sources.inputs import Source
from dialyield.sources.scratch import frees_scratch


def campaign_kpi_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report dials, leads, agents, outcomes and handle time by campaign and day, with totals."""
    return dial_reports.kpi_rollup(CallLog(spark, source, settings).attempts())


def best_call_hours(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_attempts: int = 100,
) -> DataFrame:
    """Rank weekday and hour slots by connect rate for each product."""
    return dial_reports.call_hour_ranking(
        CallLog(spark, source, settings).attempts(), min_attempts
    )


def route_answer_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily answer rate per phone route to help detect failing routes."""
    return dial_reports.route_pickups(CallLog(spark, source, settings).attempts())


def redial_gap_effect(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    bands_minutes: Sequence[int] = (0, 15, 60, 240, 1440, 4320),
) -> DataFrame:
    """Report the redial connect rate by time elapsed since a failed attempt."""
    facts = CallLog(spark, source, settings).unique_facts(F.col("id_lead").isNotNull())
    return dial_reports.redial_gaps(
        facts.with_previous("is_connect").rows, bands_minutes
    )


def agent_daily_occupancy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each agent's daily busy time, merging overlapping call intervals."""
    return dial_reports.daily_occupancy(CallLog(spark, source, settings).attempts())


@frees_scratch
def import_to_first_dial(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the time from lead import to first dial, and count leads that were never dialled."""
    call_log = CallLog(spark, source, settings)
    attempts = call_log.attempts(F.col("id_lead").isNotNull())
    return imports.compute_first_dial_waits(
        attempts, call_log["mailing"], call_log["campaign_map"], call_log.scope
    )


def channel_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the dial, connect and opportunity funnel for all leads, per channel and cohort."""
    call_log = CallLog(spark, source, settings)
    return conversion_reports.channel_funnel(
        dimensions.lead_context(call_log.funnel, call_log.scope),
        call_log.attempts(),
        dimensions.opportunity_events(call_log.funnel, call_log.scope),
    )


@frees_scratch
def opportunity_last_touch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each opportunity to the last connected call before it, not to every earlier dial."""
    call_log = CallLog(spark, source, settings)
    facts = call_log.facts(F.col("id_lead").isNotNull()).with_opportunities(
        call_log.funnel
    )
    touchpoints = facts.rows.filter(F.col("is_opp") == 1)
    return conversion_reports.last_touch(
        call_log.dialled_opportunities(), touchpoints, call_log.agents()
    )


@frees_scratch
def converter_credit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether analysts convert leads they reached themselves or leads reached by others."""
    call_log = CallLog(spark, source, settings)
    connects = call_log.attempts(F.col("is_connect") == 1)
    return conversion_reports.converter_credit(
        call_log.dialled_opportunities(),
        connects,
        call_log.agents(),
        call_log["dim_user"],
    )


def time_to_opportunity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    until: date = LAST_CALL_DATE,
) -> DataFrame:
    """Estimate the cumulative lead conversion rate by days since first dial."""
    call_log = CallLog(spark, source, settings)
    opportunities = dimensions.first_opportunities(call_log.funnel, call_log.scope)
    return conversion_reports.conversion_survival(
        call_log.attempts(is_auto_dial_with_lead(call_log.scope)), opportunities, until
    )
