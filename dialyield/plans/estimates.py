"""Approximate aggregations for call logs too large to count exactly every day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialyield.functions.calls import is_automatic
from dialyield.operators import sketches
from dialyield.plans.call_log import CallLog
from dialyield.settings import DEFAULTS, Settings
from dialyield.sources.inputs import Source
from dialyield.sources.outputs import Outputs


def approx_age_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct lead counts for the age curve."""
    call_log = CallLog(spark, source, settings)
    facts = (
        call_log.facts(is_automatic(call_log.scope))
        .with_imports(call_log["mailing"])
        .rows
    )
    return sketches.estimate_age_reach(
        facts, settings.curves.rollups, call_log.scope.time_zone
    )


def approx_rolling_reach(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    periods: Sequence[int] = (30, 90),
) -> DataFrame:
    """Estimate distinct leads dialled and reached over rolling windows ending on each day.

    Estimates use only ``daily_lead_sketches``, which is saved for reuse with other date ranges.
    """
    attempts = CallLog(spark, source, settings).attempts()
    daily_sketches = sketches.build_lead_sketches(
        attempts, "macro_product", "call_date"
    )
    saved_sketches = Outputs(spark, output).replace(
        "daily_lead_sketches", daily_sketches
    )
    return sketches.estimate_rolling_reach(saved_sketches, periods)


def approx_handle_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate handle time percentiles per campaign and outcome, for capacity planning."""
    return sketches.estimate_handle_time_quantiles(
        CallLog(spark, source, settings).attempts(), percentiles
    )


def approx_overdialled_leads(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_percent: float = 1.0,
    min_attempts: int = 5,
) -> DataFrame:
    """Find heavy hitters in each campaign's daily dials, such as placeholder or stuck leads."""
    attempts = CallLog(spark, source, settings).attempts()
    return sketches.find_overdialled_leads(attempts, min_percent, min_attempts)
