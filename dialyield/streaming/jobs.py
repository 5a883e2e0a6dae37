"""Streaming job entry points. Each processes the available input and returns its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import is_auto_dial_with_lead
from dialyield.operators import dimensions
from dialyield.operators.attempts import ATTEMPT_ID, prepare_attempts
from dialyield.operators.skew import skew_join
from dialyield.settings import DEFAULTS, Settings
from dialyield.sources.buckets import LeadBuckets
from dialyield.sources.inputs import Inputs, Source
from dialyield.streaming import conversions, counters
from dialyield.streaming.depth_counts import (
    COUNT_KEY,
    HISTORY_COLUMNS,
    update_depth_counts,
)
from dialyield.streaming.runner import StreamJob
from dialyield.streaming.sessions import SESSION_KEY, update_sessions

_ENRICHED_COLUMNS = (
    "id_lead",
    "id_agent",
    "id_campaign",
    "planning_cluster",
    "ts_started",
    "call_date",
    "call_hour",
    "handle_seconds",
    "is_alo",
    "is_connect",
)


def _read_attempt_stream(inputs: Inputs) -> DataFrame:
    raw_attempts = inputs.stream("attempts_raw_data")
    return prepare_attempts(raw_attempts, inputs["campaign_map"], inputs.settings.scope)


def stream_attempt_enrichment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append deduplicated dials, enriched with product, local time, outcome and analyst."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    agent_directory = dimensions.build_agent_directory(
        inputs["dialer_users"], settings.scope
    )

    def enrich_batch(dials: DataFrame, batch_id: int) -> None:
        enriched = skew_join(
            dials, agent_directory, ["id_agent"], spread_by=[ATTEMPT_ID]
        )
        job.append_batch(
            "enriched_attempts", enriched.select(*dials.columns, "email_norm"), batch_id
        )

    job.each_batch_of_new_dials(
        "enriched_attempts",
        _read_attempt_stream(inputs),
        _ENRICHED_COLUMNS,
        enrich_batch,
    )
    job.run()
    return job.appended("enriched_attempts")


def stream_campaign_hourly(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    late_after_hours: int = 24,
) -> DataFrame:
    """Maintain hourly dial, answer and connect counts per campaign, including late arrivals."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    table = job.table("campaign_hours", counters.HOUR_KEY)
    time_zone = settings.scope.time_zone
    job.each_batch_of_new_dials(
        "campaign_hours",
        _read_attempt_stream(inputs),
        counters.HOUR_COLUMNS,
        partial(
            counters.update_hours,
            table,
            zone=time_zone,
            late_after_hours=late_after_hours,
        ),
    )
    job.run()
    return table.read()


def stream_lead_counters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the attempt count, latest disposition and attempt cap flag per lead and campaign."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    buckets = LeadBuckets(settings.storage.lead_buckets)
    table = job.table("lead_counters", counters.LEAD_KEY, buckets)
    job.each_batch_of_new_dials(
        "lead_counters",
        _read_attempt_stream(inputs).dropna(subset="id_lead"),
        counters.LEAD_COLUMNS,
        partial(counters.update_leads, table),
    )
    job.run()
    return table.read().drop(*counters.LEAD_INTERNAL_COLUMNS)


def stream_import_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest import per lead and campaign, and quarantine rows with a null key."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    mailing = inputs.stream("mailing")
    has_key = F.col("id_lead").isNotNull() & F.col("id_campaign").isNotNull()
    latest_imports = dimensions.latest_import(mailing.filter(has_key))
    table = job.upsert("latest_imports", latest_imports, ["id_lead", "id_campaign"])
    job.append("quarantined_imports", mailing.filter(~has_key))
    job.run()
    return table.read()


def stream_connect_conversions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    within_days: int = 14,
) -> DataFrame:
    """Join the dial and funnel streams to find connects with an opportunity in ``within_days``."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    attempts = _read_attempt_stream(inputs)
    funnel = inputs.stream("obt_supply")

    def append_matches(events: DataFrame, batch_id: int) -> None:
        matches = conversions.find_new_matches(
            job.outputs, events, batch_id, within_days
        )
        job.append_batch("connect_conversions", matches, batch_id)

    event_stream = conversions.union_connects_and_opportunities(attempts, funnel)
    job.each_batch("connect_conversions", event_stream, append_matches)
    job.run()
    return job.appended("connect_conversions")


def stream_agent_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each agent's dials, starting a new session after a gap over ``gap_minutes``."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    attempts = _read_attempt_stream(inputs).dropna(subset="id_agent")
    table = job.table("agent_sessions", SESSION_KEY)
    job.each_batch_of_new_dials(
        "agent_sessions",
        attempts,
        ("id_agent", "ts_started", "is_connect"),
        partial(update_sessions, table, gap_minutes=gap_minutes),
    )
    job.run()
    return table.read()


def stream_depth_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the depth curve counts, renumbering a lead's attempts when one arrives late."""
    inputs = Inputs(spark, source, settings)
    job = StreamJob(spark, output, settings.streaming)
    attempts = _read_attempt_stream(inputs).filter(
        is_auto_dial_with_lead(settings.scope)
    )
    table = job.table("depth_counts", COUNT_KEY)
    history_path = job.outputs.path("dial_history")
    buckets = LeadBuckets(settings.storage.lead_buckets)
    job.each_batch_of_new_dials(
        "depth_counts",
        attempts,
        HISTORY_COLUMNS,
        partial(update_depth_counts, table, history_path, buckets),
    )
    job.run()
    return table.read()
