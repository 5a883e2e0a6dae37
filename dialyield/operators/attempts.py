"""Filter and enrich the raw dial log into in-scope attempts. These steps also support streaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import handle_seconds
from dialyield.functions.local_time import local_date, local_hour, local_instant
from dialyield.functions.numeric import flag
from dialyield.operators.skew import skew_join
from dialyield.settings import Scope
from dialyield.sources.inputs import literal_table
from dialyield.sources.schemas import get_schema_ddl

ATTEMPT_ID = "id_attempts_raw_data"
# Chronological sort key for attempts; the id breaks ties between equal start times.
DIAL_ORDER = ("ts_started", ATTEMPT_ID)


def build_campaign_catalog(
    spark: SparkSession, campaigns: Iterable[Sequence]
) -> DataFrame:
    """Build a ``campaign_map`` table from (id, name, product, group, attempt cap) rows."""
    return literal_table(spark, campaigns, get_schema_ddl("campaign_map"))


def campaigns_in_scope(catalog: DataFrame, scope: Scope) -> DataFrame:
    """Filter the catalogue to the scope's campaign list, if it has one."""
    if scope.campaigns is None:
        return catalog
    return catalog.filter(F.col("id_campaign").isin(list(scope.campaigns)))


def select_attempts(dial_log: DataFrame, catalog: DataFrame, scope: Scope) -> DataFrame:
    """Return attempts for in-scope campaigns since the start date, joined to campaign details.

    The product appears as both ``macro_product`` and ``planning_cluster``, its fact table name.
    """
    campaigns = campaigns_in_scope(catalog, scope).select(
        "id_campaign",
        "attempt_cap",
        "macro_product",
        F.col("macro_product").alias("planning_cluster"),
        F.col("campaign_name").alias("cluster_original"),
    )
    recent_df = dial_log.filter(
        F.col("ts_started") >= local_instant(scope.attempts_since, scope.time_zone)
    )
    return skew_join(
        recent_df, campaigns, ["id_campaign"], "inner", spread_by=[ATTEMPT_ID]
    )


def with_call_features(attempts: DataFrame, zone: str) -> DataFrame:
    """Add each attempt's local date, local hour and handle time."""
    return attempts.withColumns(
        {
            "call_datetime": F.col("ts_started"),
            "call_date": local_date("ts_started", zone),
            "call_hour": local_hour("ts_started", zone),
            "handle_seconds": handle_seconds(),
        }
    )


def with_outcome_flags(attempts: DataFrame, scope: Scope) -> DataFrame:
    """Add ``is_alo`` (answered, but not by the lead) and ``is_connect`` (the lead was reached)."""
    disposition = F.col("id_disposition")
    return attempts.withColumns(
        {
            "is_alo": flag(disposition.isin(list(scope.answered_codes))),
            "is_connect": flag(disposition.isin(list(scope.connect_codes))),
        }
    )


def prepare_attempts(
    dial_log: DataFrame, catalog: DataFrame, scope: Scope
) -> DataFrame:
    """Return in-scope attempts with call features and outcome flags, without deduplicating."""
    in_scope_df = select_attempts(dial_log, catalog, scope)
    return with_outcome_flags(with_call_features(in_scope_df, scope.time_zone), scope)


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the attempt id and ``columns``, dropping duplicate deliveries."""
    return attempts.select(ATTEMPT_ID, *columns).distinct()


def count_attempts(attempts: DataFrame, *by: str) -> DataFrame:
    """Count distinct ``attempts``, ``answered`` attempts and ``connects`` per group.

    Each block of 64 ids is packed into one bitmap. Consecutive ids are stored together, so most of
    the log is aggregated before the shuffle; sparse ids cost the same as a plain distinct count.
    """
    attempt_id = F.col(ATTEMPT_ID)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(attempt_id, 64).cast("int")
    )
    metrics = {
        "attempts": F.lit(1),
        "answered": F.col("is_alo"),
        "connects": F.col("is_connect"),
    }
    bitmaps = attempts.groupBy(*by, F.shiftright(attempt_id, 6)).agg(
        *(F.bit_or(bit * indicator).alias(name) for name, indicator in metrics.items())
    )
    return bitmaps.groupBy(*by).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in metrics)
    )
