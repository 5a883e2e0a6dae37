"""Running dial counts, updated incrementally from each micro-batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import (
    HOUR_SECONDS,
    MICROS,
    hour_start,
    micros_between,
)
from dialyield.functions.numeric import flag
from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.sources.keyed_table import KeyedTable

HOUR_KEY = ["id_campaign", "hour_start"]
HOUR_COLUMNS = ("id_campaign", "ts_started", "ts_loaded", "is_alo", "is_connect")
LEAD_KEY = ["id_lead", "id_campaign"]
LEAD_COLUMNS = (*LEAD_KEY, "attempt_cap", "ts_started", "id_disposition", "is_connect")
# Internal state, stored with a lead's counters only so the next batch can update them.
LEAD_INTERNAL_COLUMNS = ("last_attempt", "attempt_cap")


def update_hours(
    table: KeyedTable, dials: DataFrame, batch: int, zone: str, late_after_hours: int
) -> None:
    """Upsert dial, answer, connect and late-arrival counts per campaign and local hour."""
    is_late = (
        micros_between("ts_started", "ts_loaded")
        > late_after_hours * HOUR_SECONDS * MICROS
    )
    metrics = {
        "attempts": F.lit(1),
        "answered": F.col("is_alo"),
        "connects": F.col("is_connect"),
        "late_attempts": flag(is_late),
    }
    updates = dials.withColumns(
        {"hour_start": hour_start("ts_started", zone), **metrics}
    )

    def build_hour_filter() -> Column:
        min_hour_seconds = (
            updates.agg(F.min(F.unix_seconds("hour_start"))).first()[0] or 0
        )
        return F.col("hour_start") >= F.timestamp_seconds(F.lit(min_hour_seconds))

    combined = _union_with_stored(
        table, updates.select(*HOUR_KEY, *metrics), batch, build_hour_filter
    )
    table.upsert(
        combined.groupBy(*HOUR_KEY).agg(*(F.sum(name).alias(name) for name in metrics)),
        batch,
    )


def update_leads(table: KeyedTable, dials: DataFrame, batch: int) -> None:
    """Upsert dial counts, the latest disposition and the attempt cap flag per lead and campaign."""
    started_at = F.col("ts_started")
    metrics = {
        "attempts": F.lit(1),
        "connects": F.col("is_connect"),
        "first_started": started_at,
        "last_started": started_at,
        "first_connected": F.when(F.col("is_connect") == 1, started_at),
        "last_disposition": F.col("id_disposition"),
        "last_attempt": F.col(ATTEMPT_ID),
    }
    updates = dials.withColumns(metrics).select(*LEAD_KEY, "attempt_cap", *metrics)

    def build_bucket_filter() -> Column:
        return F.col(table.buckets.name).isin(table.buckets.holding(updates))

    latest = F.max(
        F.struct("last_started", "last_attempt", "last_disposition", "attempt_cap")
    )
    counters = (
        _union_with_stored(table, updates, batch, build_bucket_filter)
        .groupBy(*LEAD_KEY)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("connects").alias("connects"),
            F.min("first_started").alias("first_started"),
            F.max("last_started").alias("last_started"),
            F.min("first_connected").alias("first_connected"),
            *(
                latest[name].alias(name)
                for name in ("last_disposition", *LEAD_INTERNAL_COLUMNS)
            ),
        )
    )
    cap_reached = F.col("attempts") >= F.col("attempt_cap")
    table.upsert(counters.withColumn("cap_reached", cap_reached), batch)


def _union_with_stored(
    table: KeyedTable,
    updates: DataFrame,
    batch: int,
    build_scan_filter: Callable[[], Column],
) -> DataFrame:
    """Union ``updates`` with stored rows for the same keys; ``build_scan_filter`` prunes the scan."""
    if table.last_version(before=batch) is None:
        return updates
    scan_filter = build_scan_filter()
    keys = updates.select(*table.keys).distinct()
    stored = table.read(
        batch, lambda df: df.filter(scan_filter).join(keys, keys.columns, "left_semi")
    )
    return updates.unionByName(stored.select(*updates.columns))
