"""Incremental agent sessionization, where a late dial can extend a session or merge two.

Spark's built-in session windows can't retract a session once it has been emitted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.local_time import MICROS, micros_between
from dialyield.functions.numeric import flag
from dialyield.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from dialyield.sources.scratch import materialize

SESSION_KEY = ["id_agent", "session_start"]


def update_sessions(
    table: KeyedTable, dials: DataFrame, batch: int, gap_minutes: int
) -> None:
    """Merge new dials into the stored sessions and upsert the result as version ``batch``."""
    gap_micros = gap_minutes * 60 * MICROS
    if table.last_version(before=batch) is None:
        table.upsert(
            _merge_sessions(_aggregate_time_slots(dials, gap_micros), gap_micros), batch
        )
        return
    new_intervals = materialize(_aggregate_time_slots(dials, gap_micros), "stints")
    min_start_micros = (
        new_intervals.agg(F.min(F.unix_micros("session_start"))).first()[0] or 0
    )
    # last_started never decreases, so if one version of a session passes, all later versions do.
    is_merge_candidate = F.col("last_started") >= F.timestamp_micros(
        F.lit(min_start_micros - gap_micros)
    )
    stored_sessions = table.read(
        before=batch,
        only=lambda df: df.filter(is_merge_candidate).join(
            new_intervals, "id_agent", "left_semi"
        ),
    )
    intervals = new_intervals.unionByName(
        stored_sessions.withColumn("is_new", F.lit(False))
    )
    table.upsert(_merge_sessions(intervals, gap_micros), batch)


def _aggregate_time_slots(dials: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate dials to one row per agent and time slot.

    Slots are ``gap_micros`` long, so an agent's dials in one slot always share a session.
    """
    slot = F.floor(F.unix_micros("ts_started") / gap_micros).alias("slot")
    intervals = dials.groupBy("id_agent", slot).agg(
        F.min("ts_started").alias("session_start"),
        F.max("ts_started").alias("last_started"),
        F.count("*").alias("attempts"),
        F.sum("is_connect").alias("connects"),
    )
    return intervals.drop("slot").withColumn("is_new", F.lit(True))


def _merge_sessions(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Return sessions containing a new interval, plus tombstones for the sessions they supersede."""
    agent_window = Window.partitionBy("id_agent").orderBy("session_start", "is_new")
    previous_end = F.max("last_started").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn(
        "opens", flag(micros_between(previous_end, "session_start") > gap_micros)
    )
    sessionized = sessionized.withColumn("session", F.sum("opens").over(agent_window))
    sessions = sessionized.groupBy("id_agent", "session").agg(
        F.min("session_start").alias("start"),
        F.max("last_started").alias("last_started"),
        F.sum("attempts").alias("attempts"),
        F.sum("connects").alias("connects"),
        F.some("is_new").alias("has_changed"),
        F.collect_list(F.when(~F.col("is_new"), F.col("session_start"))).alias(
            "stored_starts"
        ),
    )
    session_starts = F.explode(F.array_union(F.array("start"), "stored_starts"))
    return (
        sessions.filter("has_changed")
        .withColumn("session_start", session_starts)
        .select(
            *SESSION_KEY,
            "last_started",
            "attempts",
            "connects",
            (F.col("session_start") != F.col("start")).alias(TOMBSTONE_COLUMN),
        )
    )
