"""Incremental depth curve counts, corrected when a late dial renumbers a lead's later attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.numeric import flag, or_zero
from dialyield.operators.attempts import ATTEMPT_ID, DIAL_ORDER
from dialyield.operators.skew import HotKeySplit, skew_join
from dialyield.sources import files
from dialyield.sources.buckets import LeadBuckets
from dialyield.sources.keyed_table import KeyedTable
from dialyield.sources.scratch import materialize
from dialyield.streaming.history import HistoryTable

COUNT_KEY = ["macro_product", "n_tentativa"]
HISTORY_COLUMNS = ("id_lead", "macro_product", "ts_started", "is_connect")

_LEAD_KEY = ["id_lead", "macro_product"]
_MEASURES = ("leads_tentados_n", "conexoes_n", "novas_conexoes_unicas")


def update_depth_counts(
    table: KeyedTable,
    history_path: str,
    buckets: LeadBuckets,
    dials: DataFrame,
    batch: int,
) -> None:
    """Append new dials to the history and upsert the updated counts as version ``batch``.

    Only buckets containing the batch's leads are read, and only dials that follow a new dial for
    the same lead are renumbered. The history is a table rather than per-lead state, so a hot key,
    such as a placeholder lead with a third of all dials, is distributed like any other input.
    """
    buckets.check(files.list_folder(table.spark, history_path))
    history = HistoryTable(history_path, buckets.name)
    history.add(dials.select("*", buckets.column()), batch)
    new_dials = dials.withColumns({"dials": F.lit(1), "is_stored": F.lit(0)})
    if table.last_version(before=batch) is None:
        table.upsert(_compute_count_deltas(new_dials), batch)
        return
    prior_dials = history.before(batch, buckets.holding(dials), dials)
    affected_history = materialize(
        _read_affected_history(prior_dials, new_dials), "affected-history"
    )
    deltas = _compute_count_deltas(new_dials.unionByName(affected_history))
    prior_counts = table.read(before=batch).withColumnsRenamed(
        {m: f"old_{m}" for m in _MEASURES}
    )
    totals = deltas.join(prior_counts, COUNT_KEY, "left").select(
        *COUNT_KEY, *((F.col(m) + or_zero(f"old_{m}")).alias(m) for m in _MEASURES)
    )
    table.upsert(totals, batch)


def _read_affected_history(history: DataFrame, new_dials: DataFrame) -> DataFrame:
    """Return the stored dials for the batch's leads.

    Dials that precede all new ones keep their attempt numbers, so they are aggregated into one
    row per lead and product.
    """
    leads = new_dials.groupBy(*_LEAD_KEY).agg(F.min("ts_started").alias("first_new"))
    may_be_renumbered = F.col("ts_started") >= F.col("first_new")
    return (
        skew_join(history, leads, _LEAD_KEY, "inner", spread_by=[ATTEMPT_ID])
        .groupBy(
            *_LEAD_KEY,
            *(
                F.when(may_be_renumbered, F.col(name)).alias(name)
                for name in DIAL_ORDER
            ),
        )
        .agg(F.count("*").alias("dials"), F.sum("is_connect").alias("is_connect"))
        .withColumn("is_stored", F.lit(1))
    )


def _compute_count_deltas(dials: DataFrame) -> DataFrame:
    """Count each row at its new attempt number and retract stored rows from their old one."""
    is_connect = F.col("is_connect")
    is_stored = F.col("is_stored")
    split = HotKeySplit.plan(dials, _LEAD_KEY, DIAL_ORDER)
    running_totals = split.sum_before(
        split.spread(dials),
        {
            "dials_now": F.col("dials"),
            "connects_now": is_connect,
            "dials_then": F.col("dials") * is_stored,
            "connects_then": is_connect * is_stored,
        },
    )

    def build_delta(suffix: str, sign: Column) -> Column:
        counts = (
            F.lit(1),
            is_connect,
            is_connect * flag(F.col(f"connects_{suffix}") == 0),
        )
        return F.struct(
            (F.col(f"dials_{suffix}") + 1).cast("int").alias("n_tentativa"),
            *(
                (sign * count).alias(name)
                for name, count in zip(_MEASURES, counts, strict=True)
            ),
        )

    row_deltas = F.inline(
        F.array(build_delta("now", F.lit(1)), build_delta("then", -is_stored))
    )
    deltas = (
        running_totals.select("macro_product", row_deltas)
        .groupBy(*COUNT_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    return deltas.filter(F.greatest(*map(F.abs, _MEASURES)) > 0)
