"""Rows from previous micro-batches, stored in tables instead of Spark's state store.

Rows may arrive arbitrarily late, so no watermark could evict that state, and a stateful operator
can't pre-aggregate or salt a hot key. A table uses no memory, lets each batch read only the
relevant partitions, and works with the batch operators that handle skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.sources import files
from dialyield.sources.scratch import materialize
from dialyield.sources.session import PARQUET_DEFAULTS, session_defaults

WEEK_COLUMN = "week"

_BATCH_COLUMN = "batch"


def to_epoch_week(date_col: Column | str) -> Column:
    """Convert a date to the number of whole weeks since the Unix epoch."""
    return F.floor(F.unix_date(date_col) / 7).cast("int").alias(WEEK_COLUMN)


def get_weeks_in_range(
    df: DataFrame, date_col: str, before: int = 0, after: int = 0
) -> list[int]:
    """Return the epoch weeks from ``before`` days before to ``after`` days after each row's date.

    The collected result is bounded by the date range, not the row count.
    """
    weeks = F.sequence(
        to_epoch_week(F.date_sub(date_col, before)),
        to_epoch_week(F.date_add(date_col, after)),
    )
    return sorted(week for (week,) in df.select(F.explode(weeks)).distinct().collect())


@dataclass(frozen=True)
class HistoryTable:
    """A Parquet table partitioned by the integer column ``part``, then by batch ID."""

    path: str
    part: str

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently; a retry overwrites its partitions."""
        batch_df = df.withColumn(_BATCH_COLUMN, F.lit(batch_id)).hint(
            "rebalance", self.part
        )
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_defaults(df.sparkSession, PARQUET_DEFAULTS):
            writer.partitionBy(self.part, _BATCH_COLUMN).parquet(self.path)

    def before(
        self, batch_id: int, partitions: Sequence[int], template_df: DataFrame
    ) -> DataFrame:
        """Read batches before ``batch_id`` from ``partitions``, using ``template_df``'s schema."""
        spark = template_df.sparkSession
        partition_names = {f"{self.part}={value}" for value in partitions}
        partition_paths = [
            files.join(self.path, n)
            for n in files.list_folder(spark, self.path)
            if n in partition_names
        ]
        if not partition_paths:
            return template_df.limit(0)
        stored = (
            spark.read.schema(template_df.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return stored.filter(F.col(_BATCH_COLUMN) < batch_id).select(
            *template_df.columns
        )


def deduplicate_batch(
    df: DataFrame,
    batch_id: int,
    history: HistoryTable,
    date_col: str,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return the batch's distinct, previously unseen rows and record their keys in ``history``.

    Exact duplicates are combined map-side. Rows are matched against earlier batches on
    ``key_cols``, reading only the week partitions covered by ``date_col``.
    """
    new_rows = materialize(df.distinct(), "arrived")
    if batch_id:
        seen_keys = history.before(
            batch_id, get_weeks_in_range(new_rows, date_col), new_rows.select(*key_cols)
        )
        # Wrap the join keys in a struct for null-safe equality.
        seen_keys = seen_keys.select(F.struct(*key_cols).alias("known"))
        new_rows = materialize(
            new_rows.join(
                seen_keys, F.struct(*key_cols) == F.col("known"), "left_anti"
            ),
            "new",
        )
    history.add(new_rows.select(*key_cols, to_epoch_week(date_col)), batch_id)
    return new_rows
