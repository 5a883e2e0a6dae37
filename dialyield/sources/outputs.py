"""Read and write the tables in a job's output directory."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.sources import files
from dialyield.sources.scratch import new_scratch_path, scratch_scope
from dialyield.sources.session import PARQUET_DEFAULTS, session_defaults


class Outputs:
    """Named Parquet tables under an output directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else new_scratch_path(spark, "output")
        )

    def path(self, *names: str) -> str:
        """Return the path of the named table, model or streaming checkpoint."""
        return files.join(self.folder, *names)

    def exists(self, name: str) -> bool:
        """Return whether an output with this name exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        self._write(name, rows, partition_by)
        return self._read_like(name, rows)

    def keep_or_build(
        self,
        name: str,
        cache_key: object,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Build a table unless it was already built with ``cache_key``; return True on a cache hit.

        The cache key is any value whose ``repr`` captures all of the table's dependencies. A marker
        named after its hash is written last, so a partially written table is never reused.
        """
        digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:32]
        marker = self.path(name, f"_FINISHED_{digest}")
        if files.exists(self.spark, marker):
            return True
        with scratch_scope(self.spark):
            self._write(name, build(), partition_by)
        files.touch(self.spark, marker)
        return False

    def add_new(
        self, name: str, rows: DataFrame, key: str, dedup_tables: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose ``key`` is not in any of ``dedup_tables`` and return the table.

        Idempotent if ``dedup_tables`` includes the target: a retry adds no duplicates and completes
        an interrupted append.
        """
        new_rows = rows
        if dedup_tables:
            # Keys increase over time, so this range filter lets the scan skip most earlier loads.
            in_range = F.col(key).between(*rows.agg(F.min(key), F.max(key)).first())
            for table in dedup_tables:
                existing_keys = self._read_like(table, rows.select(key)).filter(
                    in_range
                )
                new_rows = new_rows.join(existing_keys, key, "left_anti")
        with session_defaults(rows.sparkSession, PARQUET_DEFAULTS):
            new_rows.write.mode("append").parquet(self.path(name))
        return self._read_like(name, rows)

    def _read_like(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*rows.columns)
        )

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with session_defaults(rows.sparkSession, PARQUET_DEFAULTS):
            writer.partitionBy(*partition_by).parquet(self.path(name))
            if partition_by and not files.has_partitions(self.spark, self.path(name)):
                rows.limit(0).write.mode("append").parquet(self.path(name))
