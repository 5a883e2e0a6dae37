"""Merge-on-read upserts on plain Parquet. Cost scales with the change set, not the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyield.sources import files
from dialyield.sources.buckets import LeadBuckets
from dialyield.sources.session import PARQUET_DEFAULTS, session_defaults

# Upserting a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "is_removed"

_VERSION_COLUMN = "version"
_CHANGES, _SNAPSHOTS = "changes", "snapshots"

# Maximum number of bucket files a task writes concurrently, and their shared write buffer size.
_MAX_OPEN_FILES = 32
_BUFFERED_BYTES = 256 * 2**20

# Identifies a change set or snapshot directory as (kind, version).
_Part = tuple[str, int]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key, stored as versioned change sets.

    A change set is visible only once committed, so readers never see a partial write, and retrying
    a version after a failure is idempotent. Change sets are compacted into a snapshot when there
    are at least ``compact_after`` of them and their total size reaches that of the base data, or
    unconditionally at ``max_changes``. Superseded directories are no longer read, but the table
    owner must expire them. Concurrent writers are not supported. With ``buckets``, filtering on
    the bucket column prunes partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    buckets: LeadBuckets | None = None
    compact_after: int = 10
    max_changes: int = 300

    def last_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None."""
        parts = self._parts(before)
        return parts[-1][1] if parts else None

    def upsert(self, df: DataFrame, version: int, balanced: bool = False) -> None:
        """Upsert ``df``, which must have one row per key, as ``version``.

        Set ``balanced`` if rows are already evenly distributed across tasks. This skips the
        shuffle unless the bucket count exceeds the per-task open file limit.
        """
        self._write(df, (_CHANGES, version), balanced)
        # This version may still be retried, so only compact earlier versions.
        prior_parts = self._parts(before=version)
        base, changes = prior_parts[:1], prior_parts[1:]
        should_compact = len(changes) >= self.compact_after and self._size(
            changes
        ) >= self._size(base)
        if should_compact or len(changes) >= self.max_changes:
            self._write(self.read(before=version), (_SNAPSHOTS, prior_parts[-1][1]))

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        return self._live(self._load([(_CHANGES, version)]))

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current table state, or the state just before version ``before``.

        ``only`` filters rows before versions are merged. If it keeps one version of a key, it must
        also keep all later versions.
        """
        parts = self._parts(before)
        if not parts:
            raise ValueError(f"Nothing has been stored in {self.path} yet")
        df = only(self._load(parts[:1]))
        if len(parts) > 1:
            changes = only(self._load(parts[1:]))
            unchanged = df.join(
                changes.select(*self.keys), list(self.keys), "left_anti"
            )
            df = unchanged.unionByName(
                self._newest(changes) if len(parts) > 2 else changes
            )
        return self._live(df)

    def _newest(self, changes: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        ranked = changes.withColumn("_recency", F.row_number().over(window))
        return ranked.filter(F.col("_recency") == 1).drop("_recency")

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the latest snapshot, if any, and subsequent change sets, oldest first."""
        snapshot = self._committed(_SNAPSHOTS, -1, before)[-1:]
        return snapshot + self._committed(
            _CHANGES, snapshot[0][1] if snapshot else -1, before
        )

    def _committed(self, kind: str, after: int, before: int | None) -> list[_Part]:
        prefix = f"{_VERSION_COLUMN}="
        names = files.list_folder(self.spark, files.join(self.path, kind))
        versions = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        candidates = [
            v for v in sorted(versions) if v > after and (before is None or v < before)
        ]
        return [
            (kind, v)
            for v in candidates
            if files.exists(self.spark, self._marker((kind, v)))
        ]

    def _folder(self, part: _Part) -> str:
        kind, version = part
        return files.join(self.path, kind, f"{_VERSION_COLUMN}={version}")

    def _marker(self, part: _Part) -> str:
        return files.join(self._folder(part), "_SUCCESS")

    def _size(self, parts: Sequence[_Part]) -> int:
        return sum(files.size(self.spark, self._folder(part)) for part in parts)

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.option("basePath", files.join(self.path, parts[0][0]))
        df = reader.parquet(*map(self._folder, parts))
        if self.buckets:
            self.buckets.check(df.columns)
        return df.withColumn(_VERSION_COLUMN, F.col(_VERSION_COLUMN).cast("long"))

    def _write(self, df: DataFrame, part: _Part, balanced: bool = False) -> None:
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        output_dir = self._folder(part)
        with session_defaults(df.sparkSession, PARQUET_DEFAULTS):
            if self.buckets:
                self._write_buckets(df, output_dir, balanced)
            else:
                df.write.mode("overwrite").parquet(output_dir)
        # Create the _SUCCESS marker explicitly, since some clusters disable it.
        files.touch(self.spark, self._marker(part))

    def _write_buckets(self, df: DataFrame, output_dir: str, balanced: bool) -> None:
        bucket_col = self.buckets.name
        num_buckets = self.buckets.count
        bucketed = df.select("*", self.buckets.column())
        options = {}
        spark_conf = {}
        if balanced and num_buckets <= _MAX_OPEN_FILES:
            # Spark falls back to a sort-based write as soon as a task reaches this open file limit.
            spark_conf["spark.sql.maxConcurrentOutputFileWriters"] = str(
                num_buckets + 1
            )
            options["parquet.block.size"] = str(_BUFFERED_BYTES // num_buckets)
        else:
            bucketed = bucketed.hint("rebalance", bucket_col)
        writer = bucketed.write.mode("overwrite").options(
            partitionOverwriteMode="static", **options
        )
        with session_defaults(df.sparkSession, spark_conf):
            writer.partitionBy(bucket_col).parquet(output_dir)
        if not files.has_partitions(self.spark, output_dir):
            df.limit(0).write.parquet(files.join(output_dir, f"{bucket_col}=0"))

    def _live(self, df: DataFrame) -> DataFrame:
        active_rows = df.filter(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _VERSION_COLUMN
        )
        return active_rows.drop(self.buckets.name) if self.buckets else active_rows
