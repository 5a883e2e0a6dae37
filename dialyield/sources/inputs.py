"""Read a job's input tables and conform them to their declared schemas."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from os import PathLike
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialyield.settings import DEFAULTS, Settings
from dialyield.sources import files
from dialyield.sources.schemas import SCHEMAS
from dialyield.validation import require_columns

# A directory containing <table>.parquet, or a mapping from table to catalogue name or DataFrame.
Source = str | PathLike | Mapping[str, str | DataFrame]


class Inputs:
    """Lazily loads each input table and validates it against its declared schema."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._conform(self._as_stored(table), table)
        return self._opened[table]

    def check(self, *tables: str) -> None:
        """Validate ``tables`` eagerly so that the job fails fast on a missing column."""
        for table in tables:
            self[table]

    def fingerprint(self, table: str) -> str:
        """Return a hash of the table's file metadata, or a new random value if it has no files."""
        paths = sorted(unquote(uri).rpartition("/") for uri in self[table].inputFiles())
        if not paths:
            return uuid.uuid4().hex
        # Spark generates new file names on every write, but sheets are overwritten in place, so
        # include the size and modification time.
        stats_by_dir = {
            directory: files.get_file_stats(self.spark, directory)
            for directory in {p[0] for p in paths}
        }
        metadata = [
            (directory, name, stats_by_dir[directory].get(name))
            for directory, _, name in paths
        ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream of its existing rows followed by newly appended ones."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.settings.streaming.max_batch_bytes,
            # By default, Spark skips files more than a week older than the newest one.
            maxFileAge="36500d",
        )
        if isinstance(self._source, Mapping):
            raw_df = self._as_stored(table)
            source = self._source[table]
            return self._conform(
                reader.table(source) if isinstance(source, str) else raw_df, table
            )
        read_schema = self._as_stored(table).select(*SCHEMAS[table]).schema
        # The file source treats a plain path as a directory; a glob also matches a single file.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self._source))
        pattern = files.join(escaped_dir, f"{{{table}.parquet}}")
        return self._conform(reader.schema(read_schema).parquet(pattern), table)

    def _as_stored(self, table: str) -> DataFrame:
        # Passing the declared schema to the reader would silently fill missing columns with nulls.
        if not isinstance(self._source, Mapping):
            raw_df = self.spark.read.parquet(
                files.join(self._source, f"{table}.parquet")
            )
        elif table not in self._source:
            raise ValueError(f"No source is given for the table {table}")
        else:
            source = self._source[table]
            raw_df = self.spark.table(source) if isinstance(source, str) else source
        require_columns(raw_df, SCHEMAS[table], table)
        return raw_df

    def _conform(self, raw_df: DataFrame, table: str) -> DataFrame:
        actual_types = dict(raw_df.dtypes)
        time_zone = self.settings.scope.time_zone

        def cast_column(name: str, dtype: str) -> Column | str:
            if actual_types[name] == dtype:
                return name
            column = F.col(name)
            if (actual_types[name], dtype) == ("timestamp_ntz", "timestamp"):
                column = F.concat(column.cast("string"), F.lit(f" {time_zone}"))
            return column.cast(dtype).alias(name)

        return raw_df.select(
            *(cast_column(name, dtype) for name, dtype in SCHEMAS[table].items())
        )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows that has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
