"""Lifecycle management for a job's streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.settings import Streaming
from dialyield.sources.buckets import LeadBuckets
from dialyield.sources.keyed_table import KeyedTable
from dialyield.sources.outputs import Outputs
from dialyield.sources.scratch import scratch_scope
from dialyield.sources.session import PARQUET_DEFAULTS, session_defaults
from dialyield.streaming.history import WEEK_COLUMN, HistoryTable, deduplicate_batch

# State grows with the input, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


class StreamJob:
    """Registers and runs a job's sinks, each with its own checkpoint in the output directory."""

    def __init__(
        self, spark: SparkSession, output: str | None, settings: Streaming
    ) -> None:
        self.spark = spark
        self.outputs = Outputs(spark, output)
        self._pace = settings
        self._sinks: dict[str, DataStreamWriter] = {}

    def table(
        self, name: str, keys: Sequence[str], buckets: LeadBuckets | None = None
    ) -> KeyedTable:
        """Return a keyed table in the job's output directory."""
        return KeyedTable(self.spark, self.outputs.path(name), keys, buckets)

    def append(self, name: str, df: DataFrame) -> Callable[[], DataFrame]:
        """Register an exactly-once Parquet append sink and return a function that reads it."""
        path = self.outputs.path(name)
        self._sinks[name] = df.writeStream.format("parquet").option("path", path)
        return lambda: self.spark.read.schema(df.schema).parquet(path)

    def upsert(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Register a sink that upserts the rows of a streaming aggregation updated by each batch."""
        table = self.table(name, keys)
        self._sinks[name] = aggregated_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        )
        return table

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Register ``process_batch`` as a ``foreachBatch`` sink. It must be idempotent."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        self._sinks[name] = df.writeStream.foreachBatch(process_in_scratch_scope)

    def each_batch_of_new_dials(
        self,
        name: str,
        attempts: DataFrame,
        columns: Sequence[str],
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Like ``each_batch``, but deduplicate dials and pass only their ID and ``columns``."""
        seen_dials = HistoryTable(self.outputs.path("seen_dials", name), WEEK_COLUMN)

        def process_new_dials(batch_df: DataFrame, batch_id: int) -> None:
            new_dials = deduplicate_batch(
                batch_df, batch_id, seen_dials, "call_date", [ATTEMPT_ID]
            )
            process_batch(new_dials.select(ATTEMPT_ID, *columns), batch_id)

        required_columns = dict.fromkeys([ATTEMPT_ID, *columns, "call_date"])
        self.each_batch(name, attempts.select(*required_columns), process_new_dials)

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition of a Parquet table; a retry overwrites it."""
        self.outputs.replace(f"{name}/batch={batch_id}", df)

    def appended(self, name: str) -> DataFrame:
        """Read all batches of a table written by ``append_batch``."""
        return self.outputs.read(name).drop("batch")

    def run(self) -> None:
        """Process the available data and return, or run until stopped if an interval is set."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            # Each query copies the session configuration when it starts.
            with session_defaults(self.spark, _STATE_STORE_DEFAULTS | PARQUET_DEFAULTS):
                for name, sink in self._sinks.items():
                    checkpoint = self.outputs.path("checkpoints", name)
                    queries.append(
                        sink.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            # Poll the queries in turn so that any failure is raised while the others still run.
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
