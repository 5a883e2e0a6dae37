"""DataFrame helpers shared by the operators: input preparation, skew-safe joins and aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Session config key for the maximum row count at which a narrow table is broadcast.
BROADCAST_ROWS = "spark.dialyield.llm.broadcastRows"

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_FILTER_WORDS = (
    4  # 64-bit words per Bloom filter block; a hash sets one bit in each
)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few MB, unless the session already sets a limit.

    Spark's default of 10,000 rows suits narrow rows, but full documents then use hundreds of MB of
    off-heap memory per task. The setting is not restored, because it is only read at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as long) and ``text`` (null as empty), avoiding name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def row_key() -> Column:
    """Return a document join key that also works when ``doc_id`` is null or duplicated."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version")
    )


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS, "1000000"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(df) if df.count() <= _get_broadcast_row_limit(df) else df


def join_on_hash(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a large DataFrame with few matches to a materialized table on a 64-bit hash key.

    A small table is broadcast. Otherwise a broadcast Bloom filter prunes ``df`` before the shuffle.
    """
    row_limit = _get_broadcast_row_limit(lookup_df)
    if lookup_df.count() <= row_limit:
        return df.join(F.broadcast(lookup_df), key)
    return apply_bloom_filter(df, lookup_df, key, max(row_limit, 1)).join(
        lookup_df, key
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, filter_rows: int
) -> DataFrame:
    """Keep rows whose hash ``key`` may be in ``lookup_df``, using a split-block Bloom filter.

    At most ``filter_rows`` rows are broadcast, regardless of table size. The false positive rate is
    about 1 in 1,000 with 10 hashes per filter row, and about 1 in 10 with 50.
    """
    block_id = F.pmod(F.shiftright(key, 6 * _BLOOM_FILTER_WORDS), F.lit(filter_rows))
    masks = [
        F.expr(f"shiftleft(1L, int(shiftright(`{key}`, {6 * word}) & 63))")
        for word in range(_BLOOM_FILTER_WORDS)
    ]
    bloom_df = lookup_df.groupBy(block_id.alias("filter_block")).agg(
        F.array(*map(F.bit_or, masks)).alias("filter_words")
    )
    bit_checks = [
        F.col("filter_words")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(masks)
    ]
    filtered_df = df.join(
        F.broadcast(bloom_df), [block_id == F.col("filter_block"), *bit_checks]
    )
    return filtered_df.drop(*bloom_df.columns)


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, keep: bool = True
) -> DataFrame:
    """Semi-join on ``key`` to a materialized one-column table, or anti-join if ``keep=False``."""
    key_alias = "_" * max(map(len, df.columns)) + "key"
    lookup_df = broadcast_if_small(keys_df.toDF(key_alias))
    return df.join(
        lookup_df, key == F.col(key_alias), "left_semi" if keep else "left_anti"
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, specified as ``name=(F.min, F.max or F.sum, column)``.

    This acts as a window over ``keys`` without moving a whole group to one partition. Rows are
    salted by the column ``salt_by``, one partial aggregate per salt is merged, and the results are
    joined back on key and salt. Rows with a null key are dropped.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    subtotals_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = subtotals_df.withColumns(
        {name: spec[0](name).over(group_window) for name, spec in aggregations.items()}
    )
    return salted_df.join(totals_df, [*keys, "salt"]).drop("salt")
