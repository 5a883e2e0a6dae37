"""Joins and ordered windows that stay parallel under data skew.

Manually dialled calls share one placeholder lead, and missing ids are all null. A plain window or
join would send all rows of such a key to one task. These operators detect hot keys by sampling and
distribute them across many tasks. Sampling only affects the query plan: results are always exact.

Three session settings tune this:

``spark.dialyield.smallTableBytes``
    Inputs up to this size may be broadcast, and skip hot key detection (16 MiB).
``spark.dialyield.hotKeyRows``
    Approximate row count at which a key is considered hot (100,000).
``spark.dialyield.fanOutTaskBytes``
    Target input bytes per task for steps that fan out rows (16 MiB).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dialyield.functions.numeric import or_zero
from dialyield.sources.files import estimate_input_bytes
from dialyield.sources.scratch import materialize

SMALL_TABLE_BYTES = "spark.dialyield.smallTableBytes"
HOT_KEY_ROWS = "spark.dialyield.hotKeyRows"
FAN_OUT_TASK_BYTES = "spark.dialyield.fanOutTaskBytes"

_MIN_HOT_KEY_CAPACITY = 65536
_MAX_SLICES = 1024
_MAX_BUCKETS = 16384
_BUCKETS_PER_TASK = 8
_MAX_UNROLLED_STEPS = 7
_SAMPLED_ROWS_PER_HOT_KEY = 50
_RANGE_BLOCK_SIZE = 2048
_UNKNOWN_SIZE = 2**63 - 1

_BUCKET_COLUMN = "_piece"


def is_small(df: DataFrame, num_partitions: int = 1) -> bool:
    """Check whether the input of ``df``, split over ``num_partitions``, fits the small-table limit.

    The input size bounds ``df`` itself as long as its transformations don't fan out rows. A source
    of unknown size counts as large. Does not trigger a Spark job.
    """
    max_bytes = int(df.sparkSession.conf.get(SMALL_TABLE_BYTES, str(16 * 2**20)))
    return estimate_input_bytes(df) <= max_bytes * num_partitions


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fan_out_partitions(df: DataFrame) -> int:
    """Return the partition count for a shuffle that precedes a fan-out of ``df``.

    By default, Spark coalesces partitions by shuffle size, which is a poor predictor of their size
    after the fan-out. This count scales with the input size instead. Does not trigger a Spark job.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    bytes_per_task = int(spark.conf.get(FAN_OUT_TASK_BYTES, str(16 * 2**20)))
    target_partitions = (
        math.ceil(input_bytes / bytes_per_task) if input_bytes < _UNKNOWN_SIZE else 0
    )
    return max(get_shuffle_partitions(spark), min(target_partitions, _MAX_BUCKETS))


def _get_bucket_count(spark: SparkSession) -> int:
    return min(_BUCKETS_PER_TASK * get_shuffle_partitions(spark), _MAX_BUCKETS)


def _sample_with_threshold(df: DataFrame) -> tuple[DataFrame, float]:
    """Return a small sample of ``df`` and the hot key threshold scaled to that sample."""
    hot_key_rows = int(df.sparkSession.conf.get(HOT_KEY_ROWS, "100000"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    return df.sample(fraction=fraction, seed=0), fraction * hot_key_rows


def _find_hot_key_hashes(
    sample: DataFrame, keys: Sequence[str], threshold: float
) -> dict[int, int]:
    """Map each hot key's hash to its sampled row count. Hashing handles nulls and any key type.

    The limit allows for eight keys per task. Any key beyond it therefore has under an eighth of
    one task's share of the rows, and is no larger than the buckets that splitting would produce.
    """
    max_keys = max(
        _MIN_HOT_KEY_CAPACITY,
        _BUCKETS_PER_TASK * get_shuffle_partitions(sample.sparkSession),
    )
    counts = sample.groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_keys = counts.filter(F.col("count") >= threshold).orderBy(
        F.desc("count"), "key"
    )
    return dict(hot_keys.limit(max_keys).collect())


def _is_key_in_hashes(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    # Build a SQL string so that a long list reaches the JVM in a single call.
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _replicate_hot_rows(
    lookup_df: DataFrame, is_hot: Column, num_buckets: int
) -> DataFrame:
    max_bucket = F.when(is_hot, num_buckets - 1).otherwise(0)
    return lookup_df.withColumn(
        _BUCKET_COLUMN, F.explode(F.sequence(F.lit(0), max_bucket))
    )


def _align_key_types(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of ``lookup_df`` to their types in ``df`` so that their hashes match."""
    target_types = dict(df.dtypes)
    source_types = dict(lookup_df.dtypes)
    casts = {
        key: F.col(key).try_cast(target_types[key])
        for key in keys
        if target_types[key] != source_types[key]
    }
    return lookup_df.withColumns(casts) if casts else lookup_df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    hot: Sequence[int] | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted with a hash of ``spread_by``
    (default: all columns), and their lookup rows are replicated once per salt. ``like`` is a
    cheaper DataFrame with the same hot keys, to sample instead of ``df``. ``hot`` supplies hot key
    hashes from an earlier sample. ``how`` must be an inner, left, semi or anti join.
    """
    on = list(on)
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    if hot is None:
        sample, threshold = _sample_with_threshold(
            (df if like is None else like).select(*on)
        )
        hot = _find_hot_key_hashes(sample, on, threshold)
    if not hot:
        return df.join(lookup_df, on, how)
    is_hot = _is_key_in_hashes(on, hot)
    num_salts = _get_bucket_count(df.sparkSession)
    salt = F.pmod(F.xxhash64(*(spread_by or df.columns)), num_salts).cast("int")
    salted = df.withColumn(_BUCKET_COLUMN, F.when(is_hot, salt).otherwise(0))
    replicated = _replicate_hot_rows(
        _align_key_types(lookup_df, df, on), is_hot, num_salts
    )
    return salted.join(replicated, [*on, _BUCKET_COLUMN], how).drop(_BUCKET_COLUMN)


@dataclass(frozen=True)
class HotKeySplit:
    """A partitioning plan for ordered per-key operations that splits hot keys into range buckets.

    ``spread`` shuffles the rows once, by key and bucket. The other methods expect that partitioning
    and reuse the shuffle. Values that depend on a key's other buckets are aggregated separately and
    joined back. Without hot keys, the methods fall back to plain windows and joins.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    hot: Sequence[int] = ()
    # Range boundaries: a constant array of the sort keys at which the buckets start.
    cuts: Column | None = None
    pieces: int = 1
    # Whether many rows share a single sort key, so that no range boundary can split them.
    has_pile: bool = False
    # Hot key hashes of a second set of columns, from the same sample, for a later ``skew_join``.
    hot_beside: Sequence[int] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        beside: Sequence[str] = (),
    ) -> HotKeySplit:
        """Build a plan with ``search``, skipping hot key detection for small inputs."""
        return (
            cls(keys, order_by)
            if is_small(df)
            else cls.search(df, keys, order_by, beside)
        )

    @classmethod
    def search(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        beside: Sequence[str] = (),
    ) -> HotKeySplit:
        """Sample ``df`` to find hot ``keys`` and ``order_by`` range boundaries that split them."""
        sample, threshold = _sample_with_threshold(
            df.select(*keys, *beside, _build_sort_key(df, order_by).alias("place"))
        )
        sample.persist()
        try:
            hot_counts = _find_hot_key_hashes(sample, keys, threshold)
            secondary_hashes = tuple(
                _find_hot_key_hashes(sample, beside, threshold) if beside else ()
            )
            if not hot_counts:
                return cls(keys, order_by, hot_beside=secondary_hashes)
            fraction = min(
                1.0, _get_bucket_count(df.sparkSession) / sum(hot_counts.values())
            )
            boundary_sample = sample.filter(_is_key_in_hashes(keys, hot_counts)).sample(
                fraction=fraction, seed=1
            )
            boundaries = [
                boundary
                for (boundary,) in boundary_sample.select(F.to_json("place")).collect()
            ]
        finally:
            sample.unpersist()
        array_type = ArrayType(sample.schema["place"].dataType)
        sorted_boundaries = F.sort_array(
            F.from_json(F.lit(f"[{','.join(boundaries)}]"), array_type)
        )
        # A sort key that is sampled repeatedly has enough rows to fill several buckets.
        has_hot_sort_key = any(count > 2 for count in Counter(boundaries).values())
        return cls(
            keys,
            order_by,
            tuple(hot_counts),
            sorted_boundaries,
            len(boundaries) + 1,
            has_hot_sort_key,
            secondary_hashes,
        )

    @property
    def columns(self) -> list[str]:
        """The partition columns used by ``spread``."""
        return [*self.keys, _BUCKET_COLUMN] if self.hot else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key and range bucket."""
        if self.hot:
            sort_key = F.when(self._is_hot, _build_sort_key(df, self.order))
            df = _with_range_bucket(df, sort_key, self.cuts, self.pieces)
        return df.repartition(*self.columns)

    def spread_distinct(
        self, df: DataFrame, within: Sequence[str] = (), tiebreakers: Sequence[str] = ()
    ) -> DataFrame:
        """Repartition like ``spread`` and deduplicate on the key, ``within`` and order columns.

        Among duplicates, keeps the row that sorts first by ``tiebreakers``.
        """
        if self.has_pile:
            df = df.dropDuplicates([*self.keys, *within, *self.order, *tiebreakers])
        window = Window.partitionBy(*self.columns, *within).orderBy(
            *self.order, *tiebreakers
        )
        is_new = F.row_number().over(window) == 1
        for name in self.order:
            is_new |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
        return (
            self.spread(df)
            .withColumn("_is_new", is_new)
            .filter("_is_new")
            .drop("_is_new")
        )

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Left-join a lookup table with few rows per key, on the keys and an optional condition."""
        if self.hot:
            lookup_df = _replicate_hot_rows(
                _align_key_types(lookup_df, df, self.keys), self._is_hot, self.pieces
            )
        aliases = {name: f"_their_{name}" for name in self.columns}
        join_conditions = [
            F.col(name) == F.col(alias) for name, alias in aliases.items()
        ]
        if condition is not None:
            join_conditions.append(condition)
        # The left side is already partitioned by the join keys, so a broadcast would save nothing.
        # A shuffle hash join avoids the sort, but can't spill.
        join_hint = (
            "shuffle_hash"
            if is_small(lookup_df, get_shuffle_partitions(df.sparkSession))
            else "merge"
        )
        lookup_df = lookup_df.withColumnsRenamed(aliases).hint(join_hint)
        return df.join(lookup_df, join_conditions, "left").drop(*aliases.values())

    def sum_before(
        self, df: DataFrame, values: Mapping[str, Column], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the sums of ``values`` over preceding rows with the same key and ``within``."""
        summed = self._before(
            df, values, within, F.sum, lambda a, b: or_zero(a) + or_zero(b)
        )
        return summed.withColumns({name: or_zero(name) for name in values})

    def max_before(
        self, df: DataFrame, values: Mapping[str, Column], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the maxima of ``values`` over preceding rows, or null if there are none."""
        return self._before(df, values, within, F.max, F.greatest)

    def totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add per-key ``aggregates`` to every row. Does not require ``spread``.

        With hot keys this scans ``df`` a second time, so it is cheaper to call before ``spread``.
        """
        if not self.hot:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        # Wrap the keys in a struct to make the join null-safe.
        keyed = df.withColumn("_key", F.struct(*self.keys))
        totals = keyed.groupBy("_key").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return skew_join(keyed, materialize(totals, "totals"), ["_key"]).drop("_key")

    @property
    def _is_hot(self) -> Column:
        return _is_key_in_hashes(self.keys, self.hot)

    def _before(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        within: Sequence[str],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding_rows = _preceding_rows_window([*self.columns, *within], self.order)
        partials = df.withColumns(
            {name: aggregate(v).over(preceding_rows) for name, v in values.items()}
        )
        if not self.hot:
            return partials
        group_cols = [*self.keys, *within]
        preceding_buckets = _preceding_rows_window(group_cols, [_BUCKET_COLUMN])
        offsets = (
            df.filter(self._is_hot)
            .groupBy(*group_cols, _BUCKET_COLUMN)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {name: aggregate(name).over(preceding_buckets) for name in values}
            )
        )
        aliases = {name: f"_their_{name}" for name in offsets.columns}
        offsets = materialize(offsets, "offsets").withColumnsRenamed(aliases)
        join_conditions = [
            F.col(name).eqNullSafe(F.col(aliases[name]))
            for name in (*group_cols, _BUCKET_COLUMN)
        ]
        return (
            partials.join(
                F.broadcast(offsets) if is_small(offsets) else offsets,
                join_conditions,
                "left",
            )
            .withColumns(
                {name: combine(F.col(name), F.col(aliases[name])) for name in values}
            )
            .drop(*aliases.values())
        )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a sort key struct, with timestamps as epoch microseconds so JSON keeps them exact."""
    dtypes = dict(df.dtypes)
    return F.struct(
        *(
            F.unix_micros(c).alias(c) if dtypes[c] == "timestamp" else c
            for c in order_by
        )
    )


def _with_range_bucket(
    df: DataFrame, sort_key: Column, boundaries: Column, num_buckets: int
) -> DataFrame:
    """Add a bucket id: the number of boundaries at or before ``sort_key``, or 0 if it is null.

    Uses binary search. A short search is unrolled into column expressions, which Spark compiles.
    A long one runs as a loop, because unrolling it makes the plan too expensive to optimise.
    """
    if num_buckets.bit_length() > _MAX_UNROLLED_STEPS:
        steps = F.lit([2**power for power in reversed(range(num_buckets.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        bucket_id = F.when(sort_key.isNotNull(), F.aggregate(steps, F.lit(0), advance))
        return df.withColumn(_BUCKET_COLUMN, or_zero(bucket_id))
    df = df.withColumns({"_place": sort_key, _BUCKET_COLUMN: F.lit(0)})
    for power in reversed(range(num_buckets.bit_length())):
        candidate = F.col(_BUCKET_COLUMN) + 2**power
        reaches_boundary = F.col("_place") >= F.get(boundaries, candidate - 1)
        df = df.withColumn(
            _BUCKET_COLUMN,
            F.when(reaches_boundary, candidate).otherwise(F.col(_BUCKET_COLUMN)),
        )
    return df.drop("_place")


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive.

    Long ranges are split across partitions. Identical ranges go to the same partitions unless they
    differ in the ``spread_by`` columns.
    """
    block_starts = F.sequence(
        start.cast("long"), end.cast("long"), F.lit(_RANGE_BLOCK_SIZE)
    )
    blocks = df.withColumn("_last", end).withColumn("_first", F.explode(block_starts))
    block_end = F.least(F.col("_first") + (_RANGE_BLOCK_SIZE - 1), F.col("_last"))
    return (
        blocks.repartition(
            get_shuffle_partitions(df.sparkSession), "_first", "_last", *spread_by
        )
        .withColumn(output_col, F.explode(F.sequence("_first", block_end)))
        .drop("_first", "_last")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_col``.

    ``order_by`` must define a total order. Each group is first salted and reduced to the top ``n``
    rows per salt, so the final sort only processes those candidates.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    candidates = take_top_n(df, *keys, F.pmod(F.xxhash64(*df.columns), num_salts))
    return take_top_n(candidates, *keys)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row.

    ``order_by`` must define a total ascending order. An unpartitioned window would run in one task,
    so large tables are split into ranges. ``df`` is scanned several times, so it should be
    materialized or cheap to recompute.
    """
    sort_cols = {f"_order_{index}": column for index, column in enumerate(order_by)}
    keyed = df.withColumns({"_all": F.lit(0), **sort_cols})
    split = HotKeySplit.search(keyed, ["_all"], list(sort_cols))
    summed = split.sum_before(split.spread(keyed), {output_col: value})
    return summed.select(*df.columns, (F.col(output_col) + value).alias(output_col))


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key, weighting rows by the frequency in ``weight_col``.

    Avoids Spark's built-in median, which collects a group's values in one task. Ignores nulls.
    """
    counts = counts.filter(F.col(value_col).isNotNull())
    split = HotKeySplit.search(counts, keys, [value_col])
    counts = split.totals(counts, {"observed": F.sum(weight_col)})
    ranked = split.sum_before(split.spread(counts), {"below": F.col(weight_col)})
    preceding_weight = F.col("below")
    contains_median = F.col("observed").between(
        preceding_weight * 2, (preceding_weight + F.col(weight_col)) * 2
    )
    return (
        ranked.filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
