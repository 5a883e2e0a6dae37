"""Tests that skew-aware operators match native Spark results and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialyield.operators import skew
from dialyield.operators.skew import HotKeySplit
from tests.support import assert_same_rows, session_settings, to_sorted_tuples

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(
        spark,
        {
            skew.SMALL_TABLE_BYTES: "0",
            skew.HOT_KEY_ROWS: "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def rows(spark):
    """Skewed data: key 7 and the null key each hold a third of the rows; half share a timestamp."""
    row_id = F.col("id")
    id_hash = F.pmod(F.xxhash64(row_id), 10**9)
    return spark.range(ROW_COUNT).select(
        row_id,
        F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 2000).alias("key"),
        F.when(row_id % 5 > 0, row_id % 2).alias("kind"),
        F.timestamp_micros(
            F.when(id_hash % 2 == 0, 5 * 10**8).otherwise(id_hash)
        ).alias("at"),
        F.when(row_id % 7 > 0, id_hash % 1000).alias("amount"),
    )


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_split_aggregates_match_window_functions(rows):
    split = HotKeySplit.plan(rows, ["key"], ["at", "id"])
    amount = F.col("amount")
    result_df = split.sum_before(split.spread(rows), {"sum": amount}, within=["kind"])
    result_df = split.totals(
        split.max_before(result_df, {"max": amount}), {"total": F.sum(amount)}
    )

    def preceding_window(*partition_cols):
        window = Window.partitionBy(*partition_cols).orderBy("at", "id")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    expected_df = rows.withColumns(
        {
            "sum": F.coalesce(
                F.sum(amount).over(preceding_window("key", "kind")), F.lit(0)
            ),
            "max": F.max(amount).over(preceding_window("key")),
            "total": F.sum(amount).over(Window.partitionBy("key")),
        }
    )
    assert len(split.hot) == 2 and not split.has_pile
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)
    assert (
        largest_partition_share(split.spread(rows))
        < 0.25
        < largest_partition_share(rows.repartition("key"))
    )


def test_heavily_repeated_row_is_deduplicated_before_shuffle(spark, rows):
    first_row = rows.first()
    duplicates_df = spark.range(ROW_COUNT // 2).select(
        *(F.lit(v).alias(k) for k, v in first_row.asDict().items())
    )
    input_df = rows.union(duplicates_df)
    split = HotKeySplit.plan(input_df, ["key"], ["at", "id"])
    assert split.has_pile
    assert_same_rows(split.spread_distinct(input_df).select(*rows.columns), rows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(3000).select(
        (F.col("id") % 1500).cast("int").alias("key"), F.expr("id AS n")
    )
    assert_same_rows(
        skew.skew_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_keys(spark, rows):
    lookup_df = spark.range(2000).toDF("key")
    assert largest_partition_share(skew.skew_join(rows, lookup_df, ["key"])) < 0.25


def test_explode_range_distributes_large_range_across_partitions(spark):
    range_df = skew.explode_range(spark.range(1), F.lit(5), F.lit(400_004), "n")
    assert range_df.agg(
        F.min("n"), F.max("n"), F.count("n"), F.count_distinct("n")
    ).first() == (
        5,
        400_004,
        400_000,
        400_000,
    )
    assert largest_partition_share(range_df) < 0.2


def test_top_n_per_group_matches_row_number_window(rows):
    order_by = [F.desc("amount"), F.asc("id")]
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    )
    assert_same_rows(
        skew.top_n_per_group(rows, ["kind"], order_by, 1500, "rank"),
        ranked_df.filter("rank <= 1500"),
    )


def test_exact_median_matches_builtin_median(rows):
    values_df = rows.select(
        "key", (F.col("amount") * F.col("id") % 9973).alias("value")
    )
    counts_df = values_df.groupBy("key", "value").count()
    expected_df = values_df.dropna(subset="value").groupBy("key").agg(F.median("value"))
    assert to_sorted_tuples(
        skew.exact_median(counts_df, ["key"], "value", "count")
    ) == to_sorted_tuples(expected_df)


def test_split_supports_thousands_of_hot_keys(spark):
    df = spark.range(ROW_COUNT).withColumn("key", F.col("id") % 3000)
    with session_settings(spark, {skew.HOT_KEY_ROWS: "10"}):
        split = HotKeySplit.search(df, ["key"], ["id"])
    assert len(split.hot) == 3000
    assert split.spread(df).select(*split.columns).distinct().count() > 10 * 3000
