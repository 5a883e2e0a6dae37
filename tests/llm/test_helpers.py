"""Test array-based tokenisation, group totals, the Bloom filter and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialyield.llm.components import connected_components, find_tile_roots
from dialyield.llm.grouping import apply_bloom_filter, with_group_totals
from dialyield.llm.text_arrays import split_on_whitespace, split_text_batches
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import find_connected_components
from tests.support import to_sorted_tuples


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb é😀\x00\t\r\x1f\xa0", max_size=40),
        min_size=2,
        max_size=6,
    )
)
def test_tokens_match_regex_and_hash_consistently(texts):
    result = split_on_whitespace(pa.array(texts, pa.string()).slice(1))
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts[1:]]
    tokens = [
        result.data[a:b].tobytes().decode() for a, b in zip(result.starts, result.ends)
    ]
    assert [tokens[a:b] for a, b in zip(result.bounds, result.bounds[1:])] == expected
    hashes = result.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_batch_splitting_preserves_rows():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 100, "d"]
    batches = list(split_text_batches([pa.record_batch({"text": texts})], size=20))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_group_totals_are_added_to_every_row_of_hot_key(spark):
    df = spark.range(3000).withColumn(
        "group", F.when(F.col("id") >= 5, 5).otherwise(F.col("id"))
    )
    totals_df = with_group_totals(
        df, ["group"], "id", last=(F.max, "id"), n=(F.sum, F.lit(1))
    )
    actual = to_sorted_tuples(totals_df.groupBy("group", "last", "n").count())
    assert actual == [*((i, i, 1, 1) for i in range(5)), (5, 2999, 2995, 2995)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(205_000).withColumn("key", F.xxhash64("id"))
    filtered_df = apply_bloom_filter(df, df.filter("id < 5000"), "key", filter_rows=500)
    assert filtered_df.columns == df.columns
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 400


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, i) for i in range(100, 600)),
        (-3, -3),
        (None, 7),
    ]
    roots_df = connected_components(literal_table(spark, edges, "a long, b long"))
    assert dict(to_sorted_tuples(roots_df)) == {i: 0 for i in range(1, 40)} | {
        i: 100 for i in [*range(101, 600), 900]
    }


def test_tile_roots_match_connected_components():
    rng = np.random.default_rng(0)
    row_ids = rng.permutation(50)[:30]
    column_ids = rng.permutation(50)[:30]
    adjacency = rng.random((30, 30)) < 0.03
    roots = find_connected_components(
        range(50), [(row_ids[i], column_ids[j]) for i, j in zip(*np.nonzero(adjacency))]
    )
    assert find_tile_roots(adjacency, row_ids, column_ids).tolist() == [
        roots[i] for i in [*row_ids, *column_ids]
    ]
