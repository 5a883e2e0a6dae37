"""Tests for the Feistel permutation and the document round trip through training shards."""

import hashlib

import numpy as np
import pytest

from dialyield.llm.byte_pairs import build_encoding, read_ranks
from dialyield.llm.feistel import permute
from dialyield.llm.training_order import (
    read_manifest,
    read_sequences,
    write_training_order,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_records, session_settings

ROWS = [
    *((i, generate_text(i, 3 * i)) for i in range(30)),
    (30, "<|endoftext|> is only text"),
    *((i, text and text[:20_000]) for i, text in make_edge_case_rows()),
]
SIZES = {"sequence_tokens": 64, "shard_sequences": 100}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_different_keys_give_uncorrelated_permutations_on_large_domain():
    values, size = np.arange(5000), 10**15
    first, second = (permute(values, size, key) for key in ("a", "b"))
    assert (
        first.max() < size
        and np.abs(np.corrcoef([values, first, second]) - np.eye(3)).max() < 0.05
    )
    with pytest.raises(ValueError):
        permute([5], 5, "a")


def test_shards_round_trip_and_resume_from_any_offset(spark, tmp_path):
    output_dir = str(tmp_path / "first")
    rerun_uri = (tmp_path / "again").as_uri()
    index = to_records(
        write_training_order(
            make_documents_df(spark, ROWS), output_dir, **SIZES
        ).orderBy("slot")
    )
    manifest = read_manifest(output_dir)
    sequences = np.stack(list(read_sequences(output_dir)))
    assert manifest.n_shards > 3 and [row["slot"] for row in index] == list(
        range(len(sequences))
    )
    assert [row["sha256"] for row in index] == [
        hashlib.sha256(ids).hexdigest() for ids in sequences
    ]
    assert sum(row["n_tokens"] for row in index) == manifest.n_tokens
    assert {i for row in index for i in row["doc_ids"]} == {
        i for i, text in ROWS if text
    }

    token_stream = sequences[np.argsort([row["sequence_id"] for row in index])].ravel()[
        : manifest.n_tokens
    ]
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == manifest.end_id) + 1
    )[:-1]
    texts = build_encoding(read_ranks()).decode_batch(
        [ids[:-1].tolist() for ids in encoded_docs]
    )
    assert sorted(texts) == sorted(text for _, text in ROWS if text)

    for start in (1, 100, 257, len(sequences), len(sequences) + 5):
        assert [ids.tolist() for ids in read_sequences(output_dir, start)] == sequences[
            start:
        ].tolist()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_training_order(
            make_documents_df(spark, ROWS[::-1]).repartition(5),
            rerun_uri,
            passes=1,
            **SIZES,
        )
    assert (np.stack(list(read_sequences(rerun_uri))) == sequences).all()
    with pytest.raises(FileExistsError):
        write_training_order(make_documents_df(spark, ROWS), output_dir)


def test_empty_input_writes_no_sequences(spark, tmp_path):
    assert (
        to_records(write_training_order(make_documents_df(spark, []), str(tmp_path)))
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
