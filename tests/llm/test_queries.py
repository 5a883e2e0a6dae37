"""Test the digests and scores that the queries return for the sample tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
import sentencepiece

from dialyield.llm import queries
from dialyield.llm.byte_pairs import get_tokenizer_path
from dialyield.llm.pieces import DEFAULT_MODEL
from tests.llm.test_credentials import strong_spans
from tests.llm.test_personal_data import plain_spans
from tests.support import to_records, to_sorted_tuples


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, spans_of, kinds",
    [
        (queries.personal_data_report, plain_spans, ["email", "ip", "card", "phone"]),
        (queries.secret_report, strong_spans, ["assign", "access", "hex"]),
    ],
)
def test_span_counts_and_digests(spark, sample_tables, query, spans_of, kinds):
    expected = []
    for doc_id, text in read_column_by_id(sample_tables, "documents", "text").items():
        spans = spans_of(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append(
            (
                doc_id,
                *counts,
                digest(",".join("{}:{}:{}".format(*span) for span in spans)),
            )
        )
    columns = ["doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256"]
    assert to_sorted_tuples(query(spark, sample_tables), *columns) == expected


def test_round_trip_digests_match_sentencepiece(spark, sample_tables):
    tokenizer = sentencepiece.SentencePieceProcessor(get_tokenizer_path(DEFAULT_MODEL))
    texts = read_column_by_id(sample_tables, "documents", "text")
    assert to_sorted_tuples(queries.piece_round_trip(spark, sample_tables)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, tokenizer.encode([text or "" for text in texts.values()])
        )
    ]


def test_toxicity_model_beats_baseline_on_held_out_split(spark, sample_tables):
    labels = read_column_by_id(sample_tables, "labels", "toxic")
    rows = to_records(queries.toxicity_scores(spark, sample_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    held_out = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    errors = sum(predicted != label for predicted, label in held_out)
    baseline_errors = sum(label for _, label in held_out)
    assert errors < baseline_errors / 2
