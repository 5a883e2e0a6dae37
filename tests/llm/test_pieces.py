"""Test SentencePiece encoding and decoding against the reference library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from dialyield.llm.byte_pairs import get_tokenizer_path
from dialyield.llm.pieces import (
    DEFAULT_MODEL,
    Codec,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import make_documents_df, sort_null_safe, make_edge_case_rows
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(get_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return Codec(read_vocabulary())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aeinst ▁\r\n=-.") | st.text(" =*"), min_size=1, max_size=4
    )
)
def test_encode_matches_sentencepiece(library, codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_merge_rank_tie_breaking_matches_sentencepiece(library, codec):
    texts = [
        fragment * n + suffix
        for fragment in (" ", "=", "-", "a", "ha")
        for n in range(70)
        for suffix in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(3, 300) | st.integers(259, 31999), max_size=12))
def test_decode_matches_sentencepiece(library, codec, ids):
    sequences = [ids, [1, *ids, 2], [0, *ids]]
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        *map(library.decode, sequences)
    ]


def test_edge_case_rows_round_trip(spark, library):
    rows = [(i, text and text[:150_000]) for i, text in make_edge_case_rows()] + [
        (1, "  two ▁ marks\r\n")
    ]
    expected_ids = [(i, library.encode(text or "")) for i, text in rows]
    encoded_df = encode_documents(make_documents_df(spark, rows), round_trip=True)
    assert sort_null_safe(to_sorted_tuples(encoded_df)) == sort_null_safe(
        (i, ids, library.decode(ids)) for i, ids in expected_ids
    )


def test_decoding_skips_nulls(spark, library):
    rows = [(1, None), (2, [None, *library.encode("a word")])]
    decoded_df = decode_documents(
        literal_table(spark, rows, "doc_id long, ids array<int>")
    )
    assert to_sorted_tuples(decoded_df) == [(1, ""), (2, "a word")]


def test_empty_input(spark):
    assert (
        to_sorted_tuples(
            decode_documents(encode_documents(make_documents_df(spark, [])))
        )
        == []
    )
