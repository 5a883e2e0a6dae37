"""Test the corpus pipeline on synthetic documents, each with one known data quality issue."""

import sentencepiece

import corpus_pipeline
from dialyield.llm.byte_pairs import get_tokenizer_path
from dialyield.llm.pieces import DEFAULT_MODEL
from tests.llm.corpora import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_decontamination import make_benchmark_df
from tests.llm.test_toxicity import make_labels_df
from tests.support import to_sorted_tuples


def write_corpus(spark, data_dir, rows, labels, items):
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": make_labels_df(spark, labels),
        "benchmark": make_benchmark_df(spark, items),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [(i, generate_text(i, 80)) for i in range(60)]
    toxic = [(100 + i, f"{generate_text(100 + i, 40)} you nitwit") for i in range(20)]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " more")]
    contaminated = (300, f"{generate_text(300, 30)} {generate_text('item', 20)}")
    edge_cases = [(i, text and text[:20_000]) for i, text in make_edge_case_rows()]
    rows = [
        *clean,
        *toxic,
        *duplicates,
        contaminated,
        (400, "write to jo@mail.example"),
        *edge_cases,
    ]
    labels = [(i, 0) for i, _ in clean[:45]] + [(i, 1) for i, _ in toxic[:15]]
    data_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, generate_text("item", 20))]
    )

    tokenizer = sentencepiece.SentencePieceProcessor(get_tokenizer_path(DEFAULT_MODEL))
    actual = [
        (i, tokenizer.decode(ids))
        for i, ids in to_sorted_tuples(
            corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
        )
    ]
    expected = [
        *clean,
        (400, "write to [EMAIL]"),
        *((i, text or "") for i, text in set(edge_cases)),
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)


def test_masking_preserves_schema_and_updates_n_chars(spark):
    docs_df = make_documents_df(spark, [(1, "jo@mail.example"), (2, None)])
    masked_df = corpus_pipeline.mask_personal(spark, docs_df, "unused")
    assert masked_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(masked_df, "doc_id", "text", "n_chars") == [
        (1, "[EMAIL]", 7),
        (2, None, None),
    ]


def test_empty_inputs(spark, tmp_path):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
        )
        == []
    )
