"""Tests for the toxicity classifier, using synthetic texts with mild insults."""

import random

import numpy as np
import pytest

from dialyield.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    words,
)
from tests.support import to_sorted_tuples

# The non-toxic phrases reuse the same words, so the classifier must learn word order.
TOXIC_PHRASES = ("get lost", "shut {} mouth", "you NITWIT")
NON_TOXIC_PHRASES = ("lost get", "mouth {} shut", "you")
SMALL_SHARDS = TrainingConfig(shard_bytes=100_000)


def generate_labelled_texts(count):
    rng = random.Random(0)
    vocabulary = words("vocabulary", 400)
    for doc_id in range(count):
        toxic = int(rng.random() < 0.25)
        tokens = rng.choices(vocabulary, k=rng.randint(5, 60))
        phrase = rng.choice(TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES).format(
            rng.choice(vocabulary)
        )
        tokens.insert(rng.randint(0, len(tokens)), phrase)
        yield doc_id, " ".join(tokens), toxic


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(generate_labelled_texts(1200))
    labels = [(i, toxic) for i, _, toxic in rows[:900]]
    labels += [labels[0], (None, 1), (1000, None), (1001, 7), (9001, 0), (77777, 1)]
    return (
        rows,
        make_documents_df(
            spark, [*((i, text) for i, text, _ in rows), *make_edge_case_rows()]
        ),
        make_labels_df(spark, labels),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus[1:], SMALL_SHARDS)


def test_sparse_model_is_accurate_on_held_out_data(corpus, model):
    rows, docs_df, _ = corpus
    scored = to_sorted_tuples(score_toxicity(docs_df, model))
    assert sort_null_safe((i,) for i, _, _ in scored) == sort_null_safe(
        to_sorted_tuples(docs_df, "doc_id")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored
    )
    predictions = {i: predicted for i, _, predicted in scored}
    assert np.mean([predictions[i] == toxic for i, _, toxic in rows[900:]]) > 0.97
    assert len(model.weights) < 500


def test_model_is_independent_of_partitioning(corpus, model):
    _, docs_df, labels_df = corpus
    refitted = fit_toxicity(
        docs_df.repartition(5), labels_df.repartition(3), SMALL_SHARDS
    )
    assert (refitted.keys == model.keys).all() and (
        refitted.weights == model.weights
    ).all()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    filler = "zzz " * 400_000
    docs_df = make_documents_df(
        spark, [(1, filler), (2, filler + "you nitwit"), (3, None), (None, "")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id") == [(None,), (1,), (3,)]


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert to_sorted_tuples(
        score_toxicity(make_documents_df(spark, [(1, "get lost")]), model)
    ) == [(1, pytest.approx(0.1), 0)]
    assert to_sorted_tuples(score_toxicity(make_documents_df(spark, []), model)) == []
