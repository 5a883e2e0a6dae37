"""Test sparse suffix array repeat detection against a brute-force index of all token windows."""

import random
import re
from collections import defaultdict

import pytest

from dialyield.llm.repeats import PassageConfig, find_repeats, remove_repeats
from tests.llm.corpora import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_records, to_sorted_tuples


def brute_force_repeats(rows, window_size):
    tokens = {
        row: list(re.finditer(r"[^ \t-\r]+", row[1] or ""))
        for row in rows
        if row[0] is not None
    }
    windows = {
        row: list(zip(*([m[0] for m in matches[i:]] for i in range(window_size))))
        for row, matches in tokens.items()
    }
    doc_ids_by_window = defaultdict(set)
    for (doc_id, _), doc_windows in windows.items():
        for window in doc_windows:
            doc_ids_by_window[window].add(doc_id)

    def compute_coverage(row, predicate):
        covered = {
            i + k
            for i, w in enumerate(windows[row])
            if predicate(doc_ids_by_window[w])
            for k in range(window_size)
        }
        starts = sorted(tokens[row][i].start() for i in covered if i - 1 not in covered)
        ends = sorted(tokens[row][i].end() for i in covered if i + 1 not in covered)
        return len(covered), [{"start": a, "end": b} for a, b in zip(starts, ends)]

    for row in tokens:
        n_repeated, spans = compute_coverage(row, lambda ids: len(ids) > 1)
        n_removed, removed_spans = compute_coverage(row, lambda ids: min(ids) < row[0])
        if spans:
            yield row[0], len(tokens[row]), n_repeated, n_removed, spans, removed_spans


@pytest.mark.parametrize("piece_suffixes", [512, 3])
def test_small_vocabulary_where_adjacent_suffixes_are_not_best_matches(
    spark, piece_suffixes
):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices(["a", "é", "😀"], k=rng.randrange(90))))
        for i in range(70)
    ]
    rows += [(70, "a " * 40), (71, "é\n" + "a\t" * 9), (71, rows[5][1])]
    repeats_df = find_repeats(
        make_documents_df(spark, rows), PassageConfig(9, 3, piece_suffixes)
    ).drop("text_version")
    assert sort_null_safe(
        row.values() for row in to_records(repeats_df)
    ) == sort_null_safe(brute_force_repeats(rows, 9))


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = generate_text("fifty", 50)
    short_passage = generate_text("short", 49)
    rows = [
        (1, f"first {passage} and {short_passage}"),
        (2, f"😀 {short_passage} then {passage}\nend"),
        (3, passage),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        rows[0],
        (2, f"😀 {short_passage} then \nend"),
        (3, ""),
        *make_edge_case_rows(),
    ]
    assert sort_null_safe(
        to_sorted_tuples(cleaned_df, "doc_id", "text")
    ) == sort_null_safe(expected)


def test_empty_input(spark):
    assert to_records(find_repeats(make_documents_df(spark, []))) == []
