"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from dialyield.llm.grouping import BROADCAST_ROWS
from dialyield.llm.jaccard import (
    SimilarityConfig,
    _prepare_sets_and_blocks,
    _build_tiles,
    jaccard_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    words,
)
from tests.support import session_settings, to_sorted_tuples

# Use tiny blocks and a coarse frequency table to exercise every splitting and pruning path.
SMALL_LIMITS = {"counter_bits": 8, "block_sets": 3, "block_shingles": 400}


def shingle_set(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(1, len(tokens) - width + 1))
        if tokens
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (min(a, b), max(a, b), len(s & t))
        for (a, s), (b, t) in combinations(shingle_sets, 2)
        if s and 100 * len(s & t) >= threshold_percent * (len(s) + len(t) - len(s & t))
    ]


def generate_similar_texts():
    """Generate near-duplicates around the threshold, shared boilerplate and very short texts."""
    rng, texts = random.Random(3), []
    for seed in range(8):
        versions = [words(seed, rng.choice((30, 67, 130, 260)))]
        for edit in range(22):
            version = list(rng.choice(versions))
            pos = rng.randrange(len(version))
            version[pos : pos + rng.choice((0, 1, 1, 6))] = words(
                f"{edit % 3}", rng.choice((0, 1, 1, 4))
            )
            versions.append(version)
        texts += [" ".join(version) for version in versions]
    texts += [
        f"{generate_text(f'own {i}', 2 + i // 2)} {generate_text('footer', 70)}"
        for i in range(40)
    ]
    texts += [
        "Two words",
        "two\n WORDS",
        "two words more",
        "É",
        "é",
        "a b c d e",
        "a " * 9,
        "a " * 30,
    ]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("miss", 43),
        generate_text("miss", 54),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tuning", [{}, SMALL_LIMITS], ids=["default", "cramped"])
def test_components_match_brute_force(spark, tuning):
    rows = [*generate_similar_texts(), *make_edge_case_rows()]
    shingle_sets = [(i, shingle_set(text, 5)) for i, text in rows]
    sets_with_ids = [(i, s) for i, s in shingle_sets if i is not None]
    roots = find_connected_components(
        {i for i, _ in sets_with_ids},
        [pair[:2] for pair in brute_force_similar_pairs(sets_with_ids, 80)],
    )
    with session_settings(spark, {BROADCAST_ROWS: "0"} if tuning else {}):
        actual = to_sorted_tuples(
            jaccard_components(
                make_documents_df(spark, rows), SimilarityConfig(**tuning)
            )
        )
    assert sort_null_safe(actual) == sort_null_safe(
        (i, len(s), roots.get(i)) for i, s in shingle_sets
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows, first_ids = generate_similar_texts(), {}
    for i, text in rows:
        first_ids.setdefault(shingle_set(text, 3), i)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(3, 75, **SMALL_LIMITS)
    )
    assert to_sorted_tuples(pairs_df) == sorted(
        brute_force_similar_pairs([(i, s) for s, i in first_ids.items()], 75)
    )
    assert to_sorted_tuples(members_df, "doc_id", "first_id") == [
        (i, first_ids[shingle_set(t, 3)]) for i, t in rows
    ]


def test_large_near_duplicate_cluster_needs_few_tiles(spark):
    base = words("base", 300)
    rows = [
        (i, " ".join([*base[: i % 300], f"edit{i}", *base[i % 300 :]]))
        for i in range(2000)
    ]
    config = SimilarityConfig(block_sets=16)
    _, blocks_df = _prepare_sets_and_blocks(
        make_documents_df(spark, rows).select("doc_id", "text"), config
    )
    n_block_pairs = blocks_df.count() ** 2 / 2
    assert (
        _build_tiles(blocks_df, config, within_units=False).count() < n_block_pairs / 5
    )


def test_empty_input(spark):
    assert to_sorted_tuples(jaccard_components(make_documents_df(spark, []))) == []
