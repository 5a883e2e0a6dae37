"""Test lattice decoding and recall, and check edges against all-pairs cosine similarity."""

import numpy as np
import pytest

from dialyield.llm import embeddings
from dialyield.llm.embeddings import embedding_components
from dialyield.llm.grouping import BROADCAST_ROWS
from dialyield.llm.lattice import ROOTS, CellHasher, Lattice, nearest_e8
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import sort_null_safe, find_connected_components
from tests.support import session_settings, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int, block string, weight string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_brute_force_case(vectors, labels, rng):
    """Return input rows with shuffled ids, and expected rows from all-pairs cosine similarity."""
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (i, n - 1, roots[i], roots[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1).tolist())
    ]
    return list(zip(ids, vectors.tolist(), labels.tolist())), expected


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("dimensions", [16, 64, 384])
def test_recall_at_similarity_threshold(dimensions):
    queries, others = unit(
        np.random.default_rng(1).standard_normal((2, 500, dimensions))
    )
    orthogonal = unit(others - queries * (queries * others).sum(axis=1, keepdims=True))
    hasher = CellHasher(Lattice(), dimensions, 0.98)
    probed_cells = np.hstack(hasher.cells(queries))
    near, far = (
        hasher.cells(v)[0]
        for v in (0.98 * queries + np.sqrt(1 - 0.98**2) * orthogonal, orthogonal)
    )
    assert (
        np.mean(
            [np.isin(cells, probes).any() for cells, probes in zip(near, probed_cells)]
        )
        > 0.99
    )
    assert (
        np.mean(
            [np.isin(cells, probes).any() for cells, probes in zip(far, probed_cells)]
        )
        < 0.01
    )


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(
        unit(rng.standard_normal((8, 32))), [90, 30, 20, 10, 5, 2, 1, 1], axis=0
    )
    noise = rng.standard_normal(centres.shape) * rng.uniform(
        0, 0.035, (len(centres), 1)
    )
    vectors = centres + noise
    vectors = np.vstack([vectors, *[vectors[:2]] * 20, 3 * vectors[5:8]])
    rows, expected = make_brute_force_case(
        vectors, rng.integers(0, 2, len(vectors)), rng
    )

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows += [(500 + i, *row) for i, row in enumerate(singletons)]
    expected += [(500 + i, 0, 500 + i, True) for i in range(len(singletons))]
    rows += [
        (None, [1.0, 2.0], 1),
        (601, [1.0, 2.0], 1),
        (601, [1.0, 2.0], 1),
        (600, [1e200, 2e200], 1),
    ]
    expected += [
        (None, 0, None, True),
        (601, 2, 600, False),
        (601, 2, 600, False),
        (600, 2, 600, True),
    ]

    df = literal_table(spark, [(*row, "x", "y") for row in rows], SCHEMA)
    assert sort_null_safe(
        to_sorted_tuples(embedding_components(df, block_vectors=4))
    ) == sort_null_safe(expected)


def test_multi_pass_hashing_matches_single_pass():
    hasher = CellHasher(Lattice(), 16, 0.98)
    vectors = unit(np.random.default_rng(3).standard_normal((50, 16)))
    passes = [
        hasher.cells(vectors, slice(start, start + 5)) for start in range(0, 16, 5)
    ]
    for expected, chunks in zip(hasher.cells(vectors), zip(*passes)):
        assert (expected == np.hstack(chunks)).all()


def test_dense_cluster_across_cell_boundary_avoids_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    hasher = CellHasher(Lattice(), 32, 0.98)
    path = unit(np.linspace(*unit(rng.standard_normal((2, 32))), 5000))
    boundary_point = path[np.flatnonzero(np.diff(hasher.first_cell(path)))[0]]
    noise = np.repeat([0.001, 0.02, 0.036], [600, 4, 4])[:, None]
    vectors = boundary_point + noise * rng.standard_normal((len(noise), 32))
    _, cell_counts = np.unique(hasher.first_cell(unit(vectors)), return_counts=True)
    assert np.count_nonzero(cell_counts > 100) > 1
    vectors = np.vstack([vectors, vectors[:30]])
    rows, expected = make_brute_force_case(vectors, np.zeros(len(vectors), int), rng)

    tile_counts = []
    original_verify = embeddings._verify

    def count_and_verify(tiles, min_cosine):
        tile_counts.append(tiles.count())
        return original_verify(tiles, min_cosine)

    monkeypatch.setattr(embeddings, "_verify", count_and_verify)
    df = literal_table(spark, [(*row, "x", "y") for row in rows], SCHEMA)
    no_broadcast_conf = {
        BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        assert sort_null_safe(
            to_sorted_tuples(embedding_components(df, block_vectors=4))
        ) == sort_null_safe(expected)
    # The cluster fills 150 blocks. All block pairs would take 11,325 tiles; only outliers need any.
    assert tile_counts[0] < 2000


def test_empty_input(spark):
    assert (
        to_sorted_tuples(embedding_components(literal_table(spark, [], SCHEMA))) == []
    )
