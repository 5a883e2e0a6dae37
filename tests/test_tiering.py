"""Tests for tier, quadrant and profile invariants, and elasticity matrix calculations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialyield.operators import centres, elasticity, tiers
from dialyield.operators.clustering import cluster_points
from dialyield.plans import tiering
from dialyield.settings import Clustering
from dialyield.sources.inputs import literal_table
from dialyield.sources.schemas import get_schema_ddl
from tests.brute_force import (
    assert_valid_clusters,
    group_rows,
    min_squared_error,
    squared_error,
)
from tests.support import to_records, run_duckdb_query, to_sorted_tuples

LABELLED_SCHEMA = (
    "planning_cluster_obt string, nome_grupo string, quadrante_historico_90d string, "
    "quadrante_recente_30d string, id_lead long, is_connect int, is_opp int"
)


def fit_tiers(spark, scores, clustering=Clustering(), partitions=1):
    scores_df = literal_table(
        spark, enumerate(scores), "segment int, score_ponderado double"
    )
    tiered_df = tiers.segment_tiers(scores_df.repartition(partitions), clustering)
    return [tier for _, tier in to_sorted_tuples(tiered_df, "segment", "nome_grupo")]


def column(rows, name):
    return [row[name] for row in rows]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-30, 30), min_size=1, max_size=60), st.integers(1, 8))
def test_optimal_split_matches_brute_force(scores, num_clusters):
    values, inverse, counts = np.unique(
        np.array(scores, float), return_inverse=True, return_counts=True
    )
    num_clusters = min(num_clusters, len(values))
    labels = centres.optimal_split(values, counts, num_clusters)
    assert set(labels) == set(range(num_clusters))
    assert squared_error(scores, labels[inverse]) == pytest.approx(
        min_squared_error(scores, num_clusters)
    )


def test_tiers_are_labelled_in_descending_score_order(spark):
    labels = fit_tiers(spark, [91, 90, 61, 60, 31, 30, 2, 1])
    assert (
        labels[::2]
        == labels[1::2]
        == [
            "1. TIER 1 (HIGH_PERFORMANCE)",
            "2. TIER 2 (MEDIUM_PERFORMANCE)",
            "3. TIER 3 (LOW_PERFORMANCE)",
            "4. TIER 4 (VERY_LOW_PERFORMANCE)",
        ]
    )


def make_edge_case_scores():
    rng = random.Random(3)
    base_scores = [rng.gauss(40, 12) for _ in range(800)]
    return {
        "all equal": [5.0] * 6,
        "all zero": [0.0, -0.0, 0.0, 0.0],
        "two values": [9, 9, 1, 1],
        "nearly equal": [1.0, 1.0 + 2**-52, 1.0 + 2**-51, 7.0, 7.0],
        "one far outlier": [*base_scores, 1e15],
        "an absurd outlier": [*base_scores, 1e150],
        "outliers on both sides": [-1e9, *base_scores, 1e12],
        "far from zero": [score + 1e9 for score in base_scores],
        "heavy tail": [rng.paretovariate(0.7) for _ in range(3000)],
        "mostly ties": [0.0] * 2000 + base_scores[:30],
        "more scores than bins": [rng.uniform(-1, 1) for _ in range(9000)],
    }


@pytest.mark.parametrize("case", make_edge_case_scores())
def test_edge_case_clusters_are_valid_and_order_independent(spark, case):
    scores = make_edge_case_scores()[case]
    labels = fit_tiers(spark, scores)
    assert_valid_clusters(scores, labels)
    assert fit_tiers(spark, scores[::-1], partitions=7) == labels[::-1]


def test_clustering_is_robust_to_poor_initialization(spark):
    scores = [0] * 50 + [1] * 50 + [10, 11, 30, 31, 32, 100]
    for seed in range(4):
        labels = fit_tiers(spark, scores, Clustering(groups=3, starts=1, seed=seed))
        assert_valid_clusters(scores, labels, groups=3)


@pytest.mark.parametrize(
    ("scores", "groups", "message"),
    [
        ([1, 2, 3], 4, "at least 4"),
        ([], 4, "at least 4"),
        ([1, 2, 3, float("nan")], 4, "non-finite"),
        ([1, 2, 3, float("-inf")], 4, "non-finite"),
        ([1, 2, 3, None], 4, "missing"),
        ([1, 2, 3, 4, 5], 5, "level names"),
    ],
)
def test_tiering_rejects_invalid_inputs(spark, scores, groups, message):
    with pytest.raises(ValueError, match=message):
        fit_tiers(spark, scores, Clustering(groups=groups))


@pytest.mark.parametrize(("active", "levels"), [(4, "4321IIII"), (3, "IIIIIIII")])
def test_analysts_without_recent_connects_are_inactive(spark, active, levels):
    rows = [
        (f"a{i}", i, 10 * i, 5 if i < active else [0, None][i % 2]) for i in range(7)
    ]
    scores_df = literal_table(
        spark, [*rows, ("unscored", 7, None, 5)], get_schema_ddl("analyst_score_sheet")
    )
    quadrants = to_sorted_tuples(
        tiers.analyst_quadrants(scores_df, Clustering()),
        "email",
        "quadrante_recente_30d",
    )
    assert "".join(label[0] for _, label in quadrants) == levels


def test_analyst_quadrants(spark, tables):
    rows = to_records(tiering.analyst_quadrants(spark, tables))
    assert_valid_clusters(
        column(rows, "score_ponderado_90d"), column(rows, "quadrante_historico_90d")
    )
    active_rows = [
        r
        for r in rows
        if r["vol_conectadas_30d"] and r["score_ponderado_30d"] is not None
    ]
    assert_valid_clusters(
        column(active_rows, "score_ponderado_30d"),
        column(active_rows, "quadrante_recente_30d"),
    )
    assert column(rows, "quadrante_recente_30d").count("Inactive") == len(rows) - len(
        active_rows
    )


def test_cluster_count_sweep(spark, tables):
    scores = np.array(
        run_duckdb_query(tables, "SELECT score_ponderado_90d FROM analyst_score_sheet")[
            0
        ]
    )
    clusters_by_k = group_rows(
        to_records(tiering.cluster_count_sweep(spark, tables)), "k"
    )
    assert sorted(clusters_by_k) == [(k,) for k in range(2, 9)]
    for (k,), clusters in clusters_by_k.items():
        labels = np.zeros(len(scores), int)
        for cluster in clusters:
            in_cluster = (scores >= cluster["low_score"]) & (
                scores <= cluster["high_score"]
            )
            labels += in_cluster * cluster["group_rank"]
            assert cluster["analysts"] == in_cluster.sum()
            assert cluster["mean_score"] == pytest.approx(scores[in_cluster].mean())
            assert cluster["squared_error"] == pytest.approx(
                scores[in_cluster].var() * in_cluster.sum()
            )
        assert_valid_clusters(scores, labels, k)


def test_sweep_skips_k_above_distinct_score_count(spark):
    scores_df = literal_table(
        spark, [(x,) for x in (1, 1, 2, 5, None, float("inf"))], "x double"
    )
    sweep_df = tiers.sweep_group_counts(scores_df, "x", range(2, 6), Clustering())
    assert to_sorted_tuples(sweep_df, "k", "group_rank", "analysts") == [
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 1),
        (3, 3, 2),
    ]


def assert_valid_profiles(points, labels):
    points, labels = np.array(points, float), np.array(labels)
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(1, num_clusters + 1))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, num_clusters + 1)]
    )
    assert np.all(np.diff(centroids.sum(axis=1)) <= 1e-12)
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest_labels == labels).mean() >= 0.99
    quartile_labels = np.argsort(np.argsort(points.sum(axis=1))) * 4 // len(points)
    assert (
        squared_error(points, labels) <= squared_error(points, quartile_labels) + 1e-20
    )


def test_analyst_skill_profiles(spark, tables):
    rows = to_sorted_tuples(
        tiering.analyst_skill_profiles(spark, tables),
        "rate_a",
        "rate_b",
        "rate_c",
        "profile",
    )
    assert_valid_profiles([row[:3] for row in rows], [row[3] for row in rows])


@pytest.mark.parametrize(
    "points",
    [
        [(0, 0)] * 3,
        [(1, 2), (1, 2), (3, 1)],
        [(0, 0)] * 20_000 + [(1, 0), (0, 2), (3000, 3000)],
        [*np.random.default_rng(0).normal(size=(30_000, 2)).tolist(), (1e6, 0)],
    ],
    ids=["one point", "two points", "one heavy point", "more points than the sample"],
)
def test_profiles_are_valid_and_independent_of_partitioning(spark, points):
    points_df = literal_table(spark, points, "x double, y double")
    baseline, repartitioned = (
        to_sorted_tuples(
            df.withColumn("profile", cluster_points(df, ["x", "y"], Clustering()))
        )
        for df in (points_df, points_df.repartition(5))
    )
    assert baseline == repartitioned
    assert_valid_profiles([row[:2] for row in baseline], [row[2] for row in baseline])


def test_quadrant_history(spark, tables):
    rows = to_records(tiering.quadrant_history(spark, tables))
    rows_by_week = group_rows(rows, "as_of")
    assert len(rows_by_week) == 14
    quadrants = {(row["email"], row["as_of"]): row["quadrant"] for row in rows}
    for row in rows:
        assert row["previous_quadrant"] == quadrants.get(
            (row["email"], row["as_of"] - timedelta(7))
        )
    for week_rows in rows_by_week.values():
        assert_valid_clusters(
            column(week_rows, "score_ponderado_90d"), column(week_rows, "quadrant")
        )
    for (as_of,) in (min(rows_by_week), max(rows_by_week)):
        scorecard_df = tiering.analyst_scorecard(spark, tables, as_of=as_of)
        scores = sorted(
            (row["email"], row["score_ponderado_90d"]) for row in rows_by_week[as_of,]
        )
        assert scores == to_sorted_tuples(scorecard_df, "email", "score_ponderado_90d")


def test_elasticity_matrix_rates_round_half_even_and_can_exceed_100(spark):
    rows = [
        *(("tie", "t", "Q1", None, lead, 1, int(lead == 0)) for lead in range(32)),
        *(("over", "t", "Q1", None, 1, int(dial == 0), 1) for dial in range(3)),
        ("unreached", "t", "Q1", None, None, 0, 1),
        (None, "t", "Q1", None, 1, 1, 1),
        ("untiered", None, "Q1", None, 1, 1, 1),
        ("ungraded", "t", None, "Q1", 1, 1, 1),
    ]
    matrix_df = elasticity.elasticity_matrix(
        literal_table(spark, rows, LABELLED_SCHEMA)
    )
    assert to_sorted_tuples(
        matrix_df, "planning_cluster_obt", "vol_leads", "c2o_pct"
    ) == [
        ("over", 1, 300.0),
        ("tie", 32, 3.12),
        ("unreached", 0, 0.0),
    ]


def test_elasticity_matrix_reports_missing_columns_in_sorted_order(spark):
    labelled_df = literal_table(spark, [], LABELLED_SCHEMA).drop("nome_grupo", "is_opp")
    with pytest.raises(ValueError, match=r"\['is_opp', 'nome_grupo'\]"):
        elasticity.elasticity_matrix(labelled_df)
