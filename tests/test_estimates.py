"""Tests that approximate jobs match exact results within their error bounds."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialyield.operators import sketches
from dialyield.plans import estimates
from tests.brute_force import group_rows
from tests.support import to_records, run_duckdb_query, to_sorted_tuples


def assert_close_counts(estimated, exact, keys):
    estimated = group_rows(to_records(estimated), *keys)
    exact = group_rows(to_records(exact), *keys)
    assert set(estimated) == set(exact)
    for key, (exact_row,) in exact.items():
        (estimated_row,) = estimated[key]
        for name in exact_row.keys() - keys:
            tolerance = 2 if exact_row[name] else 0
            assert estimated_row[name] == pytest.approx(
                exact_row[name], rel=0.05, abs=tolerance
            ), (key, name)


def test_stored_sketches_estimate_rolling_and_custom_range_reach(
    spark, tables, tmp_path
):
    exact = run_duckdb_query(
        tables,
        """
        SELECT macro_product, day AS call_date,
            count(DISTINCT id_lead) FILTER (day - call_date < 30) AS dialled_30d,
            count(DISTINCT id_lead) FILTER (day - call_date < 30 AND is_connect = 1)
                AS connected_30d,
            count(DISTINCT id_lead) AS dialled_90d,
            count(DISTINCT id_lead) FILTER (is_connect = 1) AS connected_90d
        FROM (SELECT DISTINCT macro_product, call_date AS day FROM {scoped_dials})
        JOIN {scoped_dials} AS dial USING (macro_product)
        WHERE day - dial.call_date BETWEEN 0 AND 89
        GROUP BY 1, 2""",
    )
    estimated_df = estimates.approx_rolling_reach(spark, tables, tmp_path)
    assert_close_counts(estimated_df, exact, ["macro_product", "call_date"])

    exact_november = run_duckdb_query(
        tables,
        """
        SELECT macro_product, count(DISTINCT id_lead) AS dialled
        FROM {scoped_dials} WHERE month(call_date) = 11 GROUP BY 1""",
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_lead_sketches")
    estimated_df = sketches.estimate_reach_between(
        sketches_df, date(2025, 11, 1), date(2025, 11, 30)
    )
    assert_close_counts(estimated_df, exact_november, ["macro_product"])


def test_sketch_is_compact_and_accurate_for_one_million_leads(spark):
    leads_df = spark.range(1_000_000).select(
        F.col("id").alias("id_lead"), F.lit(0).alias("is_connect")
    )
    size_bytes, estimate = (
        sketches.build_lead_sketches(leads_df)
        .select(F.length("dialled"), F.hll_sketch_estimate("dialled"))
        .first()
    )
    assert size_bytes < 17_000
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_approx_handle_quantiles(spark, tables):
    exact = group_rows(
        to_records(
            run_duckdb_query(
                tables,
                """
        SELECT id_campaign, list(handle_seconds) AS seconds,
            ['other', 'answered', 'connect'][1 + is_alo + 2 * is_connect] AS outcome
        FROM {distinct_dials} GROUP BY ALL""",
            )
        ),
        "id_campaign",
        "outcome",
    )
    rows = to_records(estimates.approx_handle_quantiles(spark, tables))
    assert len(rows) == len(exact)
    for row in rows:
        seconds = np.array(exact[row["id_campaign"], row["outcome"]][0]["seconds"])
        assert row["attempts"] == len(seconds)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            assert value in seconds
            assert (seconds < value).mean() <= percentile / 100 + 0.005
            assert (seconds <= value).mean() >= percentile / 100 - 0.005


def test_overdialled_leads_are_exact_on_low_volume_days(spark, tables):
    exact = run_duckdb_query(
        tables,
        """
        SELECT id_campaign, call_date, id_lead, count(*) AS lead_attempts,
            sum(count(*)) OVER (PARTITION BY id_campaign, call_date)::BIGINT AS day_attempts
        FROM {distinct_dials} WHERE id_lead NOTNULL GROUP BY 1, 2, 3
        QUALIFY lead_attempts >= 5 AND 100 * lead_attempts >= day_attempts ORDER BY ALL""",
    )
    actual = to_sorted_tuples(estimates.approx_overdialled_leads(spark, tables))
    assert actual == [tuple(row.values()) for row in to_records(exact)]


def test_detects_overdialled_leads_at_high_cardinality(spark):
    dial_id = F.col("id")
    heavy_hitter_id = (
        F.when(dial_id % 3 == 0, -1)
        .when(dial_id % 300 < 5, -2)
        .when(dial_id % 300 < 8, -3)
    )
    attempts_df = spark.range(600_000).select(
        dial_id.alias("id_attempts_raw_data"),
        heavy_hitter_id.otherwise(dial_id).alias("id_lead"),
        F.lit(1).alias("id_campaign"),
        F.lit(date(2025, 10, 1)).alias("call_date"),
    )
    actual = dict(
        to_sorted_tuples(
            sketches.find_overdialled_leads(attempts_df, 1.0, 5),
            "id_lead",
            "lead_attempts",
        )
    )
    assert actual == pytest.approx({-1: 200_000, -2: 6000}, abs=600)


def bootstrap_stopping_points(histories, rng, num_resamples):
    """Return the stopping point of each Poisson bootstrap resample, with one weight per lead."""
    dialled = np.zeros((len(histories), max(map(len, histories))))
    connected = dialled.copy()
    for lead, outcomes in enumerate(histories):
        dialled[lead, : len(outcomes)], connected[lead, : len(outcomes)] = 1, outcomes
    weights = rng.poisson(1, (num_resamples, len(histories)))
    dialled = weights @ dialled
    connected = weights @ connected
    with np.errstate(all="ignore"):
        rate = connected / dialled
        benchmark = np.where(dialled >= 100, rate, 0).max(axis=1, keepdims=True)
        below_threshold = (
            100 * rate / benchmark * np.sqrt(dialled / dialled[:, :1]) < 50
        )
    return np.where(below_threshold.any(axis=1), below_threshold.argmax(axis=1) + 1, 21)
