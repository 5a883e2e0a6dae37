"""Tests for the models, using held-out accuracy, direct solutions and known ground truth."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from dialyield.operators import effects, propensity, skill
from dialyield.plans import models
from dialyield.sources.inputs import literal_table
from tests.awkward_tables import CAMPAIGNS
from tests.support import (
    assert_same_rows,
    make_dial,
    parse_local_time,
    to_records,
    run_duckdb_query,
    to_sorted_tuples,
    write_tables,
)

CONVERSIONS_SQL = """
    SELECT id_lead, first_call_date, EXISTS (
        FROM {first_opportunities} AS won
        WHERE won.id_lead = lead.id_lead AND first_opp_date - first_call_date BETWEEN 0 AND 14
    )::INT AS converted
    FROM (SELECT id_lead, min(call_date) AS first_call_date FROM {scoped_dials} GROUP BY 1) AS lead
    SEMI JOIN {lead_context} ON sk_lead = id_lead"""


def log_loss(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_conversion_propensity_outperforms_base_rate(spark, sample_tables, tmp_path):
    scored_df = models.conversion_propensity(spark, sample_tables, tmp_path)

    holdout_set = run_duckdb_query(
        sample_tables, f"{CONVERSIONS_SQL} WHERE first_call_date >= '2025-12-01'"
    )
    assert_same_rows(scored_df.drop("conversion_probability"), holdout_set)
    training_set = run_duckdb_query(
        sample_tables, f"{CONVERSIONS_SQL} WHERE first_call_date < '2025-11-17'"
    )
    labels, probabilities = zip(
        *to_sorted_tuples(scored_df, "converted", "conversion_probability"), strict=True
    )
    assert log_loss(labels, probabilities) < 0.98 * log_loss(
        labels, np.mean(training_set["converted"])
    )
    assert (tmp_path / "conversion_model").is_dir()


@pytest.mark.parametrize("examples", [[], [("a", 1)] * 9, [("a", 1), (None, 0)] * 500])
def test_propensity_handles_degenerate_training_data_and_unseen_categories(
    spark, examples
):
    model = propensity.fit(
        literal_table(spark, examples, "kind string, won int"), ["kind"], "won", 1.0
    )
    features_df = literal_table(spark, [("a",), ("unseen",), (None,)], "kind string")
    scored_df = propensity.score(model, features_df, ["kind"], "chance")
    assert [0 < probability < 1 for (probability,) in to_sorted_tuples(scored_df)] == [
        True
    ] * 3


def test_propensity_fits_every_category_at_high_cardinality(spark):
    categories_df = spark.range(1100).selectExpr(
        "string(id) AS kind", "int(id % 2) AS usual"
    )
    training_df = categories_df.selectExpr(
        "kind", "usual", "explode(sequence(0, 39)) AS n"
    ).selectExpr("kind", "if(n < 4, 1 - usual, usual) AS won")
    scored_df = propensity.score(
        propensity.fit(training_df, ["kind"], "won", 1.0), categories_df, ["kind"], "p"
    )
    assert all(
        abs(probability - majority_label) < 0.25
        for majority_label, probability in to_sorted_tuples(scored_df)
    )


def test_propensity_bounds_partition_size_without_changing_model(spark, monkeypatch):
    training_df = spark.range(3000).selectExpr(
        "id % 60 AS hour", "id div 60 AS route", "int(id % 7 < id % 4) AS won"
    )
    partition_sizes_per_fit = []
    original_fit = GeneralizedLinearRegression.fit

    def record_sizes_and_fit(regression, cells_df):
        partition_sizes_per_fit.append(
            [
                size
                for _, size in cells_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fit(regression, cells_df)

    def fit_coefficients():
        model = propensity.fit(training_df, ["hour", "route"], "won", 1.0).stages[-1]
        return [model.intercept, *model.coefficients]

    baseline_coefficients = fit_coefficients()
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", record_sizes_and_fit)
    monkeypatch.setattr(propensity, "_CELLS_PER_TASK", 200, raising=False)

    assert fit_coefficients() == pytest.approx(baseline_coefficients, abs=1e-9)
    (partition_sizes,) = partition_sizes_per_fit
    assert sum(partition_sizes) == 3001
    assert max(partition_sizes) < 300


def compute_decay_fit_error(row, depth, connected):
    """Return the largest absolute change in the fitted coefficients from one exact Newton step."""
    first_probability = row["first_probability"]
    coefficients = np.array(
        [
            np.log(first_probability / (1 - first_probability)),
            np.log2(row["doubling_odds_ratio"]),
        ]
    )
    design = np.column_stack([np.ones(len(depth)), np.log(depth)])
    probabilities = 1 / (1 + np.exp(-design @ coefficients))
    hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(2)
    return np.abs(
        np.linalg.solve(hessian, design.T @ (probabilities - connected) + coefficients)
    ).max()


@pytest.mark.parametrize(
    "connects", ["id % 13 = 0", "false", "true", "id < 4", "id > 100000"]
)
def test_decay_fit_converges_for_single_lead_with_many_attempts(spark, connects):
    facts_df = spark.range(1, 300_001).selectExpr(
        "'a' AS planning_cluster",
        "string(NULL) AS company_report_origin",
        "id AS n_tentativa",
        f"int({connects}) AS is_connect",
    )
    (row,) = to_records(effects.fit_connect_decay(facts_df))
    depth, connected = map(
        np.array, facts_df.select("n_tentativa", "is_connect").toArrow().columns
    )
    assert compute_decay_fit_error(row, depth, connected) < 1e-6


def solve_ridge(connects):
    """Solve the full ridge normal equations and return adjusted percentages by email."""
    emails, segments, converted = map(np.array, zip(*connects, strict=True))
    design = (
        np.hstack([names[:, None] == np.unique(names) for names in (emails, segments)])
        * 1.0
    )
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    coefficients = np.linalg.solve(
        regularized_gram, design.T @ (converted - converted.mean())
    )
    return dict(
        zip(np.unique(emails), 100 * (converted.mean() + coefficients), strict=False)
    )


@pytest.mark.parametrize("size", [0, 5000])
def test_iterative_solver_matches_direct_solution_with_many_segments(spark, size):
    rng = random.Random(5)
    connects = [
        (f"a{rng.randrange(70)}", f"s{rng.randrange(300)}", rng.randrange(2))
        for _ in range(size)
    ]
    connects_df = literal_table(
        spark, connects, "email_norm string, planning_cluster_obt string, is_opp int"
    )
    result = skill.estimate_mix_adjusted_skill(connects_df, ridge=10, direct_limit=100)
    adjusted_rates = dict(to_sorted_tuples(result, "email", "adjusted_c2o_pct"))
    assert adjusted_rates == pytest.approx(
        solve_ridge(connects) if size else {}, rel=1e-8
    )


def test_fits_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(skill, "_MAX_ROUNDS", 1)
    monkeypatch.setattr(effects, "_MAX_NEWTON_STEPS", 1)
    facts_df = spark.range(1, 50).selectExpr(
        "string(id % 5) AS email_norm",
        "string(id % 7) AS planning_cluster_obt",
        "int(id % 3 = 0) AS is_opp",
        "'a' AS planning_cluster",
        "'b' AS company_report_origin",
        "id AS n_tentativa",
        "int(id < 9) AS is_connect",
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        skill.estimate_mix_adjusted_skill(facts_df, ridge=10, direct_limit=1)
    with pytest.raises(PythonException, match="did not settle"):
        effects.fit_connect_decay(facts_df).collect()


@pytest.mark.parametrize("true_effect", [0, 0.25])
def test_early_conversions_do_not_bias_redial_effect(spark, tmp_path, true_effect):
    """Of 1,000 leads, 200 convert on day 2 and half of the rest are redialled on day 4."""
    redialled = range(200, 600)
    converted_by_redial = redialled[: int(true_effect * len(redialled))]
    source = write_tables(
        tmp_path,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[
            make_dial(n, "2026-03-01 10:00", id_lead=n) for n in range(1000)
        ]
        + [
            make_dial(
                1000 + n,
                "2026-03-04 10:00",
                id_lead=n,
                id_disposition=1 + (n in converted_by_redial),
            )
            for n in redialled
        ],
        obt_supply=[
            {
                "sk_lead": lead,
                "cd_funnel_step": "opportunity",
                "step_date": date(2026, 3, day),
            }
            for leads, day in ((range(200), 2), (converted_by_redial, 6))
            for lead in leads
        ],
    )
    result = models.extra_attempt_effect(spark, source)
    assert to_sorted_tuples(
        result, "n_tentativa", "leads_redialled", "effect", "opps_caused"
    ) == [(2, 400, pytest.approx(true_effect), pytest.approx(400 * true_effect))]


def test_high_attempt_numbers_are_bucketed_not_dropped(spark, tmp_path):
    dials = [make_dial(attempt_id, "2025-10-01 10:00") for attempt_id in range(70)]
    source = write_tables(tmp_path, campaign_map=CAMPAIGNS, attempts_raw_data=dials)
    result = models.extra_attempt_effect(spark, source)
    assert to_sorted_tuples(result, "n_tentativa", "leads_redialled") == [
        *((attempt, 1) for attempt in range(2, 32)),
        (32, 32),
        (64, 7),
    ]


def test_attempt_effect_adjusts_for_selection_bias(spark):
    rng = random.Random(2)
    rows = []
    for stratum, redial_rate, base_rate in [("warm", 0.9, 0.40), ("cold", 0.2, 0.05)]:
        for _ in range(20_000):
            redialled = rng.random() < redial_rate
            converted = rng.random() < base_rate + 0.05 * redialled
            rows.append((None, 2, stratum, int(redialled), int(converted), 1))
    schema = (
        "company_report_origin string, n_tentativa int, stratum string, redialled int, "
        "converted int, leads int"
    )
    (row,) = to_records(
        effects.estimate_extra_attempt_effect(literal_table(spark, rows, schema))
    )
    assert row["naive_effect"] > 0.25
    assert 0.002 < row["standard_error"] < 0.008
    assert row["effect"] == pytest.approx(0.05, abs=3 * row["standard_error"])


def test_conversions_are_not_attributed_to_earlier_attempts(spark, tmp_path):
    dispositions_by_lead = {1: [1, 2], 2: [1, 1, 2], 3: [1], 4: [2, 1], 5: [1, 1]}
    source = write_tables(
        tmp_path,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[
            make_dial(
                10 * lead + day,
                f"2025-10-0{day} 10:00",
                id_lead=lead,
                id_disposition=code,
            )
            for lead, codes in dispositions_by_lead.items()
            for day, code in enumerate(codes, 1)
        ]
        + [make_dial(99, "2026-01-09 10:00", id_lead=6)],
        obt_supply=[
            {
                "sk_lead": lead,
                "cd_funnel_step": "opportunity",
                "step_date": date(2025, 10, 5),
            }
            for lead in (1, 2, 4)
        ],
    )
    result = models.extra_attempt_effect(spark, source)
    assert to_sorted_tuples(
        result, "n_tentativa", "leads_redialled", "redials_compared", "opps_caused"
    ) == [
        (2, 3, 3, pytest.approx(1)),
        (3, 1, 1, pytest.approx(1)),
    ]


def test_trial_measures_conversion_loss_from_lower_attempt_limit(spark, tmp_path):
    """Ten leads per arm get a limit of 4 (control) or 1; a second dial reaches and converts half."""
    assigned_at = parse_local_time("2025-10-01 08:00")
    control = range(10)
    treatment = range(10, 20)
    source = write_tables(
        tmp_path,
        campaign_map=CAMPAIGNS,
        redial_trial=[
            *((lead, 1, assigned_at, 4) for lead in [*control, 0]),
            *((lead, 1, assigned_at, 1) for lead in treatment),
            (10, 1, parse_local_time("2025-10-05 08:00"), 4),
            (30, 1, assigned_at, -1),
            (None, 1, assigned_at, 1),
            (31, 99, assigned_at, 1),
            (32, 3, assigned_at, 0),
        ],
        attempts_raw_data=[
            *(
                make_dial(lead, "2025-10-01 10:00", id_lead=lead)
                for lead in [*control, *treatment, 0]
            ),
            *(
                make_dial(20 + n, "2025-10-02", id_lead=n, id_disposition=1 + n % 2)
                for n in control
            ),
            make_dial(40, "2025-10-01 07:00", id_lead=11),
            make_dial(41, "2025-10-23 10:00", id_lead=11),
            make_dial(42, "2025-10-22 23:00", id_lead=12),
        ],
        obt_supply=[
            {
                "sk_lead": lead,
                "cd_funnel_step": "opportunity",
                "step_date": date(2025, 10, day),
            }
            for leads, day in ((control[1::2], 3), ([11], 23))
            for lead in leads
        ],
    )
    columns = (
        "id_campaign attempt_limit leads over_limit_pct extra_dials_per_lead effect_pp"
    )
    assert to_sorted_tuples(
        models.trial_attempt_effect(spark, source), *columns.split()
    ) == [
        (1, 1, 10, 10.0, pytest.approx(-0.9), -50.0),
        (1, 4, 10, 0.0, None, None),
        (3, 0, 1, 0.0, None, None),
    ]
