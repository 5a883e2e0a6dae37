"""Tests that single-task and price-search allocation are optimal and deterministic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from dialyield.operators import allocation
from dialyield.operators.allocation import NOT_ALLOCATED, allocate
from dialyield.operators.seating import rebalance
from dialyield.sources.inputs import literal_table
from tests.brute_force import assert_optimal, compute_optimal_total, group_rows
from tests.support import to_records, to_sorted_tuples

OFFERS_SCHEMA = (
    "site int, email string, campaign string, seats int, expected_value double"
)


def make_offers_df(spark, problems):
    rows = [
        (site, email, campaign, seats[campaign], value)
        for site, (values, seats) in problems.items()
        for email, by_campaign in values.items()
        for campaign, value in by_campaign.items()
    ]
    return literal_table(spark, rows, OFFERS_SCHEMA)


def generate_analyst_values(num_analysts, seed):
    """Generate values with realistic ties: near-identical queues, missing rates and outliers."""
    rng = random.Random(seed)

    def sample_rate():
        return rng.choices(
            [0.0, round(rng.gauss(15, 6), 1), -40.0, 5000.0], [20, 79, 0.8, 0.2]
        )[0]

    values = {}
    for i in range(num_analysts):
        shared_value = sample_rate() * 15
        values[f"analyst{i}"] = {
            "a": sample_rate() * 20,
            "b": shared_value,
            "b_special": shared_value + rng.choice([0, 14.4]),
            "c": sample_rate() * 9,
        }
    return values


def make_seats(*counts):
    return dict(zip(["a", "b", "b_special", "c"], counts, strict=True))


@settings(max_examples=300, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.lists(st.integers(-4, 6), min_size=3, max_size=3), st.integers(1, 3)
        ),
        min_size=1,
        max_size=6,
    ),
    rng=st.randoms(),
)
def test_rebalancing_weighted_rows_matches_brute_force(rows, rng):
    values, headcounts = zip(*rows, strict=True)
    sampled_counts = Counter(rng.choices(range(3), k=sum(headcounts)))
    quotas = [sampled_counts[campaign] for campaign in range(3)]

    assignments, prices = rebalance(
        values, headcounts, np.argmax(values, axis=1), quotas
    )

    assert [sum(assigned.values()) for assigned in assignments] == quotas
    total = sum(
        values[row][c] * n
        for c, assigned in enumerate(assignments)
        for row, n in assigned.items()
    )
    analyst_values = [value for value, count in rows for _ in range(count)]
    assert total == compute_optimal_total(analyst_values, dict(enumerate(quotas)))
    net_values = np.array(values) - prices
    assert all(
        net_values[row, c] == net_values[row].max()
        for c, assigned in enumerate(assignments)
        for row in assigned
    )


def test_best_analyst_gets_second_best_campaign_to_maximize_total(spark):
    values = {
        "star": {"x": 10.0, "y": 9.0},
        "narrow": {"x": 8.0, "y": 1.0},
        "weak": {"x": 2.0, "y": 2.0},
    }
    result = allocate(make_offers_df(spark, {1: (values, {"x": 1, "y": 1})}))
    assert to_sorted_tuples(result) == [
        ("narrow", "x", 8.0, 17.0),
        ("star", "y", 9.0, 17.0),
        ("weak", NOT_ALLOCATED, 0.0, 17.0),
    ]


def test_many_small_problems_match_brute_force(spark):
    rng = random.Random(1)
    problems = {
        site: (
            generate_analyst_values(rng.randint(1, 9), site),
            make_seats(*rng.choices([0, 0, 1, 2, 4], k=4)),
        )
        for site in [None, *range(120)]
    }
    solutions = group_rows(
        to_records(allocate(make_offers_df(spark, problems), ["site"])), "site"
    )
    for site, (values, seats) in problems.items():
        total = assert_optimal(solutions[site,], values, seats)
        assert total == pytest.approx(compute_optimal_total(values.values(), seats))


@pytest.mark.parametrize("band_sample", [8, 256])
def test_price_search_is_optimal(spark, band_sample):
    tied_values = {f"analyst{i}": make_seats(3.0, 3.0, 3.0, 3.0) for i in range(900)}
    problems = {
        1: (generate_analyst_values(4000, 1), make_seats(16, 9, 11, 7)),
        2: (generate_analyst_values(4000, 2), make_seats(900, 700, 300, 650)),
        3: (generate_analyst_values(3000, 3), make_seats(200, 2000, 1700, 90)),
        4: (generate_analyst_values(2000, 4), make_seats(100, 0, 400, 1500)),
        5: (tied_values, make_seats(200, 100, 50, 1)),
        6: (generate_analyst_values(700, 6), make_seats(0, 0, 0, 0)),
        None: (generate_analyst_values(30, 7), make_seats(5, 5, 5, 5)),
    }
    result = allocate(
        make_offers_df(spark, problems),
        ["site"],
        task_limit=500,
        band_sample=band_sample,
    )
    solutions = group_rows(to_records(result), "site")
    for site, (values, seats) in problems.items():
        assert_optimal(solutions[site,], values, seats)


def test_shortlist_solver_is_optimal_with_few_seats(spark, as_if_large):
    problems = {
        1: (generate_analyst_values(3000, 1), make_seats(16, 9, 11, 7)),
        2: (generate_analyst_values(900, 2), make_seats(0, 0, 0, 0)),
        None: (generate_analyst_values(5, 3), make_seats(2, 0, 9, 1)),
    }
    solutions = group_rows(
        to_records(allocate(make_offers_df(spark, problems), ["site"], task_limit=600)),
        "site",
    )
    for site, (values, seats) in problems.items():
        assert_optimal(solutions[site,], values, seats)


@pytest.mark.parametrize("task_limit", [100, 10_000])
def test_tie_breaking_is_independent_of_row_order(spark, as_if_large, task_limit):
    offers_df = make_offers_df(
        spark, {1: (generate_analyst_values(600, 8), make_seats(100, 150, 120, 90))}
    )
    shuffled_df = offers_df.repartition(7, "expected_value")
    first, second = (
        to_sorted_tuples(allocate(df, (), task_limit, band_sample=32))
        for df in (offers_df, shuffled_df)
    )
    assert [row[:3] for row in first] == [row[:3] for row in second]


def test_all_solvers_produce_same_rows_and_errors(spark, monkeypatch):
    values = generate_analyst_values(40, 9)
    seats = make_seats(2, 1, 1, 2)
    called_solvers = []
    values |= {f"twin{i}": make_seats(900.0, 900.0, 900.0, 900.0) for i in range(40)}
    # Adding problems with many seats to the same call rules out the shortlist solver.
    many_seat_problems = {
        site: (generate_analyst_values(3, site), make_seats(9, 9, 9, 9))
        for site in (2, 3)
    }
    solver_cases = {
        "_solve_by_shortlist": ({}, 99),
        "_solve_in_tasks": (many_seat_problems, 99),
        "_solve_by_prices": ({}, 0),
    }
    results = []
    for solver_name, (extra_problems, task_limit) in solver_cases.items():
        solver = getattr(allocation, solver_name)
        monkeypatch.setattr(
            allocation,
            solver_name,
            lambda *args, name=solver_name, fn=solver: called_solvers.append(name)
            or fn(*args),
        )
        offers_df = make_offers_df(spark, {1: (values, seats), **extra_problems})
        allocation_df = allocate(offers_df, ["site"], task_limit, band_sample=8).filter(
            "site = 1"
        )
        results.append(to_sorted_tuples(allocation_df.drop("objective")))
        invalid_values = {**values, "unrated": make_seats(0.0, None, 0.0, 0.0)}
        with pytest.raises(PySparkException, match="not finite"):
            allocate(
                make_offers_df(spark, {1: (invalid_values, seats), **extra_problems}),
                ["site"],
                task_limit,
            )
    assert called_solvers == list(solver_cases)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize(
    ("seats", "value", "message"),
    [
        (-1, 1.0, "Negative seats"),
        (1, float("nan"), "not finite"),
        (1, None, "not finite"),
    ],
)
def test_rejects_invalid_offers(spark, seats, value, message):
    with pytest.raises(PySparkException, match=message):
        allocate(
            literal_table(spark, [(1, "someone", "a", seats, value)], OFFERS_SCHEMA)
        ).collect()


@pytest.mark.parametrize(
    ("pairs", "message"),
    [
        ([(None, "a")], "needs an email"),
        ([("x", "a"), ("x", "b"), ("y", "a")], "each campaign"),
        ([("x", "a"), ("x", "a")], "x is listed twice"),
    ],
)
def test_rejects_null_emails_missing_campaigns_and_duplicate_analysts(
    spark, pairs, message
):
    offers_df = literal_table(
        spark, [(1, *pair, 1, 1.0) for pair in pairs], OFFERS_SCHEMA
    )
    with pytest.raises((ValueError, PySparkException), match=message):
        allocate(offers_df).collect()
