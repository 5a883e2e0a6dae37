"""Tests that compare the staffing jobs with brute-force solutions over SQL-derived inputs."""

from dataclasses import replace

import pytest

from dialyield.operators import capacity
from dialyield.operators.allocation import NOT_ALLOCATED
from dialyield.plans import staffing, tiering
from dialyield.settings import DEFAULTS, Settings
from tests.brute_force import assert_optimal, compute_optimal_total, group_rows
from tests.support import to_records, run_duckdb_query, to_sorted_tuples, write_tables

SPECIALIST = "CORE_PRODUCT_B_SSE"
REGULAR = "CORE_PRODUCT_B_SSI"
A, C = "CORE_PRODUCT_A_SS", "CORE_PRODUCT_C_SS"
SEATS = {SPECIALIST: 11, REGULAR: 9, A: 16, C: 7}
CONNECTS = {
    SPECIALIST: 1788.83775,
    REGULAR: 1788.83775,
    A: 2452.5919125,
    C: 7261.731 / 7,
}
RATE_COLUMNS = {
    SPECIALIST: "c2o_price",
    REGULAR: "c2o_price",
    A: "c2o_indicaai",
    C: "c2o_owner",
}


def build_value_table(analysts, connects=CONNECTS, weight=0.6, uplift=0.0095):
    """Return expected opportunities per analyst and campaign. Input rates must be numeric."""

    def compute_value(row, campaign):
        quadrants = (
            f"{row['quadrante_historico_90d']} {row['quadrante_recente_30d']}".upper()
        )
        rate_90d, rate_30d = (
            row[f"{RATE_COLUMNS[campaign]}_{days}d"] or 0 for days in (90, 30)
        )
        specialist_uplift = uplift * (
            campaign == SPECIALIST and ("Q1" in quadrants or "Q2" in quadrants)
        )
        blended_rate = (weight * rate_90d + (1 - weight) * rate_30d) / 100
        return (blended_rate + specialist_uplift) * connects[campaign] * 0.85

    return {
        row["email"]: {c: compute_value(row, c) for c in connects} for row in analysts
    }


def read_rate_sheet(tables):
    return to_records(run_duckdb_query(tables, "FROM {typed_rates}"))


def build_shift_problems(tables, *group_cols):
    """Return analyst values and seat counts for each group in the roster or seat plan."""
    keys = ", ".join(group_cols)
    roster = run_duckdb_query(
        tables,
        f"""
        FROM (SELECT DISTINCT {keys}, lower(email) AS email FROM shift_roster)
        JOIN {{typed_rates}} USING (email)""",
    )
    plan = run_duckdb_query(
        tables,
        f"""
        SELECT {keys}, campaign, sum(seats)::INT AS total,
            if(total = 0, avg(con_hc), sum(seats * con_hc) / total) AS connects
        FROM {{seat_plan}} GROUP BY {keys}, campaign""",
    )
    rosters = group_rows(to_records(roster), *group_cols)
    plans = group_rows(to_records(plan), *group_cols)
    return {
        key: (
            build_value_table(
                rosters[key], {row["campaign"]: row["connects"] for row in plans[key]}
            ),
            {row["campaign"]: row["total"] for row in plans[key]},
        )
        for key in {*rosters, *plans}
    }


def test_default_seats_are_derived_from_products(spark):
    seats = to_records(capacity.default_seats(spark, DEFAULTS.staffing))
    assert {row["campaign"]: row["seats"] for row in seats} == SEATS
    assert {row["campaign"]: row["con_hc"] for row in seats} == pytest.approx(CONNECTS)


@pytest.mark.parametrize(
    ("seats", "total", "placed"),
    [((1, 0, 1, 1), 195.075, 3), ((2, 2, 2, 2), 220.15, 4), ((0, 0, 0, 0), 0, 0)],
)
def test_allocation_matches_worked_example(
    spark, tmp_path, caplog, seats, total, placed
):
    source = write_tables(
        tmp_path,
        analyst_rate_sheet=[
            ("a", "Q1", "Q1", "10", "10", "9", "9", "1", "1"),
            ("b", "Q3", "Q2", "9", "9", "2", "2", "1", "1"),
            ("c", "Q4", "Inactive", "2", None, "3", "n/a", "4", "4"),
            ("d", "Q4", "Q4", "1", "1", "1", "1", "1", "1"),
        ],
    )
    staffing_settings = replace(
        DEFAULTS.staffing,
        seats=dict(zip(SEATS, seats, strict=True)),
        connects_per_head=dict.fromkeys(SEATS, 1000),
    )
    with caplog.at_level("INFO", "dialyield"):
        rows = to_records(
            staffing.analyst_allocation(
                spark, source, Settings(staffing=staffing_settings)
            )
        )
    assert sum(row["opps_expected"] for row in rows) == pytest.approx(total)
    assert sum(row["allocated_campaign"] != NOT_ALLOCATED for row in rows) == placed
    assert f"{total:.6f}" in caplog.text


def test_allocation_rejects_empty_rate_sheet(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        staffing.analyst_allocation(spark, write_tables(tmp_path))


def test_analyst_allocation_and_summary(spark, tables):
    values = build_value_table(read_rate_sheet(tables))
    total = assert_optimal(
        to_records(staffing.analyst_allocation(spark, tables)), values, SEATS
    )
    assert total == pytest.approx(compute_optimal_total(values.values(), SEATS))

    summary = {
        row["campaign"]: row
        for row in to_records(staffing.allocation_summary(spark, tables))
    }
    assert {name: row["seats_used"] for name, row in summary.items()} == {
        **SEATS,
        "Total": 43,
    }
    assert all(row["seats_free"] == 0 for row in summary.values())
    assert all(row["objective"] == pytest.approx(total) for row in summary.values())
    assert sum(
        summary[campaign]["opps_expected"] for campaign in SEATS
    ) == pytest.approx(total)


def test_fitted_quadrants_override_rate_sheet_quadrants(spark, tables):
    rows = to_records(staffing.fitted_quadrant_allocation(spark, tables))
    quadrant_cols = ["quadrante_historico_90d", "quadrante_recente_30d"]
    fitted = {
        row["email"]: row
        for row in to_records(tiering.analyst_quadrants(spark, tables))
    }
    expected = {
        row["email"]: {
            **row,
            **{name: fitted.get(row["email"], {}).get(name) for name in quadrant_cols},
        }
        for row in read_rate_sheet(tables)
    }
    assert all(
        row[name] == expected[row["email"]][name]
        for row in rows
        for name in quadrant_cols
    )
    assert_optimal(rows, build_value_table(expected.values()), SEATS)


def test_allocation_sensitivity(spark, tables):
    allocations = group_rows(
        to_records(staffing.allocation_sensitivity(spark, tables)),
        "scenario",
        "peso_90d",
        "uplift",
    )
    assert (
        len(allocations) == 9
        and (5, 0.6, 0.0095) in allocations
        and (3, 0.4, 0.019) in allocations
    )
    for (_, weight, uplift), rows in allocations.items():
        assert_optimal(
            rows,
            build_value_table(read_rate_sheet(tables), weight=weight, uplift=uplift),
            SEATS,
        )


@pytest.mark.parametrize(
    ("job", "by"),
    [
        (staffing.shift_allocation, ["id_site", "shift"]),
        (staffing.pooled_allocation, ["shift"]),
    ],
)
def test_allocation_per_shift(spark, tables, job, by):
    allocations = group_rows(to_records(job(spark, tables)), *by)
    problems = build_shift_problems(tables, *by)
    assert set(allocations) <= set(problems)
    for key, (values, seats) in problems.items():
        assert_optimal(allocations[key], values, seats)


def test_seat_marginal_value_matches_recomputed_optimum(spark, tables):
    problems = build_shift_problems(tables, "id_site", "shift")
    rows = to_records(staffing.seat_marginal_value(spark, tables))
    assert len(rows) == sum(len(seats) for _, seats in problems.values())
    seat_deltas = {"objective": 0, "objective_plus_one": 1, "objective_minus_one": -1}
    for row in rows:
        values, seats = problems[row["id_site"], row["shift"]]
        for column, delta in seat_deltas.items():
            seat_count = seats[row["campaign"]] + delta
            if seat_count < 0:
                assert row[column] is None
            else:
                expected = compute_optimal_total(
                    values.values(), {**seats, row["campaign"]: seat_count}
                )
                assert row[column] == pytest.approx(expected, rel=1e-9, abs=0), (
                    row,
                    column,
                )


def test_invalid_plan_rows_are_reported(spark, awkward_tables, tmp_path, caplog):
    staffing.seat_plan(spark, awkward_tables, tmp_path)
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/invalid_capacity_rows"), "problem"
    ) == [
        ("hcs_totais is negative or not finite",),
        ("pct_volume_sse is above 1",),
        ("spin_medio is negative or not finite",),
        ("topo_leads is negative or not finite",),
        ("unknown product",),
    ]
    assert "5 capacity rows are invalid" in caplog.text
