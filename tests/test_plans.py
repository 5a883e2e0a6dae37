"""Tests for physical plans and every job's handling of empty input tables."""

import re

import pytest

from dialyield.jobs import JOBS
from dialyield.operators.skew import SMALL_TABLE_BYTES
from dialyield.plans import reports
from dialyield.sources.scratch import materialize
from tests.support import session_settings, write_tables

# Jobs that run clustering or allocation and raise on empty input.
JOBS_REQUIRING_ROWS = {
    "segment_tiers",
    "analyst_quadrants",
    "labelled_attempts",
    "elasticity_matrix",
    "learnt_elasticity_matrix",
    "elasticity_gap",
    "analyst_allocation",
    "allocation_summary",
    "fitted_quadrant_allocation",
    "allocation_sensitivity",
    "staffing_from_call_log",
    "elasticity_first_allocation",
    "run_stages",
    "full_run",
}


def get_physical_plan(df, capsys):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_or_raises_clear_error(
    spark, tmp_path, capsys, name
):
    source = write_tables(tmp_path)
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(ValueError, match="at least 4|is empty"):
            JOBS[name](spark, source)
        return
    result = JOBS[name](spark, source)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result, capsys)
    )
    assert result.collect() == []


def test_plans_are_validated_before_materialization(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")), "pairs")


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, capsys
):
    plan = get_physical_plan(reports.best_call_hours(spark, awkward_tables), capsys)
    assert "GreaterThanOrEqual(ts_started,2025-10-01" in plan
    assert (
        "struct<id_attempts_raw_data:bigint,id_campaign:bigint,id_disposition:int,"
        "ts_started:timestamp>"
    ) in plan
