"""Tests that jobs writing tables are idempotent and can resume after an interruption."""

import re
import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from dialyield.jobs import JOBS
from dialyield.operators.skew import SMALL_TABLE_BYTES
from dialyield.plans.full_run import full_run, run_stages
from dialyield.settings import DEFAULTS, Scope
from tests.awkward_tables import CAMPAIGNS
from tests.support import (
    assert_same_rows,
    make_dial,
    to_records,
    to_sorted_tuples,
    write_tables,
)

CUTOFF_TIMESTAMP = "TIMESTAMPTZ '2025-12-03 15:00:00-03'"


def test_restarted_run_outputs_match_standalone_jobs(spark, awkward_tables, tmp_path):
    source = shutil.copytree(awkward_tables, tmp_path / "in")
    report = to_records(full_run(spark, source, tmp_path))
    assert [(row["stage"], row["reused"]) for row in report] == [
        (1, True),
        (2, True),
        (2, True),
        (3, False),
        (3, False),
        (3, False),
        (4, False),
    ]
    for row in report:
        stored_df = spark.read.parquet(f"{tmp_path}/{row['output_name']}")
        assert stored_df.count() == row["row_count"]
        standalone_df = JOBS[row["output_name"]](spark, awkward_tables)
        assert sorted(stored_df.columns) == sorted(standalone_df.columns)
        assert_same_rows(stored_df.select(*standalone_df.columns), standalone_df)
    assert (tmp_path / "attempt_facts/call_date=2025-10-01").is_dir()

    rate_sheet_path = source / "analyst_rate_sheet.parquet"
    pq.write_table(pq.read_table(rate_sheet_path).slice(1), rate_sheet_path)
    rebuilt_df = run_stages(spark, source, tmp_path).filter("NOT reused")
    assert to_sorted_tuples(rebuilt_df, "output_name") == [
        ("analyst_allocation",),
        ("elasticity_matrix",),
    ]


def test_rebuilds_incomplete_or_stale_table(spark, tmp_path):
    dials = [make_dial(1, "2025-10-01 09:00"), make_dial(2, "2025-11-01 09:00")]
    source = write_tables(
        tmp_path / "in", campaign_map=CAMPAIGNS, attempts_raw_data=dials
    )

    def run_first_stage(settings=DEFAULTS):
        report_df = run_stages(spark, source, tmp_path / "out", settings, last_stage=1)
        return to_sorted_tuples(report_df, "row_count", "reused")

    assert run_first_stage() == [(2, False)]
    assert run_first_stage() == [(2, True)]
    next(tmp_path.glob("out/attempt_facts/_FINISHED_*")).unlink()
    assert run_first_stage() == [(2, False)]
    write_tables(
        source,
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[*dials, make_dial(3, "2025-12-01 09:00")],
    )
    assert run_first_stage() == [(3, False)]
    assert run_first_stage(
        replace(DEFAULTS, scope=Scope(attempts_since=date(2025, 12, 1)))
    ) == [(1, False)]


def test_invalid_late_stage_input_fails_before_first_stage(
    spark, awkward_tables, tmp_path
):
    source = shutil.copytree(awkward_tables, tmp_path / "in")
    rate_sheet_path = source / "analyst_rate_sheet.parquet"
    pq.write_table(
        pq.read_table(rate_sheet_path).drop_columns("c2o_owner_30d"), rate_sheet_path
    )
    with pytest.raises(ValueError, match="analyst_rate_sheet lacks .*c2o_owner_30d"):
        run_stages(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()
