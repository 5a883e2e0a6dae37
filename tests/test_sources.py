"""Tests for input loading, scratch storage and keyed tables."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dialyield.operators.attempts import build_campaign_catalog
from dialyield.plans import reports
from dialyield.sources import scratch
from dialyield.sources.inputs import Inputs, literal_table
from dialyield.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from dialyield.streaming import jobs
from tests.awkward_tables import CAMPAIGNS
from tests.support import (
    assert_same_rows,
    make_dial,
    parse_local_time,
    run_duckdb_query,
    to_sorted_tuples,
    write_tables,
)


def test_schema_check_reports_missing_columns(spark):
    mailing_df = literal_table(spark, [], "id_lead long, joker_14 string")
    with pytest.raises(
        ValueError, match=r"mailing lacks .*\['id_campaign', 'ts_imported'\]"
    ):
        Inputs(spark, {"mailing": mailing_df}).check("mailing")


def test_inputs_are_cast_to_schema_with_ntz_timestamps_as_local_time(spark):
    schema = "extra int, ts_imported timestamp_ntz, joker_14 int, id_campaign int, id_lead string"
    raw_df = literal_table(
        spark, [(0, datetime(2025, 10, 1, 22, 30, 0, 5), 7, 1, "12")], schema
    )
    mailing_df = Inputs(spark, {"mailing": raw_df})["mailing"]
    assert to_sorted_tuples(mailing_df) == [
        (12, 1, "7", parse_local_time("2025-10-01 22:30:00.000005"))
    ]


def test_jobs_accept_catalog_tables_and_dataframes_as_sources(spark, awkward_tables):
    Inputs(spark, awkward_tables)["attempts_raw_data"].write.saveAsTable("dial_log")
    source = {
        "attempts_raw_data": "dial_log",
        "campaign_map": build_campaign_catalog(spark, CAMPAIGNS),
    }
    for job in (reports.best_call_hours, jobs.stream_campaign_hourly):
        assert_same_rows(
            job(spark, source),
            run_duckdb_query(awkward_tables, f"FROM {{{job.__name__}}}"),
        )


def test_path_with_spaces_can_be_streamed_and_fingerprinted(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "são paulo",
        campaign_map=CAMPAIGNS,
        attempts_raw_data=[make_dial(1, "2025-10-01")],
    )
    assert jobs.stream_campaign_hourly(spark, source_dir).count() == 1
    initial_fingerprint = Inputs(spark, source_dir).fingerprint("campaign_map")
    assert Inputs(spark, source_dir).fingerprint("campaign_map") == initial_fingerprint
    write_tables(source_dir, campaign_map=CAMPAIGNS)
    assert Inputs(spark, source_dir).fingerprint("campaign_map") != initial_fingerprint


def test_scratch_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3), "inside")
        assert all(str(checkpoint_dir) in path for path in scoped_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 3


def test_frees_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    @scratch.frees_scratch
    def doubled(df):
        return scratch.materialize(df, "middle").selectExpr("2 * id AS id")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    assert to_sorted_tuples(doubled(spark.range(2))) == [(0,), (2,)]
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - initial_paths
    ] == ["doubled"]


def test_fingerprint_changes_when_any_file_mtime_changes(spark, tmp_path):
    build_campaign_catalog(spark, CAMPAIGNS).repartition(3).write.parquet(
        f"{tmp_path}/campaign_map.parquet"
    )
    initial_fingerprint = Inputs(spark, tmp_path).fingerprint("campaign_map")
    os.utime(max(tmp_path.glob("*/part-*")), (1, 1))
    assert Inputs(spark, tmp_path).fingerprint("campaign_map") != initial_fingerprint


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    assert table.last_version() is None
    expected = {}
    for version in range(6):
        previous_rows = sorted(expected.items())
        changes = [
            (key, version, key == version - 1)
            for key in range(version - 1, version + 3)
        ]
        changes_df = literal_table(
            spark, changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
        )
        table.upsert(changes_df.withColumn("value", F.lit(-1)), version)
        table.upsert(changes_df, version)

        expected.update((key, value) for key, value, _ in changes)
        del expected[version - 1]
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
        assert (
            version == 0
            or to_sorted_tuples(table.read(before=version)) == previous_rows
        )
    assert list(tmp_path.glob("snapshots/version=*"))
