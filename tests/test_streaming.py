"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from dialyield.settings import DEFAULTS, Streaming
from dialyield.sources.keyed_table import KeyedTable
from dialyield.streaming import jobs
from tests.awkward_tables import CAMPAIGNS
from tests.support import (
    assert_same_rows,
    make_dial,
    make_input_table,
    parse_local_time,
    session_settings,
    corrupt_files_without_lead,
    run_duckdb_query,
    to_sorted_tuples,
    write_tables,
)

STREAMED_TABLES = ("attempts_raw_data", "mailing", "obt_supply")
ONE_FILE_PER_BATCH = replace(DEFAULTS, streaming=Streaming(max_batch_bytes=1))


class StreamSourceFolder:
    """A source folder whose streamed tables start empty and grow by one file at a time."""

    def __init__(self, tables, folder):
        ignored = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in STREAMED_TABLES)
        )
        self.folder = Path(shutil.copytree(tables, folder, ignore=ignored))
        self.files = 0

    def deliver(self, table_name, arrow_table):
        self.files += 1
        (self.folder / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table, self.folder / f"{table_name}.parquet" / f"{self.files}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def after_dials(spark, tmp_path):
    """Return a function that appends dials to the source, runs a job and returns its output."""
    source = StreamSourceFolder(
        write_tables(tmp_path / "tables", campaign_map=CAMPAIGNS), tmp_path / "in"
    )

    def append_and_run(job, *dials):
        source.deliver(
            "attempts_raw_data", make_input_table("attempts_raw_data", dials)
        )
        return job(spark, source.folder, tmp_path / "out")

    return append_and_run


def test_late_dial_merges_two_sessions(after_dials):
    def update_sessions(*dials):
        return to_sorted_tuples(
            after_dials(jobs.stream_agent_sessions, *dials), "session_start", "attempts"
        )

    nine_am = "2025-10-01 09:00"
    ten_am = "2025-10-01 10:00"
    assert update_sessions() == []
    assert update_sessions(make_dial(1, nine_am), make_dial(2, ten_am)) == [
        (parse_local_time(nine_am), 1),
        (parse_local_time(ten_am), 1),
    ]
    assert update_sessions(make_dial(3, "2025-10-01 09:30"), make_dial(2, ten_am)) == [
        (parse_local_time(nine_am), 3)
    ]
    assert update_sessions(make_dial(4, "2025-10-01 10:30")) == [
        (parse_local_time(nine_am), 4)
    ]
    assert update_sessions(make_dial(5, "2025-10-01 08:45")) == [
        (parse_local_time("2025-10-01 08:45"), 5)
    ]


def test_late_dial_renumbers_subsequent_attempts(after_dials):
    def update_counts(*dials):
        return [
            row[1:]
            for row in to_sorted_tuples(after_dials(jobs.stream_depth_counts, *dials))
        ]

    assert update_counts(make_dial(2, "2025-10-02 09:00", id_disposition=2)) == [
        (1, 1, 1, 1)
    ]
    assert update_counts(make_dial(1, "2025-10-01 09:00")) == [
        (1, 1, 0, 0),
        (2, 1, 1, 1),
    ]


def test_micro_batch_prunes_buckets_and_weeks_and_uses_no_state_store(
    after_dials, tmp_path
):
    after_dials(
        jobs.stream_depth_counts,
        *(make_dial(n, "2025-10-01 09:00", id_lead=n) for n in range(200)),
    )
    assert (
        corrupt_files_without_lead(7, tmp_path.glob("out/dial_history/*/*/part-*"))
        >= 15
    )
    # Corrupt a file so that reading October's dial IDs would fail.
    next(tmp_path.glob("out/seen_dials/*/*/*/part-*")).write_bytes(b"not to be read")

    counts_df = after_dials(
        jobs.stream_depth_counts, *[make_dial(500, "2025-12-01", id_lead=7)] * 1000
    )

    assert to_sorted_tuples(counts_df, "n_tentativa", "leads_tentados_n") == [
        (1, 200),
        (2, 1),
    ]
    assert not list(tmp_path.glob("out/checkpoints/*/state/*"))


def test_failed_write_stops_job_and_is_retried_on_restart(after_dials, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    after_dials(jobs.stream_depth_counts, make_dial(1, "2025-10-01 09:00"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(KeyedTable, "upsert", raise_disk_full)
        after_dials(jobs.stream_depth_counts, make_dial(2, "2025-10-02 09:00"))
    result_df = after_dials(jobs.stream_depth_counts, make_dial(3, "2025-10-03 09:00"))
    assert to_sorted_tuples(result_df, "n_tentativa", "leads_tentados_n") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_micro_batch_upserts_only_changed_leads(spark, after_dials, tmp_path):
    after_dials(
        jobs.stream_lead_counters,
        *(make_dial(n, "2025-10-01 09:00", id_lead=n) for n in range(9)),
    )
    after_dials(jobs.stream_lead_counters, make_dial(20, "2025-10-02 09:00", id_lead=4))
    table = KeyedTable(
        spark, f"{tmp_path}/out/lead_counters", ["id_lead", "id_campaign"]
    )
    assert to_sorted_tuples(table.changes(1), "id_lead", "attempts") == [(4, 2)]


def test_imports_with_null_keys_are_quarantined(spark, awkward_tables, tmp_path):
    jobs.stream_import_upsert(spark, awkward_tables, tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_imports"),
        run_duckdb_query(
            awkward_tables, "FROM mailing WHERE id_lead ISNULL OR id_campaign ISNULL"
        ),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
