"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from dialyield.operators.skew import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from the business time zone to expose any reliance on the session zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def checked_writes(monkeypatch):
    """Fail Parquet writes that plan a Cartesian product, nested loop join or row-wise Python UDF."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def as_if_large(spark, checked_writes):
    """Lower the broadcast and hot-key thresholds to force the paths for large, skewed input."""
    with session_settings(
        spark,
        {
            SMALL_TABLE_BYTES: "2500",
            HOT_KEY_ROWS: "25",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide the sample tables with defaults, then the edge-case ones with large-input settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")
