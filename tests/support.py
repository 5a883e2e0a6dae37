"""Test helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dialyield import plain_sql
from dialyield.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_local_time(text):
    """Parse an ISO timestamp as local time in the business time zone."""
    return datetime.fromisoformat(text).replace(tzinfo=ZoneInfo("America/Sao_Paulo"))


def make_dial(attempt_id, started_at, **overrides):
    """Build a dial log row, defaulting to an unanswered call to lead 1 in campaign 1."""
    return {
        "id_attempts_raw_data": attempt_id,
        "id_lead": 1,
        "id_campaign": 1,
        "id_agent": 1,
        "id_disposition": 1,
        "ts_started": parse_local_time(started_at),
        "ts_loaded": parse_local_time(started_at),
        **overrides,
    }


def make_input_table(name, rows):
    """Build an Arrow input table from full-row tuples or dicts (omitted columns are null)."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(directory, **tables):
    """Write all input tables to ``directory`` as Parquet, leaving unspecified tables empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])),
            Path(directory) / f"{name}.parquet",
        )
    return str(directory)


def corrupt_files_without_lead(lead_id, paths):
    """Corrupt the Parquet files without ``lead_id`` so reads fail, and return their count."""
    unmatched_paths = [
        path
        for path in paths
        if lead_id not in pq.read_table(path)["id_lead"].to_pylist()
    ]
    for path in unmatched_paths:
        path.write_bytes(b"not to be read")
    return len(unmatched_paths)


def run_duckdb_query(input_dir, query, **table_filters):
    """Run a DuckDB query over the input tables in ``input_dir``.

    ``{name}`` placeholders expand to the matching ``plain_sql`` statement.
    ``table_filters`` maps input table names to SQL filter predicates.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            view_sql = f"FROM '{input_dir}/{name}.parquet' WHERE {table_filters.get(name, 'true')}"
            connection.execute(f"CREATE VIEW {name} AS {view_sql}")
        for name in plain_sql.names():
            if f"{{{name}}}" in query:
                query = query.replace(
                    f"{{{name}}}", f"({plain_sql.build_statement(name)})"
                )
        return connection.sql(query).to_arrow_table()


def to_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values()) for row in to_records(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, (actual_value, expected_value) in enumerate(pairs):
            both_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_equal = (
                math.isclose(actual_value, expected_value, abs_tol=1e-12)
                if both_doubles
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"{name} should be {expected_value!r} in {to_records(actual.slice(i, 1))}"


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
