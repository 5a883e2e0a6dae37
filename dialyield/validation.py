"""Input validation that fails fast, before any expensive processing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``ValueError`` with a sorted list of any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{input_name} lacks the columns {missing}")


def require_rows(df: DataFrame, input_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"{input_name} is empty")
