"""Sort keys for selecting one row per group with ``min(struct)``, allowing map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort ``columns`` ascending with nulls last, preserving names."""
    sort_fields = []
    for name in columns:
        sort_fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return sort_fields
