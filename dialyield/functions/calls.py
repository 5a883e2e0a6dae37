"""Column expressions for the dial log, funnel events and analyst grades."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_instant
from dialyield.settings import Scope

_INT_MAX = 2**31 - 1


def handle_seconds() -> Column:
    """Return handle time in whole seconds from dial start to wrap-up end (or call end if null).

    Returns 0 if the end timestamp is missing or precedes the start.
    """
    end_ts = F.coalesce("ts_wrap_ended", "ts_call_ended")
    seconds = F.greatest(
        F.unix_seconds(end_ts) - F.unix_seconds("ts_started"), F.lit(0)
    )
    return F.least(seconds, F.lit(_INT_MAX)).cast("int")


def called_between(start_date: date, end_date: date, scope: Scope) -> Column:
    """Match dials started in an inclusive local date range. Supports predicate pushdown."""
    start, end = (
        local_instant(d, scope.time_zone) for d in (start_date, end_date + timedelta(1))
    )
    return (F.col("ts_started") >= start) & (F.col("ts_started") < end)


def is_automatic(scope: Scope) -> Column:
    """Return whether the attempt was placed by the dialer rather than manually."""
    return F.col("planning_cluster") != scope.manual_product


def is_auto_dial_with_lead(scope: Scope) -> Column:
    """Return whether the attempt is automatic and has a lead id, so it counts in lead history."""
    return is_automatic(scope) & F.col("id_lead").isNotNull()


def is_opportunity_event() -> Column:
    """Return whether the funnel event is an opportunity (open, won, lost or reopened)."""
    return F.col("cd_funnel_step").startswith("opportunity")


def normalised_route() -> Column:
    """Trim and lowercase the phone route, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim("route")), F.lit(""))


def grade_matches(grade_col: str, pattern: str) -> Column:
    """Match ``grade_col`` against the regex ``pattern``, ignoring case. Nulls return false."""
    return F.coalesce(
        F.col(grade_col).cast("string").rlike(f"(?i){pattern}"), F.lit(False)
    )
