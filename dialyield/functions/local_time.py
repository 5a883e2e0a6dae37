"""Date and time helpers for the business time zone, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS = 1_000_000


def _wall_clock_seconds(ts: Column | str, zone: str) -> Column:
    # Casting to DATE or calling hour() would apply the session time zone on top of this offset.
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    epoch_days = F.floor(_wall_clock_seconds(ts, zone) / DAY_SECONDS)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the hour (0 to 23) of a timestamp in ``zone``."""
    return (F.pmod(_wall_clock_seconds(ts, zone), DAY_SECONDS) / HOUR_SECONDS).cast(
        "int"
    )


def hour_start(ts: Column | str, zone: str) -> Column:
    """Truncate a timestamp to the start of its hour in ``zone``."""
    seconds_into_hour = F.pmod(_wall_clock_seconds(ts, zone), HOUR_SECONDS)
    return F.timestamp_seconds(F.unix_seconds(ts) - seconds_into_hour)


def local_instant(local_dt: date | datetime, zone: str) -> Column:
    """Convert a local time in ``zone`` to a timestamp literal, allowing predicate pushdown."""
    if not isinstance(local_dt, datetime):
        local_dt = datetime.combine(local_dt, time.min)
    if local_dt.tzinfo:
        return F.lit(local_dt)
    return F.lit(f"{local_dt.isoformat(sep=' ')} {zone}").cast("timestamp")


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the exact number of microseconds from ``start_ts`` to ``end_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def weekly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at seven-day intervals from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days)
        for days in range(0, (end_date - start_date).days + 1, 7)
    ]
