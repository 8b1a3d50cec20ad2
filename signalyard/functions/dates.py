"""Calendar-day helpers that do not depend on the session time zone.

Event times are instants. A report day is the UTC calendar date of the
instant, so these helpers work from epoch microseconds instead of
``to_date``, whose answer follows ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_DAY_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(day: str | dt.date) -> dt.date:
    """Parse a ``yyyy-MM-dd`` day; anything else raises ``ValueError``."""
    if isinstance(day, dt.datetime):
        raise ValueError(f"expected a date, got a datetime: {day!r}")
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not _DAY_PATTERN.match(day):
        raise ValueError(f"malformed day {day!r}: expected yyyy-MM-dd")
    return dt.date.fromisoformat(day)


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC interval ``[day 00:00, day+1 00:00)``."""
    start = dt.datetime.combine(parse_day(day), dt.time(), tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def range_bounds(start: str | dt.date, end: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC interval covering the inclusive day range ``start..end``."""
    lo, _ = day_bounds(start)
    _, hi = day_bounds(end)
    if hi <= lo:
        raise ValueError(f"empty day range {start!r}..{end!r}")
    return lo, hi


def on_utc_day(ts: Column, day: str | dt.date) -> Column:
    """True when ``ts`` falls on ``day`` in UTC.

    Written as a range over literal instants so that Parquet can skip row
    groups by their min/max statistics.
    """
    start, end = day_bounds(day)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def in_utc_days(ts: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """True when ``ts`` falls on a UTC day from ``start`` to ``end`` inclusive."""
    lo, hi = range_bounds(start, end)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour that contains ``ts``, as a timestamp."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros_per_hour)) * micros_per_hour)
