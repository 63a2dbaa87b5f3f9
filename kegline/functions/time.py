"""Time expressions computed in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
UTC_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / UTC_DAY_MICROS).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, as a double with microsecond precision."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
