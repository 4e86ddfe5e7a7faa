"""Calendar and clock expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` constant with exactly this wall-clock time.

    Built from its text, because a Python datetime literal is a zoned timestamp whose cast to
    ``timestamp_ntz`` would shift it by the session time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return ntz_literal(dt.datetime(1970, 1, 1))


def truncate_to_hour(ts_ntz: Column) -> Column:
    """Start of the wall-clock hour of a ``timestamp_ntz``, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                                F.lit(0), F.lit(0))


def weekday_monday0(date: Column) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(date)


def days_in_month(date: Column) -> Column:
    """Number of days in the month of ``date``."""
    return F.dayofmonth(F.last_day(date))


def year_range(col: Column, first_year: int, last_year: int, col_type: str = "date") -> Column:
    """``first_year <= year(col) <= last_year`` written as a range, so Parquet can skip row groups.

    The bounds are literals of ``col_type`` (the column's type: 'date', 'timestamp_ntz' or 'timestamp'),
    so the comparison needs no cast of the column and reaches the scan as a pushed filter.
    """
    lo = F.lit(dt.date(first_year, 1, 1)).cast(col_type)
    hi = F.lit(dt.date(last_year + 1, 1, 1)).cast(col_type)
    return (col >= lo) & (col < hi)


def utc_from_epoch_millis(millis: Column) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of an epoch-milliseconds value."""
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def local_time(utc_ntz: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def offset_minutes(utc_ntz: Column, local_ntz: Column) -> Column:
    """Offset of the zone from UTC, in minutes, at that instant."""
    return F.timestamp_diff("MINUTE", utc_ntz, local_ntz).cast("int")


def parse_day_minute(date: Column, time: Column) -> Column:
    """``dd.MM.yyyy`` and ``HH:mm`` strings as one ``timestamp_ntz``; NULL when empty, malformed or impossible."""
    dm = F.regexp_extract(date, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", 0)
    tm = F.regexp_extract(time, r"^([0-9]{2}):([0-9]{2})\z", 0)
    ok = (dm != "") & (tm != "")
    return F.when(ok, F.try_make_timestamp_ntz(
        F.substring(date, 7, 4).cast("int"), F.substring(date, 4, 2).cast("int"), F.substring(date, 1, 2).cast("int"),
        F.substring(time, 1, 2).cast("int"), F.substring(time, 4, 2).cast("int"), F.lit(0)))
