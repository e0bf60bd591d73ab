"""Date helpers: dates named by folder paths, calendar ranges, file times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_groups(text: Column, pattern: str) -> Column:
    """The date whose year, month and day are groups 1-3 of ``pattern`` in ``text``.

    NULL when the pattern does not match or names no real date.
    """
    parts = [F.regexp_extract(text, pattern, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(c, "month")


def ntz_from_instant(c: Column) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz``.

    Casting to NTZ gives the session-zone wall clock; converting that from the
    session zone to UTC makes the result the same under any session zone.
    """
    return F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one ``timestamp_ntz`` to another, whatever the session's time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def year_range(c: Column, year: int) -> Column:
    """``c`` in [1 January ``year``, 1 January ``year + 1``): a range, so it reaches Parquet."""
    return (c >= _ntz(dt.datetime(year, 1, 1))) & (c < _ntz(dt.datetime(year + 1, 1, 1)))


def day_range(c: Column, day: dt.date) -> Column:
    """``c`` in [``day`` 00:00, next midnight): a range, so it reaches Parquet."""
    start = dt.datetime(day.year, day.month, day.day)
    return (c >= _ntz(start)) & (c < _ntz(start + dt.timedelta(days=1)))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    return _ntz(as_datetime(value))
