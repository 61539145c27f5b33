"""Calendar expressions: integer day keys, day and month names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business calendar the warehouse is built for.
CALENDAR_START = dt.date(2023, 11, 30)
CALENDAR_END = dt.date(2025, 11, 30)

# English day names, Sunday first, as day numbers 0 to 6 name them.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def date_key_of(col: Column | str) -> Column:
    """Date to its ``yyyyMMdd`` integer key."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def from_date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` integer key to a date; impossible days (20240231, 0) give NULL."""
    k = _c(col).cast("long")
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100) % 100).cast("int")
    d = (k % 100).cast("int")
    ok = k.between(10000101, 99991231) & m.between(1, 12) & (d >= 1)
    first = F.when(ok, F.make_date(y, m, F.lit(1)))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))


def is_calendar_day_key(col: Column | str, start: dt.date = CALENDAR_START,
                        end: dt.date = CALENDAR_END) -> Column:
    """True when the key names a real day inside the calendar range."""
    d = from_date_key(col)
    return d.isNotNull() & d.between(F.lit(start), F.lit(end))


def sunday_based_day(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def day_name(col: Column | str) -> Column:
    """Day number 0..6 to its English name; other values give NULL."""
    n = _c(col)
    expr = None
    for i, name in enumerate(DAY_NAMES):
        expr = (F.when(n == i, F.lit(name)) if expr is None else expr.when(n == i, F.lit(name)))
    return expr


def month_name(col: Column | str) -> Column:
    """Full English month name of a date."""
    return F.date_format(_c(col), "MMMM")
