"""Wall-clock date and time expressions that ignore the session time zone.

The times in the source tables carry no zone. Some of Spark's obvious choices
(``timestamp_diff``, ``date_format`` with an hour pattern) still consult the
session zone and go wrong around daylight-saving changes, so these helpers use
interval arithmetic, calendar dates and field extraction only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names, Sunday first as Spark's dayofweek counts.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (-90 s is -1)."""
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return (_col(end) - _col(start)).cast("interval day").cast("bigint")


def hour_label(t: Column | str) -> Column:
    """Two-digit hour of the day, ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(_col(t)).cast("string"), 2, "0")


def weekday_label(t: Column | str) -> Column:
    """English weekday abbreviation of the calendar date of ``t``."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.dayofweek(F.to_date(_col(t))))


def calendar_date(t: Column | str) -> Column:
    return F.to_date(_col(t))


def month_start(t: Column | str) -> Column:
    """First day of the calendar month of ``t``, as a DATE."""
    return F.trunc(F.to_date(_col(t)), "month")


def hour_start(t: Column | str) -> Column:
    """``t`` truncated to the hour, on the wall clock.

    ``date_trunc`` would return a zoned timestamp, so the hour is added back
    to the calendar date instead.
    """
    t = _col(t)
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the first Sunday of the year are week 0; the first Sunday
    starts week 1.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def weeks_from(d: Column | str, anchor: dt.date | str) -> Column:
    """Seven-day periods counted from ``anchor``: the anchor day starts week 1."""
    days = F.datediff(_col(d), F.lit(anchor).cast("date"))
    return (F.floor(days / F.lit(7)) + F.lit(1)).cast("int")
