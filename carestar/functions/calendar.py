"""Calendar attributes of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from carestar.functions.text import col_of

# Default calendar bounds of the time dimension, both ends included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def month_name(c: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col_of(c), "MMMM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(col_of(c), "EEEE")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday, otherwise false (also for NULL)."""
    return F.coalesce(F.dayofweek(col_of(c)).isin(1, 7), F.lit(False))


def date_key(c: Column | str, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> Column:
    """Key of a date in the time dimension: days since the calendar start,
    NULL outside the calendar. Equal to looking the date up in dim_time."""
    d = col_of(c)
    return F.when(d.between(F.lit(start), F.lit(end)),
                  F.datediff(d, F.lit(start)).cast("long"))


def date_of_key(k: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """Inverse of date_key."""
    return F.date_add(F.lit(start), col_of(k).cast("int"))
