"""Tolerant date and timestamp readers.

Raw feeds carry dates as text of mixed quality. These readers accept the
documented forms and give NULL for anything else; they never raise, so they
are safe with ANSI mode on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from carestar.functions.text import col_of

# yyyy, optionally -M or -MM, optionally -d or -dd, optionally 'T' or a space
# followed by anything (a time of day that is ignored). Group 1 is the date.
LENIENT_DATE_PATTERN = r"(?s)^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[T ].*)?$"

# yyyy-MM-dd, optionally 'T' or a space and HH:mm[:ss[.ffffff]], then an
# optional zone: 'Z' or +hh:mm / -hh:mm.
TIMESTAMP_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
                     r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$")
ZONE_SUFFIX = r"(?:Z|[+-]\d{2}:\d{2})$"

STRICT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip_outer_whitespace(c: Column | str) -> Column:
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def lenient_date(c: Column | str) -> Column:
    """Read a date written yyyy[-M[-d]] with an optional time suffix.

    Outer white space is ignored and a missing month or day is 1. Impossible
    dates and any other text give NULL. One regular-expression pass picks the
    date part and one parse reads it.
    """
    part = F.regexp_extract(strip_outer_whitespace(c), LENIENT_DATE_PATTERN, 1)
    return F.when(part != "", F.try_to_date(part, "yyyy[-M[-d]]")).cast("date")


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly yyyy-MM-dd; anything else is NULL."""
    c = col_of(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN),
                  F.try_to_date(c, "yyyy-MM-dd")).cast("date")


def lenient_timestamp(c: Column | str) -> Column:
    """Read an ISO timestamp as an instant.

    yyyy-MM-dd, then 'T' or a space and HH:mm with optional seconds and up to
    six fractional digits, then an optional zone that converts to UTC. Without
    a zone the wall time is UTC; a date alone is midnight.
    """
    text = strip_outer_whitespace(c)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.try_to_timestamp(F.translate(zoned, "T", " "),
                                F.lit("yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]]]XXX"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), parsed).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, as int."""
    return F.datediff(col_of(end), col_of(start)).cast("int")


def as_timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for a run time given as datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def within(ts: Column | str, after: int | None, until: int) -> Column:
    """Whether an instant lies after one time (if given) and not after another, both in microseconds since 1970 UTC.

    The column is compared as it is stored, so a scan skips the parts of a table that lie outside.
    """
    ts = col_of(ts)
    inside = ts <= F.timestamp_micros(F.lit(until))
    return inside if after is None else inside & (ts > F.timestamp_micros(F.lit(after)))
