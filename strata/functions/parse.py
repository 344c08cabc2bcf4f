"""Typed parsing of raw text columns.

Raw feeds deliver every field as text. These helpers turn text into INT and
DATE values with explicit pattern guards instead of relying on Spark's lenient
casts: a cast from text accepts forms the warehouse treats as junk (``'12.0'``,
``'2024'`` as a date) and, under ANSI mode, a strict cast raises on bad input.
All helpers are native column expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, surrounded by optional white space.
INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A calendar date yyyy-MM-dd, optionally followed by a time of day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
# Exactly eight digits, the compact yyyyMMdd form.
COMPACT_DATE_TEXT = r"^[0-9]{8}$"

# Ordering value given to records whose create date is missing or invalid.
MISSING_TIME = "1900-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text as INT when it is an optional sign and digits (white space around
    ignored) within INT range; NULL otherwise."""
    digits = F.regexp_extract(_col(c), INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text as DATE; NULL for ``'0'``, any length other than 8,
    non-digits or an impossible calendar date."""
    s = _col(c)
    return F.when(s.rlike(COMPACT_DATE_TEXT), F.try_to_date(s, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text, optionally with a time part, as DATE; NULL when
    the text has another shape or names an impossible date."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_TEXT),
                  F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """A ``yyyy-MM-dd[ HH:mm[:ss]]`` text as TIMESTAMP; NULL when invalid."""
    s = _col(c)
    return F.when(parse_iso_date(s).isNotNull(), F.try_to_timestamp(s))


def create_time_or_floor(c: Column | str) -> Column:
    """Ordering value of a create date: its timestamp, or 1900-01-01 00:00
    when missing or invalid, so undated records lose to any dated one."""
    return F.coalesce(parse_iso_timestamp(c), F.lit(MISSING_TIME).cast("timestamp"))


def null_if_after(c: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """The date unless it is strictly later than ``as_of`` (default today)."""
    d = _col(c)
    if as_of is None:
        limit = F.current_date()
    elif isinstance(as_of, Column):
        limit = as_of
    else:
        limit = F.lit(str(as_of)).cast("date")
    return F.when(d <= limit, d)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
