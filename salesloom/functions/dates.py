"""Date renderings used by the feeds, and the sales calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms of a sales date: CSV rows, XML attributes and file names.
ISO_PATTERN = "yyyy-MM-dd"
COMPACT_PATTERN = "yyyyMMdd"
NAME_PATTERN = "yyyyddMM"  # day before month, as the feed file names have it

# First day of the sales calendar.
CALENDAR_START = dt.date(2024, 6, 1)


def iso_date_text(day: Column) -> Column:
    return F.date_format(day, ISO_PATTERN)


def compact_date_text(day: Column) -> Column:
    return F.date_format(day, COMPACT_PATTERN)


def name_date_text(day: Column) -> Column:
    return F.date_format(day, NAME_PATTERN)


def parse_iso_date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; NULL unless it names a real day."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, ISO_PATTERN),
    )


def parse_compact_date(text: Column) -> Column:
    """yyyyMMdd text to a date; NULL unless it names a real day."""
    return F.when(
        text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, COMPACT_PATTERN)
    )


def date_spine(bounds: DataFrame, start: Column, end: Column, name: str = "sales_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``bounds`` is a (usually one-row) DataFrame over which ``start`` and
    ``end`` are evaluated, typically an aggregate such as ``max(date)`` of the
    sales, so the bounds never travel through the driver. An ``end`` before
    ``start`` or a NULL bound gives no rows: the spine never counts down.
    """
    days = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day")))
    return bounds.select(F.explode(days).alias(name))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def calendar_days(end: Column, start: dt.date = CALENDAR_START) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; NULL (no days) when ``end`` is earlier or NULL."""
    first = F.lit(start)
    return F.when(first <= end, F.sequence(first, end, F.expr("interval 1 day")))
