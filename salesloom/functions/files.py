"""Feed file names: base names, sender ids and the daily naming scheme."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions.dates import NAME_PATTERN

FEED_PREFIX = "DailySales"


def base_name(path: Column) -> Column:
    """Text after the last '/', so folder names never leak into a file name."""
    return F.substring_index(path, "/", -1)


def reseller_from_filename(name: Column) -> Column:
    """Sender id: third '_' field of a base name, cut at the first '.'.

    A name without that field, or one that is not an integer, fails the job
    with an error naming the file, whatever the session's ANSI setting.
    """
    field = F.split_part(F.split_part(name, F.lit("_"), F.lit(3)), F.lit("."), F.lit(1))
    ok = field.rlike(r"^[+-]?[0-9]+$") & field.try_cast("int").isNotNull()
    return F.when(ok, field.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("feed file name has no reseller id: "), F.coalesce(name, F.lit("NULL"))))
    ).cast("int")


def file_day(name: Column) -> Column:
    """The yyyyddMM day a feed file name reports, as a date (NULL if none)."""
    text = F.split_part(name, F.lit("_"), F.lit(2))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, NAME_PATTERN))


def feed_filename(day: Column, reseller_id: Column, extension: Column) -> Column:
    """DailySales_<yyyyddMM>_<reseller>.<ext>, with the day before the month."""
    return F.concat(
        F.lit(FEED_PREFIX + "_"),
        F.date_format(day, NAME_PATTERN),
        F.lit("_"),
        reseller_id.cast("string"),
        F.lit("."),
        extension,
    )
