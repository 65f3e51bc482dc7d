"""Audit instants for loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_instant(as_of: dt.datetime | None = None) -> dt.datetime:
    """The one instant that stamps every row of a load.

    The caller may pin it (reruns then give identical tables); otherwise it is
    taken once, when the run starts, in UTC.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def load_timestamp(as_of: dt.datetime | None = None) -> Column:
    """A timestamp literal equal on every row of one load."""
    return F.lit(run_instant(as_of)).cast("timestamp")
