"""Surrogate keys compatible with the warehouse's existing hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column, null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case MD5 hex of the parts as text, joined by '-'.

    Each NULL part is replaced by ``null_text`` before joining, because
    ``concat_ws`` would otherwise skip it and merge distinct keys.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(null_text)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
