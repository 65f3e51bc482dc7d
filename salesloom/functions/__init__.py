"""Column expressions used across the warehouse.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation on the executors.
"""

from salesloom.functions.audit import load_timestamp, run_instant
from salesloom.functions.dates import (
    compact_date_text,
    date_spine,
    iso_date_text,
    name_date_text,
    parse_compact_date,
    parse_iso_date,
    utc_date,
)
from salesloom.functions.emails import derive_email, email_domain, email_status
from salesloom.functions.files import (
    base_name,
    feed_filename,
    file_day,
    reseller_from_filename,
)
from salesloom.functions.keys import SURROGATE_NULL, surrogate_key
from salesloom.functions.numbers import (
    line_amount,
    money_from_text,
    truncated_int_from_text,
)

__all__ = [
    "SURROGATE_NULL",
    "base_name",
    "compact_date_text",
    "date_spine",
    "derive_email",
    "email_domain",
    "email_status",
    "feed_filename",
    "file_day",
    "iso_date_text",
    "line_amount",
    "load_timestamp",
    "money_from_text",
    "name_date_text",
    "parse_compact_date",
    "parse_iso_date",
    "reseller_from_filename",
    "run_instant",
    "surrogate_key",
    "truncated_int_from_text",
    "utc_date",
]
