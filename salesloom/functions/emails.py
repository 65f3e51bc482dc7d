"""Customer email expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_domain(email: Column) -> Column:
    """Text between the first and second '@' (or to the end); NULL without '@'."""
    return F.when(F.instr(email, "@") > 0, F.split_part(email, F.lit("@"), F.lit(2)))


def derive_email(first: Column, last: Column, email: Column) -> Column:
    """first.last@domain, case and blanks kept; NULL when any part is missing."""
    return F.concat(first, F.lit("."), last, F.lit("@"), email_domain(email))


def email_status(first: Column, last: Column, email: Column) -> Column:
    """Classify an address as missing, malformed, nonstandard or ok.

    * missing: NULL email;
    * malformed: not exactly one '@' with text on both sides;
    * nonstandard: differs (ignoring case) from trimmed first + '.' + trimmed
      last + '@' + its own domain, or a name is NULL;
    * ok otherwise.
    """
    at_count = F.size(F.split(email, "@")) - 1
    local = F.split_part(email, F.lit("@"), F.lit(1))
    domain = F.split_part(email, F.lit("@"), F.lit(2))
    expected = F.concat(F.trim(first), F.lit("."), F.trim(last), F.lit("@"), domain)
    return (
        F.when(email.isNull(), F.lit("missing"))
        .when((at_count != 1) | (F.length(local) == 0) | (F.length(domain) == 0), F.lit("malformed"))
        .when(first.isNull() | last.isNull(), F.lit("nonstandard"))
        .when(F.lower(email) != F.lower(expected), F.lit("nonstandard"))
        .otherwise(F.lit("ok"))
    )
