"""Numeric coercions from feed text and line amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _wide_decimal(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))


def truncated_int_from_text(text: Column) -> Column:
    """A number written as text, truncated toward zero to an int (3.7 -> 3).

    NULL when the text is empty, not a number or out of the int range.
    """
    # nearly all such numbers are a few plain digits, which need no decimal
    return F.when(text.rlike("^[0-9]{1,9}$"), text.try_cast("int")).otherwise(_wide_decimal(text).try_cast("int"))


def money_from_text(text: Column) -> Column:
    """Text amount rounded half-up to 2 decimals as decimal(12,2).

    NULL when empty, not a number, or too large for the column.
    """
    return F.round(_wide_decimal(text), 2).try_cast("decimal(12,2)")


def line_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact, as decimal(12,2); NULL if either is NULL."""
    return (price * quantity).cast("decimal(12,2)")
