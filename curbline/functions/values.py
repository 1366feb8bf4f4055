"""Column expressions for trip amounts and codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, translate, trim, try_divide


def tip_ratio(
    tip: Column | str = "tip_amount", fare: Column | str = "fare_amount"
) -> Column:
    """Return the unclamped tip-to-fare ratio, which may be negative, or null for a zero fare."""
    return try_divide(tip, fare)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def base_number(text: Column) -> Column:
    """Trim a dispatching base number and uppercase its ASCII letters. Return null if blank."""
    return nullif(translate(trim(text), ascii_lowercase, ascii_uppercase), lit(""))
