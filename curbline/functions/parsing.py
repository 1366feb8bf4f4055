"""Strict parsers for string columns. Malformed values become null instead of raising an error.

Spark's casts alone are too permissive here: they accept padding, dates without a time, exponents
and literals such as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Regex patterns for yyyy-MM-dd HH:mm:ss timestamps, IDs and plain decimal numbers.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_ID_PATTERN = r"\A[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

_TYPE_PATTERNS = (
    (TimestampNTZType, _TIMESTAMP_PATTERN),
    (IntegralType, _ID_PATTERN),
    (FractionalType, _NUMBER_PATTERN),
)


def parse(text: Column, target_type: DataType) -> Column:
    """Parse a string column as a wall-clock timestamp, ID or number, based on ``target_type``."""
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(target_type, type_class):
            return when(text.rlike(pattern), text.try_cast(target_type))
    return text.try_cast(target_type)


def parse_or_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a column to ``target_type``, parsing strings strictly and casting other types.

    Timestamp columns are never reparsed, because that would shift their values by the
    session time zone offset.
    """
    if source_type == target_type:
        return value
    return (
        parse(value, target_type)
        if isinstance(source_type, StringType)
        else value.try_cast(target_type)
    )
