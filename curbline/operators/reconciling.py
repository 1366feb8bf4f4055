"""Lossless union of DataFrames with schema drift.

Spark's own union rounds a large integer to the nearest double, and coerces strings to numbers or
numbers to strings depending on the session's ANSI mode. That is unsafe when the result
overwrites the source rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
)

from curbline.frames import quoted, union_all

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_NUMERIC_TYPES = {*_INTEGER_TYPES, FloatType(), DoubleType()}
_MAX_LONG = 2**63 - 1


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs``, keeping every column in order of first appearance.

    Names match case-insensitively and keep their first spelling. Missing columns are null.
    Integers widen to the largest of their types, and a mix with floating-point types becomes
    double; an integer that a double can't represent exactly then fails the job. Any other mix of
    types raises ``ValueError``.
    """
    if len(dfs) == 1:
        return dfs[0]
    fields_by_name = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            fields_by_name[field.name.lower()].append(field)
    merged_fields = {
        key: StructField(fields[0].name, _resolve_common_type(fields))
        for key, fields in fields_by_name.items()
    }

    def align_columns(df: DataFrame) -> DataFrame:
        source_fields = {field.name.lower(): field for field in df.schema}
        columns = (
            _widen_column(source_fields.get(key), field).alias(field.name)
            for key, field in merged_fields.items()
        )
        return df.select(*columns)

    return union_all(map(align_columns, dfs))


def _resolve_common_type(fields: Sequence[StructField]) -> DataType:
    data_types = {field.dataType for field in fields} - {NullType()}
    if len(data_types) <= 1:
        return next(iter(data_types), NullType())
    if data_types.issubset(_INTEGER_TYPES):
        return max(data_types, key=_INTEGER_TYPES.index)
    if data_types <= _NUMERIC_TYPES:
        return DoubleType()
    type_names = sorted(data_type.simpleString() for data_type in data_types)
    raise ValueError(f"{fields[0].name} is stored as {' and as '.join(type_names)}")


def _widen_column(field: StructField | None, target: StructField) -> Column:
    value = lit(None) if field is None else col(quoted(field.name))
    widened = value.cast(target.dataType)
    if field is None or (field.dataType, target.dataType) != (LongType(), DoubleType()):
        return widened
    # The maximum long rounds up to 2 ** 63 but casts back to itself, so check it separately.
    loses_precision = (widened.try_cast("long") != value) | (value == _MAX_LONG)
    error_message = format_string(
        "%s holds %d, which no double does", lit(target.name), value
    )
    return when(loses_precision, raise_error(error_message)).otherwise(widened)
