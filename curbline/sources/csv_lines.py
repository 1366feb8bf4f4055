"""Parse the oldest deliveries, which are unquoted CSV files.

Spark's CSV reader can't distinguish missing fields from empty ones, accepts numbers and timestamps
that are invalid in these files, and only recognizes a header on the first line. The files are
therefore read as text and split with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from curbline.functions.parsing import parse
from curbline.sources.files import STRICT_READ_OPTIONS

TRIP = "trip"
BLANK = "blank"
HEADER = "header"
BROKEN = "broken"
NON_TRIP_KINDS = (BLANK, HEADER, BROKEN)


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \r"))


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files into a ``line_text`` column, using LF as the only line separator."""
    return (
        spark.read.options(**STRICT_READ_OPTIONS)
        .text(list(paths), lineSep="\n")
        .toDF("line_text")
    )


def classify_line(schema: StructType) -> Column:
    """Classify ``line_text`` as blank, a header, a trip, or malformed (wrong field count)."""
    line = col("line_text")
    comma_count = octet_length(line) - octet_length(replace(line, lit(","), lit("")))
    return (
        when(_strip_whitespace(line) == "", BLANK)
        .when(
            _strip_whitespace(substring_index(line, ",", 1)) == schema.names[0], HEADER
        )
        .when(comma_count == len(schema) - 1, TRIP)
        .otherwise(BROKEN)
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Label each line's ``kind``, parse trips into ``schema``, and keep malformed lines as text.

    Fields that can't be parsed as their declared type become null.
    """
    kind, line = col("kind"), col("line_text")
    split_lines = lines.withColumn("kind", classify_line(schema)).select(
        kind,
        when(kind == BROKEN, line).alias("line_text"),
        when(kind == TRIP, split(line, ",")).alias("fields"),
    )
    string_columns = (
        _strip_whitespace(get("fields", i)).alias(name)
        for i, name in enumerate(schema.names)
    )
    typed_columns = (
        parse(col(field.name), field.dataType).alias(field.name) for field in schema
    )
    return split_lines.select(kind, line, *string_columns).select(
        kind, line, *typed_columns
    )
