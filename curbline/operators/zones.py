"""Joins against the zone lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_zone_lookup(
    df: DataFrame, zones: DataFrame, id_column: str, **fields: Column | str
) -> DataFrame:
    """Left join ``fields`` from the zone lookup on ``id_column``; unmatched rows get nulls.

    There is no broadcast hint. Spark broadcasts the lookup table while its files are under the
    size threshold, and otherwise shuffles and splits a busy zone's rows as a skewed partition.
    """
    lookup = zones.withColumns(
        {
            name: col(field) if isinstance(field, str) else field
            for name, field in fields.items()
        }
    ).select(col("locationid").alias(id_column), *fields)
    return df.join(lookup, id_column, "left").select(*df.columns, *fields)
