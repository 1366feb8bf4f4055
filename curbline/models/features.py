"""Prepare the demand model's features and train/test splits from the analytical table.

The label is ``qty``, the trip count per route and hour. Destinations are not aggregated, and hours
without trips have no row; :mod:`curbline.models.zone_demand` models zone totals instead.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64

from curbline.operators.summary import HOUR_ROUTE_KEYS

# Feature columns in vector order. All are treated as continuous, including the zone id.
FEATURES = ("pulocationid", "hour", "dow")
LABEL = "qty"

TEST_FRACTION = 0.2
SEED = 42

# Rows with identical features (a cell) are hashed by key into this many buckets. The bucket
# (``part``) is the forest's bootstrap sampling unit, regardless of training set size.
PARTS_PER_CELL = 4

_HASH_RANGE = 2**32
_PART_SEED = -1


def has_features() -> Column:
    return reduce(and_, (col(name).isNotNull() for name in FEATURES))


def drop_null_features(summary: DataFrame) -> DataFrame:
    """Drop summary rows with a null in any feature column."""
    return summary.filter(has_features())


def build_assembler(handle_invalid: str = "error") -> VectorAssembler:
    """Build the ``features`` assembler. Nulls raise by default; ``"skip"`` drops those rows."""
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid=handle_invalid
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the row's key and the seed.

    ``randomSplit`` and ``rand`` depend on partitioning and row order, so a retried task or a new
    file layout would move rows between the training and test sets.
    """
    key_cols = (col(name).cast("bigint") for name in HOUR_ROUTE_KEYS)
    return (
        pmod(xxhash64(lit(seed).cast("bigint"), *key_cols), lit(_HASH_RANGE))
        / _HASH_RANGE
    )


def with_holdout(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true with probability ``test_fraction``."""
    return rows.withColumn("is_test", _deterministic_uniform(seed) < test_fraction)


def with_fold(rows: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a uniformly distributed, zero-based ``fold`` index."""
    return rows.withColumn(
        "fold", floor(_deterministic_uniform(seed) * num_folds).cast("int")
    )


def aggregate_weighted_rows(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Group by features, label, ``part`` and ``group_cols``, with the row count as ``weight``.

    ``total`` is the sum of each group's labels. The model uses no other columns, so the
    aggregation is lossless for training and evaluation.
    """
    bucket = (
        floor(_deterministic_uniform(_PART_SEED) * PARTS_PER_CELL)
        .cast("int")
        .alias("part")
    )
    weighted_df = rows.groupBy(*group_cols, *FEATURES, LABEL, bucket).agg(
        count("*").alias("weight")
    )
    return weighted_df.withColumn("total", col(LABEL) * col("weight"))
