"""Exact quantiles computed without collecting a group's values in memory.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct, when

from curbline.sources.scratch import broadcast_if_small, materialize


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each value per group, in a ``copies`` column."""
    return df.groupBy(*keys, value_column).agg(F.count("*").alias("copies"))


def compute_low_cardinality_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *extra_aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles for values with a small, fixed range.

    Takes the output of :func:`build_histogram`. The result has ``group_size``, one column per
    entry of ``percentiles``, and any ``extra_aggregates`` over the histogram. A percentile is the
    smallest value whose cumulative share reaches that percentage, so it is always an observed value.
    """
    group_window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "reached": F.sum("copies").over(cumulative_window),
            "total": F.sum("copies").over(full_window),
        }
    )
    percentile_aggregates = (
        F.min(
            when(col("reached") * 100 >= col("total") * percent, col(value_column))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("group_size"), *percentile_aggregates, *extra_aggregates
    )


def range_partition_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Range-partition the output of :func:`build_histogram`, adding the partition id as ``slice``.

    Partitions are roughly equal in size. Their boundaries are sampled and could differ on a retry,
    so the result is materialized.
    """
    partitioned = histogram.repartitionByRange(*keys, value_column)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def compute_partitioned_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute each group's exact median from :func:`range_partition_histogram` output of any size."""
    middle_values = _get_values_at_ranks(
        histogram,
        keys,
        value_column,
        {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"},
    )
    return middle_values.select(
        *keys, (col("lower") / 2 + col("upper") / 2).alias(output_column)
    )


def compute_partitioned_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's nearest-rank percentiles.

    Takes :func:`range_partition_histogram` output of any size.
    """
    ranks = {
        name: f"(n * {percent} + 99) div 100" for name, percent in percentiles.items()
    }
    return _get_values_at_ranks(histogram, keys, value_column, ranks)


def _get_values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return each group's values at 1-based ranks, given as SQL expressions over its size ``n``.

    Partition sizes determine which partitions contain the ranks. Only those are sorted.
    """
    group_window = Window.partitionBy(*keys).orderBy("slice")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("size")
    offset = col("before")
    frequency = col("copies")

    def contains_rank(rank: str, count: Column) -> Column:
        return (offset < col(rank)) & (col(rank) <= offset + count)

    target_partitions = (
        histogram.groupBy(*keys, "slice")
        .agg(F.sum(frequency).alias("size"))
        .withColumns(
            {
                "before": F.sum(size).over(group_window) - size,
                "n": F.sum(size).over(full_window),
            }
        )
        .withColumns({name: expr(rank) for name, rank in ranks.items()})
        .filter(reduce(or_, (contains_rank(rank, size) for rank in ranks)))
        .select(struct(*keys, "slice").alias("place"), "before", *ranks)
    )
    partition_window = Window.partitionBy("place").orderBy(value_column)
    ranked = (
        histogram.withColumn("place", struct(*keys, "slice"))
        .join(broadcast_if_small(target_partitions), "place")
        .withColumn(
            "before", offset + F.sum(frequency).over(partition_window) - frequency
        )
    )
    rank_aggregates = (
        F.max(when(contains_rank(rank, frequency), col(value_column))).alias(rank)
        for rank in ranks
    )
    return ranked.groupBy(*keys).agg(*rank_aggregates)
