"""End-to-end pipeline from the publisher's source files to a saved model."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.models.features import has_features
from curbline.months import Month
from curbline.operators.trips import (
    DELIVERY_KEYS,
    is_in_delivery_month,
    to_raw_partition_columns,
)
from curbline.plans.aggregation import backfill
from curbline.plans.landing import FeedLoader
from curbline.plans.training import train
from curbline.sources.layout import Lake
from curbline.sources.raw import get_analytical_table, read_trips
from curbline.sources.tables import MONTH_KEYS


def run_pipeline(
    spark: SparkSession,
    months: Iterable[Month],
    source_template: str,
    table_root: str,
    model_date: date,
    *,
    dataset: str | Feed = YELLOW,
) -> DataFrame:
    """Land and aggregate ``months``, train on all history, and return per-month counts and metrics.

    Each stage reads the previous stage's stored output and skips completed work, so repeating the
    call resumes an interrupted run. The model for ``model_date`` is always retrained.
    """
    feed = feed_named(dataset)
    lake = Lake(table_root)
    months = sorted(months)
    if not months:
        raise ValueError("there are no months to land")
    analytical_root = lake.analytical(feed.name)
    loader = FeedLoader(spark, feed, source_template, table_root)
    loader.catch_up(months)
    backfill(
        spark, months[0], months[-1], loader.raw.root, analytical_root, dataset=feed
    )
    training = train(
        spark,
        analytical_root,
        lake.artifacts,
        model_date,
        name=feed.name,
        overwrite=True,
    )

    raw_counts = (
        read_trips(loader.raw, None, feed)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            count("*").alias("raw_rows"),
            (count("*") - count_if(is_in_delivery_month())).alias("stray_rows"),
        )
    )
    summary_counts = (
        get_analytical_table(spark, analytical_root)
        .read()
        .groupBy(*MONTH_KEYS)
        .agg(
            count("*").alias("summary_rows"),
            F.sum("qty").alias("qty"),
            count_if(has_features()).alias("model_rows"),
        )
    )
    test_metrics = training.fitted.errors(
        training.tallied.filter("is_test"), *MONTH_KEYS
    )
    count_columns = [
        "raw_rows",
        "stray_rows",
        "summary_rows",
        "qty",
        "model_rows",
        "test_rows",
    ]
    return (
        to_raw_partition_columns(raw_counts)
        .join(summary_counts, list(MONTH_KEYS), "left")
        .join(test_metrics, list(MONTH_KEYS), "left")
        .fillna(0, count_columns)
        .select(*MONTH_KEYS, *count_columns, "test_mae", "baseline_mae")
    )
