"""Revenue from deduplicated records, with refunds matched to the charges they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when, xxhash64

from curbline.feeds import YELLOW, Feed
from curbline.frames import as_schema
from curbline.functions.values import is_finite
from curbline.operators.membership import might_contain, build_bloom_filter


def compute_daily_revenue(deliveries: DataFrame, feed: Feed = YELLOW) -> DataFrame:
    """Count a metered feed's charges and refunds per pickup date and zone, with totals in cents.

    Rows are deduplicated on all of the feed's columns, regardless of source file. A record with
    a negative fare is a refund, and cancels a charge with the opposite fare and the same vendor,
    times and zones. Pairing among such records is arbitrary, so the pairs are only counted.
    Rows without a pickup time or a finite total are excluded.

    All records are shuffled once for deduplication. Only trips that may have a refund are then
    grouped by match key; the rest are aggregated map-side by day and zone.
    """
    is_valid = col(feed.pickup).isNotNull() & is_finite(col("total_amount"))
    records = (
        deliveries.filter(is_valid).select(*as_schema(feed.columns).names).distinct()
    )

    is_refund = coalesce(col("fare_amount") < 0, lit(False))
    cents = (col("total_amount").try_cast("decimal(18, 2)") * 100).cast("bigint")
    trip_columns = (
        "vendorid",
        feed.pickup,
        feed.dropoff,
        feed.origin,
        feed.destination,
    )
    match_keys = [*map(col, trip_columns), F.abs("fare_amount")]
    refunded = build_bloom_filter(
        deliveries.filter(col("fare_amount") < 0), xxhash64(*match_keys)
    )
    flagged = records.join(refunded, might_contain(xxhash64(*match_keys)), "left")
    match_groups = flagged.groupBy(
        col(feed.pickup).cast("date").alias("pickup_date"),
        col(feed.origin).alias("pulocationid"),
        *(when(col("filter_word").isNotNull(), key) for key in match_keys),
    ).agg(
        count_if(~is_refund).alias("charges"),
        count_if(is_refund).alias("refunds"),
        F.sum(when(~is_refund, cents)).alias("charged"),
        F.sum(when(is_refund, cents)).alias("refunded"),
    )

    matched_pairs = least("charges", "refunds")
    charged, refunded = (
        coalesce(F.sum(name), lit(0)) for name in ("charged", "refunded")
    )
    return match_groups.groupBy("pickup_date", "pulocationid").agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum(col("charges") - matched_pairs).alias("net_trips"),
        F.sum(col("refunds") - matched_pairs).alias("unmatched_refunds"),
        charged.alias("charged_cents"),
        refunded.alias("refund_cents"),
        (charged + refunded).alias("net_cents"),
    )
