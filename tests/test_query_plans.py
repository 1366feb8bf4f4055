"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime, timedelta

import pytest

from curbline.months import Month
from curbline.operators.quality import find_duplicate_candidates
from curbline.operators.revenue import compute_daily_revenue
from curbline.plans.landing import restore_raw_table
from curbline.queries import demand, models, quality, routes, summaries, trips
from curbline.sources.archive import Archive
from curbline.sources.raw import read_trips
from curbline.sources.tables import MonthlyTable
from tests.builders import make_df, make_trip


@pytest.fixture
def plan(setting):
    """Return a function that executes a DataFrame and returns its final physical plan after AQE."""
    setting("spark.sql.maxMetadataStringLength", "2000")

    def get_executed_plan(df):
        df.toArrow()
        plan_text = df._jdf.queryExecution().executedPlan().toString()
        return plan_text.partition("== Initial Plan ==")[0]

    return get_executed_plan


def parse_scanned_columns(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_hourly_summary_reads_eight_columns_and_shuffles_once(spark, sample, plan):
    plan_text = plan(summaries.hourly_od_stats(spark, sample))
    assert [len(columns) for columns in parse_scanned_columns(plan_text)] == [8]
    assert (
        len(re.findall(r"\bExchange\b", plan_text)) == 1
        and "partial_count" in plan_text
    )


def test_enrich_trips_does_not_shuffle(spark, sample, plan):
    assert "Exchange" not in plan(trips.enrich_trips(spark, sample))


def test_lagged_month_filter_is_pushed_down(spark, sample, plan):
    plan_text = plan(trips.lagged_month(spark, sample))
    assert (
        "EqualTo(file_year,2022)" in plan_text and "EqualTo(file_month,3)" in plan_text
    )


def test_month_coverage_scans_only_delivery_month_columns(spark, sample, plan):
    plan_text = plan(quality.month_coverage(spark, sample))
    assert parse_scanned_columns(plan_text) == [{"file_year", "file_month"}] * 4


def test_reading_raw_month_prunes_other_partitions(spark, sample, tmp_path):
    restore_raw_table(Archive(spark, sample).deliveries(), str(tmp_path))
    files = read_trips(
        MonthlyTable(spark, str(tmp_path)), [Month(2022, 1)]
    ).inputFiles()
    assert files and all("/year=2022/month=1/" in path for path in files)


def test_only_duplicate_candidates_are_shuffled_as_full_rows(spark, sample, plan):
    plan_text = plan(quality.delivery_quality_report(spark, sample))
    (full_row_exchange,) = re.finditer(
        r"Exchange hashpartitioning\(vendorid", plan_text
    )
    upstream_plan = plan_text[full_row_exchange.end() :].partition("FileScan")[0]
    assert re.search("BroadcastHashJoin .*LeftSemi", upstream_plan)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan_text
    )

    deliveries_df = Archive(spark, sample).deliveries()
    duplicates_df = (
        deliveries_df.groupBy(deliveries_df.columns).count().where("count > 1")
    )
    (duplicate_count,) = duplicates_df.groupBy().sum("count").first()
    assert (
        duplicate_count
        <= find_duplicate_candidates(deliveries_df).count()
        <= 1.1 * duplicate_count
    )


def get_shuffle_row_counts(node):
    """Return the number of rows written by each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_row_counts(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(node.plan())
    children = (node.children().apply(i) for i in range(node.children().size()))
    counts = [count for child in children for count in get_shuffle_row_counts(child)]
    if node_type == "ShuffleExchangeExec":
        counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


def test_only_refunded_trips_are_shuffled_twice(spark):
    start = datetime(2022, 1, 1)
    charges = [
        make_trip(start + timedelta(seconds=n), total_amount=12.0) for n in range(5000)
    ]
    refunds = [
        {**charge, "fare_amount": -10.0, "total_amount": -12.0}
        for charge in charges[:20]
    ]
    revenue_df = compute_daily_revenue(make_df(spark, charges + refunds))
    assert [(row.net_trips, row.unmatched_refunds) for row in revenue_df.collect()] == [
        (4980, 0)
    ]
    *other_counts, max_count = sorted(
        get_shuffle_row_counts(revenue_df._jdf.queryExecution().executedPlan())
    )
    assert max_count == 5020 and sum(other_counts) < 100


def test_top_routes_apply_window_group_limit_before_shuffle(spark, sample, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(routes.top_routes(spark, sample))
    )


@pytest.mark.parametrize(
    "report",
    [
        summaries.summary_rollup,
        summaries.approx_trip_quantiles,
        summaries.tip_ratio_breakdown,
        quality.repeated_trips,
        quality.reissue_changes,
        quality.feed_outages,
        demand.hourly_zone_demand,
        demand.zone_monthly_growth,
        demand.unusual_demand_days,
        demand.trips_in_progress,
        demand.zone_net_flow,
        routes.top_routes,
        routes.borough_flows,
        routes.route_travel_times,
        routes.approx_distinct_routes,
        models.baseline_demand_error,
        models.demand_feature_drift,
    ],
    ids=lambda report: report.__name__,
)
def test_report_avoids_repeated_trip_scans_cross_joins_and_python_udfs(
    spark, sample, plan, report
):
    plan_text = plan(report(spark, sample))
    assert len(re.findall(r"FileScan .*/yellow_trips\.parquet", plan_text)) <= 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan_text
    )
