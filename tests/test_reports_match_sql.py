"""Compare each SQL-expressible report with its reference query on realistic and edge-case data."""

import pytest

from curbline.queries import (
    demand,
    demand_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    routes,
    routes_sql,
    summaries,
    summaries_sql,
    tables,
    tables_sql,
    trips,
    trips_sql,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL_BY_REPORT = {
    trips.enrich_trips: trips_sql.ENRICHED_TRIPS,
    trips.parse_pickup: trips_sql.PARSED_PICKUPS,
    trips.calendar_parts: trips_sql.PICKUP_CALENDAR,
    trips.tip_ratio: trips_sql.TIP_RATIOS,
    trips.lagged_month: trips_sql.DUE_DELIVERY,
    trips.unify_trip_feeds: trips_sql.UNIFIED_TRIPS,
    trips.quarantine_bad_trips: trips_sql.SCREENED_TRIPS,
    summaries.hourly_od_stats: summaries_sql.HOURLY_METRICS,
    summaries.aggregate_text_times: summaries_sql.HOURLY_METRICS_FROM_TEXT,
    summaries.hourly_od_all_feeds: summaries_sql.HOURLY_METRICS_BY_FEED,
    summaries.summary_rollup: summaries_sql.ZONE_METRICS_BY_GRAIN,
    summaries.tip_ratio_breakdown: summaries_sql.TIPS_BY_PAYMENT_AND_HOUR,
    tables.scan_month: tables_sql.ONE_RAW_MONTH,
    tables.scan_table: tables_sql.ANALYTICAL_TABLE,
    tables.overwrite_partitions: tables_sql.LAST_WRITE_WINS_SUMMARY,
    tables.aggregate_month: tables_sql.ONE_DELIVERY_SUMMARY,
    tables.aggregate_scheduled_months: tables_sql.SCHEDULED_MONTHS_SUMMARY,
    tables.backfill_summary: tables_sql.BACKFILLED_SUMMARY,
    tables.backfill_report: tables_sql.MONTHLY_ROW_COUNTS,
    tables.replace_reissued_months: tables_sql.LATEST_REVISIONS,
    tables.refresh_reissued_summary: tables_sql.LATEST_REVISIONS_SUMMARY,
    tables.merge_late_trips: tables_sql.SUMMARY_WITH_OUT_OF_MONTH_TRIPS,
    tables.audit_summary_against_raw: tables_sql.SUMMARY_AUDIT,
    tables.publish_checked_editions: tables_sql.REVISION_COVERAGE_RESULTS,
    summaries.daily_net_revenue: summaries_sql.DAILY_REVENUE,
    summaries.for_hire_wait_and_pay: summaries_sql.WAIT_AND_PAY_METRICS,
    quality.month_coverage: quality_sql.MONTH_COVERAGE,
    quality.feed_availability: quality_sql.FILE_AVAILABILITY,
    quality.delivery_quality_report: quality_sql.DELIVERY_QUALITY_ISSUES,
    quality.delivery_lateness: quality_sql.DELIVERY_LATENESS,
    quality.profile_feed_columns: quality_sql.COLUMN_PROFILE,
    quality.repeated_trips: quality_sql.DUPLICATE_TRIPS,
    quality.reissue_changes: quality_sql.REISSUED_COUNT_CHANGES,
    quality.feed_outages: quality_sql.PICKUP_GAPS,
    demand.hourly_zone_demand: demand_sql.HOURLY_ZONE_DEMAND,
    demand.weekly_demand_profile: demand_sql.WEEKLY_PROFILE,
    demand.zone_monthly_growth: demand_sql.MONTHLY_GROWTH,
    demand.zone_demand_trend: demand_sql.DAILY_TREND,
    demand.unusual_demand_days: demand_sql.DAILY_ANOMALIES,
    demand.feed_share_by_zone: demand_sql.FEED_SHARES,
    demand.trips_in_progress: demand_sql.PEAK_CONCURRENCY,
    demand.zone_net_flow: demand_sql.NET_FLOW,
    routes.top_routes: routes_sql.TOP_ROUTES,
    routes.borough_flows: routes_sql.BOROUGH_FLOWS,
    routes.route_travel_times: routes_sql.TRAVEL_TIMES,
    routes.zone_flow_regions: routes_sql.FLOW_REGIONS,
    routes.frequent_routes: routes_sql.FREQUENT_ROUTES,
    models.training_columns: models_sql.TRAINING_COLUMNS,
    models.assemble_features: models_sql.FEATURE_VECTORS,
    models.baseline_demand_error: models_sql.BASELINE_ERRORS,
    models.demand_feature_drift: models_sql.FEATURE_DRIFT,
}


@pytest.mark.parametrize(
    "report", REFERENCE_SQL_BY_REPORT, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql(spark, archive, report):
    expected = run_sql(archive, REFERENCE_SQL_BY_REPORT[report])
    assert expected.num_rows > 0
    assert_same_rows(report(spark, archive), expected)
