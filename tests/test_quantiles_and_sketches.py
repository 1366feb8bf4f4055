import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import median

import pytest

from curbline.frames import create_small_df
from curbline.operators.quantiles import (
    build_histogram,
    range_partition_histogram,
    compute_partitioned_median,
)
from curbline.queries import routes, summaries
from curbline.queries.shared_sql import (
    ALL_TRIPS,
    IN_FILE_MONTH,
    IN_MONTH_TRIPS,
    TIP_RATIO,
)
from tests.comparison import run_sql


def test_median_is_exact_when_groups_span_many_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "23")
    rng = random.Random(3)
    groups = {
        "even": [rng.uniform(-5, 5) for _ in range(400)],
        "odd": [rng.uniform(-5, 5) for _ in range(401)],
        "one value holds half": [1.0] * 500 + [rng.uniform(2, 3) for _ in range(500)],
        "single": [7.0],
        None: [1.0, 2.0, 2.0, 9.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = build_histogram(
        create_small_df(spark, rows, "key string, value double"), ["key"], "value"
    )
    partitioned_df = range_partition_histogram(histogram_df, ["key"], "value")
    assert partitioned_df.filter("key = 'even'").select("slice").distinct().count() > 3
    actual = dict(
        compute_partitioned_median(partitioned_df, ["key"], "value", "median").collect()
    )
    assert actual == {
        key: pytest.approx(median(values)) for key, values in groups.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, archive):
    sql = f"""
        SELECT file_year, file_month, pulocationid, measure, list_sort(list(value)) AS ordered
        FROM (SELECT *, {TIP_RATIO} AS tip_perc FROM {IN_MONTH_TRIPS})
        UNPIVOT (value FOR measure IN (trip_distance, tip_perc))
        WHERE isfinite(value) GROUP BY ALL"""
    values_by_group = {
        tuple(r.values())[:4]: r["ordered"] for r in run_sql(archive, sql).to_pylist()
    }
    estimates = defaultdict(dict)
    for row in summaries.approx_trip_quantiles(spark, archive).collect():
        sorted_values = values_by_group[row[:4]]
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        target_rank = len(sorted_values) * row.percentile / 100
        tolerance = 0.01 * len(sorted_values) + 1
        assert row.value_count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
        estimates[row[:4]][row.percentile] = row.estimate
    assert estimates.keys() == values_by_group.keys()
    assert all(group[50] <= group[90] <= group[99] for group in estimates.values())


def test_approx_distinct_routes_are_within_five_percent(spark, archive):
    sql = f"""
        SELECT dataset, period.grain, period.start, count(*),
            count(DISTINCT (pulocationid, dolocationid)),
            count(DISTINCT (pulocationid, dolocationid, date_trunc('hour', pickup)))
        FROM (
            SELECT *, unnest([
                {{grain: 'day', start: pickup::DATE}},
                {{grain: 'month', start: make_date(file_year, file_month, 1)}},
                {{grain: 'all', start: NULL}}
            ]) AS period
            FROM {ALL_TRIPS}
            WHERE {IN_FILE_MONTH} AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        ) GROUP BY 1, 2, 3"""
    exact_counts = [tuple(row.values()) for row in run_sql(archive, sql).to_pylist()]
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_counts
    }
    actual = routes.approx_distinct_routes(spark, archive).collect()
    assert {row[:4]: row[4:] for row in actual} == expected
