"""Tests for the trip duration model, evaluated by its error on a held-out month."""

import math
from datetime import date, datetime, timedelta

import pytest

from curbline.models.forest import NotEnoughData
from curbline.plans.durations import train_duration_model
from curbline.queries import models, models_sql
from tests.builders import make_trip, make_trips_df
from tests.comparison import assert_same_rows, run_sql

DAY = date(2022, 5, 1)


def make_trips(month, minutes_per_mile=3):
    return [
        make_trip(
            datetime(2022, month, 1 + n % 9),
            n % 3,
            trip_distance=miles,
            lasts=timedelta(minutes=minutes_per_mile * miles),
        )
        for n in range(20)
        for miles in (1.0, 2.0, 5.0, 20.0)
    ]


def test_model_outperforms_median_baseline_on_sample(spark, sample):
    result = models.train_trip_duration_model(spark, sample)
    assert_same_rows(
        result.drop("predicted_seconds"),
        run_sql(sample, models_sql.VALID_DURATION_TEST_TRIPS),
    )
    rows = result.toPandas()
    model_mae, baseline_mae = (
        (rows[column] - rows.duration_seconds).abs().mean()
        for column in result.columns[:-3:-1]
    )
    assert model_mae <= 0.7 * baseline_mae


def test_predicts_for_invalid_features_without_test_set_leakage(spark, tmp_path):
    edge_case_trips = [
        make_trip("2022-02-03", zone, trip_distance=distance)
        for zone in (None, 999)
        for distance in (None, -1.0, math.nan, 1e300)
    ]

    def train_and_predict(minutes_per_mile):
        trips = make_trips_df(
            spark, make_trips(1) + make_trips(2, minutes_per_mile) + edge_case_trips
        )
        report = train_duration_model(trips, str(tmp_path), DAY, overwrite=True)
        assert report.baseline_seconds == 360
        return sorted(row.predicted_seconds for row in report.scored.collect())

    predictions = train_and_predict(minutes_per_mile=3)
    assert len(predictions) == 88 and all(
        179 < seconds < 3601 for seconds in predictions
    )
    assert train_and_predict(minutes_per_mile=9) == predictions


def test_training_on_single_month_raises_not_enough_data(spark, tmp_path):
    with pytest.raises(NotEnoughData):
        train_duration_model(make_trips_df(spark, make_trips(1)), str(tmp_path), DAY)
