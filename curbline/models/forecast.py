"""Forecast next-day trips per zone using linear regression on lag features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, dayofweek, greatest, least, lit

from curbline.months import Month
from curbline.operators.demand import ZONE, build_trailing_window
from curbline.sources.scratch import materialize

FORECAST_FEATURES = ("last_day", "last_week", "level", "same_weekday")

_LOOKBACK_DAYS = 56

# Extra daily trips allowed in any zone before the count is capped as an outlier.
_HEADROOM = 10


def with_lag_features(daily_df: DataFrame) -> DataFrame:
    """Add lag features to a complete daily series, using only data from before each day.

    Features are derived from ``steady_qty``, which caps each day at just over twice the trailing
    maximum. A one-off spike therefore doesn't inflate weeks of forecasts, while a recurring peak
    quickly raises the cap. The longer moving averages use row-based windows, so they span missing
    months. All features are null on a zone's first day.
    """
    lookback_window = (
        Window.partitionBy(ZONE).orderBy("pickup_date").rowsBetween(-_LOOKBACK_DAYS, -1)
    )
    weekday_window = Window.partitionBy(ZONE, dayofweek("pickup_date")).orderBy(
        "pickup_date"
    )
    qty_cap = 2 * F.max("qty").over(lookback_window) + _HEADROOM
    level = avg("steady_qty").over(lookback_window)

    def mean_or_level(window: WindowSpec) -> Column:
        return coalesce(avg("steady_qty").over(window), level)

    return daily_df.withColumn("steady_qty", least("qty", qty_cap)).withColumns(
        {
            "week_ago_qty": F.max("qty").over(build_trailing_window(7, 7)),
            "level": level,
            "last_day": mean_or_level(build_trailing_window(1, 1)),
            "last_week": mean_or_level(build_trailing_window(7, 1)),
            "same_weekday": mean_or_level(
                weekday_window.rowsBetween(-(_LOOKBACK_DAYS // 7), -1)
            ),
        }
    )


def fit_forecast_model(features_df: DataFrame) -> PipelineModel | None:
    """Fit the regression, or return None if no zone has trips on more than one day.

    There is no intercept, so the same coefficients apply to zones of any volume. The variance of
    a count is proportional to its level, so days are weighted by inverse variance.
    """
    train_df = features_df.filter(col("level") > 0).withColumn(
        "weight", 1 / (col("level") + 1)
    )
    if train_df.filter(col("qty") > 0).isEmpty():
        return None
    regressor = LinearRegression(
        labelCol="steady_qty", weightCol="weight", fitIntercept=False, regParam=1e-4
    )
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regressor]).fit(train_df)


def forecast_month(daily_df: DataFrame, month: Month) -> DataFrame:
    """Return one-day-ahead forecasts for ``month`` from a model trained on earlier months.

    Falls back to the zone's trailing mean if there is no usable training data.
    """
    features_df = materialize(with_lag_features(daily_df))
    day = col("pickup_date")
    model = fit_forecast_model(features_df.filter(day < month.first_day))
    in_month = (day >= month.first_day) & (day < month.shift(1).first_day)
    month_df = features_df.filter(in_month & col("level").isNotNull())
    scored = (
        model.transform(month_df)
        if model
        else month_df.withColumn("prediction", col("level"))
    )
    prediction = greatest("prediction", lit(0.0)).alias("prediction")
    return scored.select(ZONE, "pickup_date", "qty", "week_ago_qty", prediction)
