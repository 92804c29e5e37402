"""Next-hour forecasting of each hut's maximum risk class."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnwatch.functions.measures import DEFAULTS, nan_to_null
from cairnwatch.functions.risk import risk_class
from cairnwatch.functions.times import HOUR, resolve_current_time, hour_start, utc_hour
from cairnwatch.models.classifier import RECENT_WEEKS_START
from cairnwatch.models.estimators import (
    cached_for_forest,
    risk_forest,
    with_all_classes,
)
from cairnwatch.models.evaluation import accuracy
from cairnwatch.plans.readings import get_timed_readings
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.versions import Snapshot, publish
from cairnwatch.sources.workspace import new_run_folder, stage

log = logging.getLogger(__name__)

FORECAST_TREES = 40
FORECAST_DEPTH = 9
ROWS_PER_LEAF = 10

_DEFAULTS = {**DEFAULTS, "cloud_cover": 50.0}
_TRENDS = ("temperature", "humidity", "wind_speed", "precipitation", "cloud_cover")
PREDICTORS = (
    *_DEFAULTS,
    *(f"{name}_change" for name in _TRENDS),
    "current_class",
    "closing_class",
    "seconds_unobserved",
    "hour",
)

_SECONDS_PER_HOUR = int(HOUR.total_seconds())


def build_hourly_features(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings by hut name and clock hour into ``PREDICTORS`` and ``next_class``.

    The predictors cover end-of-hour values and hour-over-hour changes, with no leakage from
    later readings. ``next_class`` is null if the following hour has no readings.
    """
    latest_values = [
        F.max_by(
            name,
            F.when(nan_to_null(name).isNotNull(), F.struct("event_time", "event_id")),
        )
        .cast("double")
        .alias(name)
        for name in _DEFAULTS
    ]
    hourly_df = readings_df.groupBy(
        "name_key", hour_start("event_time").alias("hour_start")
    ).agg(
        F.max("risk_class").alias("current_class"),
        F.max("event_time").alias("seen_at"),
        *latest_values,
    )

    # Event skew does not affect this window: each hut has at most one row per hour.
    hut_window = Window.partitionBy("name_key").orderBy("hour_start")
    start = F.unix_seconds("hour_start")
    has_previous_hour = start - F.lag(start).over(hut_window) == _SECONDS_PER_HOUR
    has_next_hour = F.lead(start).over(hut_window) - start == _SECONDS_PER_HOUR
    lagged = {
        name: F.when(has_previous_hour, F.lag(name).over(hut_window))
        for name in _DEFAULTS
    }
    return hourly_df.select(
        "name_key",
        "hour_start",
        "current_class",
        F.when(has_next_hour, F.lead("current_class").over(hut_window)).alias(
            "next_class"
        ),
        *(
            F.coalesce(m, lagged[m], F.lit(default)).alias(m)
            for m, default in _DEFAULTS.items()
        ),
        *(
            F.zeroifnull(F.col(name) - lagged[name]).alias(f"{name}_change")
            for name in _TRENDS
        ),
        (start + _SECONDS_PER_HOUR - F.unix_seconds("seen_at")).alias(
            "seconds_unobserved"
        ),
        utc_hour("hour_start").alias("hour"),
    ).withColumn("closing_class", risk_class())


def fit_forecaster(training_df: DataFrame) -> PipelineModel:
    """Fit a random forest that predicts ``next_class`` from the hourly predictors."""
    assembler = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    labelled_df = training_df.withColumnRenamed("next_class", "label")
    with cached_for_forest(labelled_df, ["name_key", "hour_start"]) as cached_df:
        forest = risk_forest(cached_df).setParams(
            numTrees=FORECAST_TREES,
            maxDepth=FORECAST_DEPTH,
            minInstancesPerNode=ROWS_PER_LEAF,
        )
        return Pipeline(stages=[assembler, forest]).fit(with_all_classes(cached_df))


def forecast_next_hour(
    events_df: DataFrame, output: str, test_start: datetime
) -> Snapshot:
    """Train on the hours before ``test_start`` and publish a forecast for each later hour.

    A hut's latest hour has no ``next_class`` yet; that row is its live forecast. The others are
    evaluated in the ``accuracy`` report against a persistence baseline (repeat the current class).
    """
    hourly_df = stage(build_hourly_features(get_timed_readings(events_df)))
    next_start = F.timestamp_seconds(F.unix_seconds("hour_start") + _SECONDS_PER_HOUR)
    is_training = next_start < hour_start(resolve_current_time(test_start))
    model = fit_forecaster(
        hourly_df.filter(is_training & F.col("next_class").isNotNull())
    )
    predicted_class = F.col("prediction").cast("int").alias("predicted_class")
    forecasts_df = stage(
        model.transform(hourly_df.filter(~is_training)).select(
            "name_key", "hour_start", "current_class", "next_class", predicted_class
        )
    )
    accuracy_df = forecasts_df.agg(
        accuracy("predicted_class", "next_class").alias("forecast"),
        accuracy("current_class", "next_class").alias("repeating_current_class"),
    )
    snapshot = publish(forecasts_df, output, accuracy=accuracy_df)
    log.info("Next-hour accuracy: %s", snapshot.read("accuracy").first().asDict())
    return snapshot


def next_hour_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the most recent weeks and return the forecasts with a known outcome."""
    events_df = read_table(spark, data_dir, "weather_events")
    forecasts_df = forecast_next_hour(
        events_df, new_run_folder(spark, "forecast"), RECENT_WEEKS_START
    ).read()
    return forecasts_df.filter(F.col("next_class").isNotNull())
