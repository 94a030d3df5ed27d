"""Forecast each oven's mean temperature for the next hour, as an early warning.

One linear model serves all ovens, including new ones. It predicts the change from the current
hourly mean using that mean's offset from the last reading and the rolling and long-term averages.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sqrt,
    when,
)

from emberline.functions.temperature import SENSOR_MAX_CELSIUS, SENSOR_MIN_CELSIUS
from emberline.functions.times import (
    SECONDS_PER_HOUR,
    add_seconds,
    epoch_seconds,
    from_epoch_seconds,
    epoch_period,
    time_literal,
)
from emberline.plans.models.linear import Features, LinearModel
from emberline.plans.sensors.readings import get_distinct_readings
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake
from emberline.sources.scratch import materialize

MODEL_TABLE = "models/temperature_forecast"


def build_hourly_history(logs: DataFrame) -> DataFrame:
    """Compute each sensor's statistics as of each clock hour's end, and the target `next_mean_c`.

    Windows run over hourly aggregates, not readings, so their size is bounded by the time range.
    """
    hour = col("hour")
    second = epoch_seconds(col("read_at"))
    # Use a numeric ordering key: a struct would force a sort-based aggregation of all readings.
    latest_then_hottest = second * SENSOR_MAX_CELSIUS + col("temperature")
    hourly_stats = (
        get_distinct_readings(logs)
        .groupBy(
            "sensor_id", epoch_period(col("read_at"), SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            avg("temperature").alias("mean_c"),
            count("*").alias("n_readings"),
            max_by("temperature", latest_then_hottest).alias("closing_c"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy(hour)
    has_next_hour = lead(hour).over(sensor_window) == hour + 1
    return hourly_stats.withColumns(
        {
            "hour_start": from_epoch_seconds(hour * SECONDS_PER_HOUR),
            "recent_c": avg("mean_c").over(sensor_window.rangeBetween(-24, 0)),
            "usual_c": avg("mean_c").over(sensor_window),
            "next_mean_c": when(has_next_hour, lead("mean_c").over(sensor_window)),
        }
    )


def fit_forecast(history: DataFrame, train_end: datetime) -> LinearModel:
    """Fit on consecutive hour pairs ending by `train_end`. If there are none, predict no change."""
    pair_end = add_seconds(col("hour_start"), 2 * SECONDS_PER_HOUR)
    train_df = history.filter(
        (pair_end <= time_literal(train_end)) & col("next_mean_c").isNotNull()
    )
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    return LinearModel.fit(
        estimator, train_df, _features(), col("next_mean_c") - col("mean_c")
    )


def forecast_next_hour(history: DataFrame, model: LinearModel) -> DataFrame:
    """Add `forecast_c`, clamped to the sensor's measurement range."""
    predicted = col("mean_c") + model.predict(_features())
    clamped = least(
        greatest(predicted, lit(SENSOR_MIN_CELSIUS)), lit(SENSOR_MAX_CELSIUS)
    )
    return history.withColumn("forecast_c", clamped)


def train_and_forecast(lake: Lake, logs: DataFrame, test_start: datetime) -> DataFrame:
    """Train on data before `test_start`, save the model, and forecast every hour from then on.

    Reports the RMSE of both the model and a no-change baseline.
    """
    history = materialize(build_hourly_history(logs))
    model = fit_forecast(history, test_start)
    model.save(lake.table(MODEL_TABLE))
    forecasts = forecast_next_hour(
        history.filter(col("hour_start") >= time_literal(test_start)), model
    )
    metrics = forecasts.agg(
        count("next_mean_c").alias("n_hours"),
        _rmse(col("forecast_c")).alias("rmse"),
        _rmse(col("mean_c")).alias("no_change_rmse"),
    )
    lake.report("forecast_quality", metrics)
    return forecasts.select("sensor_id", "hour_start", "mean_c", "forecast_c")


def _features() -> Features:
    mean = col("mean_c")
    return {
        "to_closing": col("closing_c") - mean,
        "to_recent": col("recent_c") - mean,
        "to_usual": col("usual_c") - mean,
        # The mean of a few readings is noisier, so it reverts to the long-term average faster.
        "to_usual_per_reading": (col("usual_c") - mean) / col("n_readings"),
    }


def _rmse(predicted: Column) -> Column:
    return sqrt(avg((predicted - col("next_mean_c")) ** 2))


def temperature_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2024, 3, 11, 9)
) -> DataFrame:
    """Return each oven's hourly mean and next-hour forecast, training on the earlier weeks."""
    logs = read_input(spark, data_dir, "sensor_logs")
    return train_and_forecast(Lake.trial(spark, data_dir), logs, test_from)
