"""Forecast each container's next hourly mean temperature."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import hour_start
from coldlane.functions.numeric import clamp, finite_or_null, or_zero
from coldlane.models.linear import (
    first_test_hour,
    fit_median,
    piecewise_linear_basis,
    with_features,
)
from coldlane.operators.monitoring import hourly_means
from coldlane.operators.rows import repartition_by_row_count
from coldlane.session import checkpoint

SENSOR_NOISE_C = 0.1

# Larger changes come from fault codes and are clamped to this value for training.
MAX_CHANGE_C = 200


def _hourly_lag_features(readings: DataFrame) -> DataFrame:
    """Return each observed hourly mean, the previous mean, and lag features relative to the latter."""
    window = Window.partitionBy("container_id").orderBy("hour")
    actual = F.col("avg_temperature_c")
    previous = F.lag(actual).over(window)

    def diff_from_previous(lagged: Column) -> Column:
        return or_zero(finite_or_null(lagged - previous))

    # Training inherits this partitioning. The reading count is a cheap upper bound on hourly rows.
    hourly = repartition_by_row_count(
        hourly_means(readings), ["container_id"], readings.count()
    )
    return hourly.select(
        "container_id",
        "hour",
        actual.alias("actual_c"),
        previous.alias("previous_c"),
        diff_from_previous(F.lag(actual, 2).over(window)).alias("second_last"),
        diff_from_previous(F.lag(actual, 3).over(window)).alias("third_last"),
        diff_from_previous(F.lag(actual, 4).over(window)).alias("fourth_last"),
        diff_from_previous(F.avg(actual).over(window.rowsBetween(-12, -1))).alias(
            "usual"
        ),
    )


def temperature_forecast(readings: DataFrame) -> DataFrame:
    """Return the forecast, actual and previous mean for each observed hour in the last week.

    The model predicts the change from the previous hour using that hour's differences from earlier
    ones, so it learns how much variation is noise and how fast spikes decay. It is trained on all
    hours before the last week, and each forecast uses only preceding hours.
    """
    hourly = checkpoint(_hourly_lag_features(readings))
    lag2_diff = F.col("second_last")
    lag3_diff = F.col("third_last")
    median_of_three = clamp(
        0.0, F.least(lag2_diff, lag3_diff), F.greatest(lag2_diff, lag3_diff)
    )
    featurized, feature_cols = with_features(
        hourly.where(F.isnotnull("previous_c")),
        [
            *piecewise_linear_basis(
                median_of_three, [-MAX_CHANGE_C, -15, -7, -2, 0, 2, 15, MAX_CHANGE_C]
            ),
            *piecewise_linear_basis(lag2_diff, [-7, -2, 0, 2, 7]),
            *piecewise_linear_basis(lag3_diff, [-7, -2, 0, 2, 7]),
            *piecewise_linear_basis(F.col("fourth_last"), [-7, -2, 0, 2, 7]),
            *piecewise_linear_basis(F.col("usual"), [-7, -2, 0, 2, 7]),
        ],
    )
    is_test = F.col("hour") >= first_test_hour(hourly, hour_start("hour"))
    change = clamp(F.col("actual_c") - F.col("previous_c"), -MAX_CHANGE_C, MAX_CHANGE_C)
    # An isolated spike mostly decays within an hour, and small deviations revert to the mean.
    prior = 0.7 * clamp(median_of_three, -MAX_CHANGE_C, MAX_CHANGE_C)
    prior += 0.25 * clamp("usual", -1.0, 1.0)
    training = featurized.where(~is_test)
    predicted_change = fit_median(training, feature_cols, change, prior, SENSOR_NOISE_C)
    return featurized.where(is_test).select(
        "container_id",
        hour_start("hour").alias("hour_start"),
        "actual_c",
        "previous_c",
        (or_zero(finite_or_null("previous_c")) + predicted_change).alias("forecast_c"),
    )
