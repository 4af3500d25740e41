"""Predict temperature excursions for containers that are still within their band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import epoch_hour, hours_between
from coldlane.functions.numeric import clamp, or_false, or_zero, safe_divide
from coldlane.functions.spoilage import is_out_of_band
from coldlane.models.linear import (
    first_test_hour,
    fit_probability,
    piecewise_linear_basis,
    with_features,
)
from coldlane.operators.rows import repartition_by_row_count
from coldlane.operators.spoilage import attach_profile
from coldlane.operators.state import valid_readings
from coldlane.session import checkpoint


def _build_hourly_examples(
    readings: DataFrame, profiles: DataFrame, horizon_hours: int
) -> DataFrame:
    """Return the last observation per container and hour, with rolling features and a label.

    Levels are temperatures normalized to the band: 0 at its lower bound and 1 at its upper bound.
    The windows operate on one row per hour, and only the label window looks ahead.
    """
    low = F.col("ideal_temp_min_c")
    high = F.col("ideal_temp_max_c")
    level = or_zero(
        clamp(safe_divide(F.col("temperature_c") - low, high - low), -0.3, 1.3)
    )
    observation = F.struct(
        "timestamp", is_out_of_band().alias("outside"), level.alias("level")
    )
    hourly = (
        attach_profile(valid_readings(readings), profiles)
        .groupBy("container_id", epoch_hour("timestamp").alias("hour"))
        .agg(
            F.max(observation).alias("last"),
            F.min("timestamp").alias("first_ts"),
            F.min(F.when(is_out_of_band(), F.col("timestamp"))).alias(
                "first_outside_ts"
            ),
            F.avg(level).alias("mean_level"),
            F.count("*").alias("readings"),
            F.max(high - low).alias("width"),
        )
    )
    window = Window.partitionBy("container_id").orderBy("hour")
    label_window = window.rowsBetween(1, horizon_hours)
    recent_window = window.rowsBetween(-3, 0)
    day_window = window.rowsBetween(-23, 0)

    def is_within_horizon(timestamp_col: str) -> Column:
        return (
            hours_between("last.timestamp", F.min(timestamp_col).over(label_window))
            <= horizon_hours
        )

    hours_spanned = F.col("hour") - F.min("hour").over(recent_window) + 1
    # Training inherits this partitioning. The reading count is a cheap upper bound on hourly rows.
    return repartition_by_row_count(hourly, ["container_id"], readings.count()).select(
        "container_id",
        "hour",
        "width",
        "last.*",
        is_within_horizon("first_ts").alias("reports_soon"),
        or_false(is_within_horizon("first_outside_ts")).alias("left_band"),
        F.avg("mean_level").over(recent_window).alias("recent_level"),
        F.avg("mean_level").over(day_window).alias("usual_level"),
        F.avg(F.isnotnull("first_outside_ts").cast("int"))
        .over(day_window)
        .alias("troubled_share"),
        F.log(F.sum("readings").over(recent_window) / hours_spanned).alias("log_rate"),
    )


def excursion_early_warning(
    readings: DataFrame, profiles: DataFrame, horizon_hours: int = 6
) -> DataFrame:
    """Predict the excursion probability within the horizon for the last week's in-band examples.

    An example is a container's last observation in an hour, provided it reported again within the
    horizon; `left_band` is the observed outcome. To avoid leakage, training uses only examples
    whose horizon ends before that week, and features use no readings later than their example.
    """
    examples = checkpoint(_build_hourly_examples(readings, profiles, horizon_hours))
    featurized, feature_cols = with_features(
        examples.where(F.col("reports_soon") & ~F.col("outside")),
        [
            *piecewise_linear_basis(F.col("level"), [0, 0.25, 0.5, 0.75, 1]),
            *piecewise_linear_basis(
                F.col("recent_level"), [-0.3, 0.1, 0.3, 0.5, 0.7, 0.9, 1.3]
            ),
            *piecewise_linear_basis(F.col("usual_level"), [-0.3, 0.25, 0.5, 0.75, 1.3]),
            *piecewise_linear_basis(F.col("troubled_share"), [0, 0.2, 1]),
            *piecewise_linear_basis(F.col("log_rate"), [-2, 0, 1, 3, 6]),
            *piecewise_linear_basis(F.col("width"), [0, 6, 20]),
        ],
    )
    test_start_hour = first_test_hour(examples, "timestamp")
    training = featurized.where(F.col("hour") + horizon_hours < test_start_hour)
    # Excursions are more likely near a band limit and after a day with frequent excursions.
    prior = -2 + 2 * F.abs(F.col("recent_level") - 0.5) + 2 * F.col("troubled_share")
    probability = fit_probability(training, feature_cols, F.col("left_band"), prior)
    return featurized.where(F.col("hour") >= test_start_hour).select(
        "container_id", "timestamp", "left_band", probability.alias("probability")
    )
