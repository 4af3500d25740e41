"""Detect gradual temperature drift, which indicates a failing cooling unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import MICROS_PER_HOUR
from coldlane.functions.numeric import safe_divide, strict_greatest
from coldlane.operators.state import valid_readings


def temperature_trends(
    readings: DataFrame,
    profiles: DataFrame,
    min_timestamps: int = 6,
    min_slope: float = 0.001,
) -> DataFrame:
    """Fit a linear temperature trend for each container's current commodity.

    For slopes above `min_slope` degrees per hour, `hours_to_limit` is the time until the trend
    exceeds the band. A trend is fitted for every commodity a container has carried and the current
    one is selected afterwards, which avoids joining the readings to the container state.
    """
    micros = F.unix_micros("timestamp")
    temperature = F.col("temperature_c")
    is_constant = F.min(temperature) == F.max(temperature)
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(temperature, micros))
    fitted_at_latest = F.avg(temperature) + slope * (F.max(micros) - F.avg(micros))
    # A theta sketch is exact up to its nominal size, which is enough for the threshold check. An
    # exact distinct count would shuffle every reading.
    num_timestamps = F.theta_sketch_estimate(
        F.theta_sketch_agg(micros, max(4, min_timestamps.bit_length()))
    )
    fit = F.struct(
        "commodity_type",
        F.count("*").alias("readings"),
        (slope * MICROS_PER_HOUR).alias("slope_c_per_hour"),
        fitted_at_latest.alias("fitted_temperature_c"),
        num_timestamps.alias("moments"),
    )
    recency = F.max(F.struct("timestamp", "reading_id", "commodity_type"))
    trends = (
        valid_readings(readings)
        .groupBy("container_id", "commodity_type")
        .agg(fit.alias("fit"), recency.alias("recency"))
        .groupBy("container_id")
        .agg(F.max_by("fit", "recency").alias("fit"))
        .select("container_id", "fit.*")
        .where(F.isnotnull("commodity_type") & (F.col("moments") >= min_timestamps))
        .drop("moments")
    )
    headroom = F.col("ideal_temp_max_c") - F.col("fitted_temperature_c")
    hours_to_limit = strict_greatest(0.0, safe_divide(headroom, "slope_c_per_hour"))
    return trends.join(profiles, "commodity_type", "left").select(
        *trends.columns,
        F.when(F.col("slope_c_per_hour") > min_slope, hours_to_limit).alias(
            "hours_to_limit"
        ),
    )
