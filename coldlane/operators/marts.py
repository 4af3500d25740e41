"""Staging views and reporting marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions.readings import ALERT_THRESHOLD_C, is_alert
from coldlane.schemas import READINGS

_CLIMATE_COLUMNS = (
    "container_id",
    "commodity_type",
    "timestamp",
    "temperature_c",
    "humidity_pct",
)


def stage_readings(raw: DataFrame) -> DataFrame:
    """Select the nine reading columns without filtering or transforming them."""
    return raw.select(*READINGS.names)


def flag_temperature(
    readings: DataFrame, threshold: float = ALERT_THRESHOLD_C
) -> DataFrame:
    """Label readings ALERT or NORMAL using a fleet-wide threshold. Null temperatures are NORMAL."""
    status = F.when(is_alert("temperature_c", threshold), "ALERT").otherwise("NORMAL")
    return readings.select(
        *_CLIMATE_COLUMNS,
        "gps_lat",
        "gps_lon",
        "anomaly",
        status.alias("temperature_status")
    )


def commodity_summary(flagged_readings: DataFrame) -> DataFrame:
    """Return mean temperature and humidity, and reading and device anomaly counts per commodity."""
    return flagged_readings.groupBy("commodity_type").agg(
        F.avg("temperature_c").alias("avg_temperature"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.count("*").alias("total_readings"),
        F.count_if("anomaly").alias("anomalies"),
    )


def container_history(flagged_readings: DataFrame) -> DataFrame:
    """Return lifetime temperature statistics per container and commodity."""
    return flagged_readings.groupBy("container_id", "commodity_type").agg(
        F.avg("temperature_c").alias("avg_temperature"),
        F.max("temperature_c").alias("max_temperature"),
        F.min("temperature_c").alias("min_temperature"),
        F.count("*").alias("total_readings"),
    )


def price_readings(flagged_readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each reading to every listed price for its commodity, or null if there is none."""
    priced = flagged_readings.join(prices, "commodity_type", "left")
    return priced.select(*_CLIMATE_COLUMNS, "temperature_status", "price_per_kg")
