"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators.arbitrage import HEADLINE_COLUMNS
from coldlane.session import work_folder
from coldlane.sources.dataset import Dataset
from coldlane.streaming import alerts, containers, summaries


def upsert_container_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and late readings into the container state table and return it."""
    dataset = Dataset(spark, data_dir)
    job = containers.ContainerStates(spark, work_folder(spark), dataset.history)
    return job.catch_up(dataset.stream("sensor_messages"))


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily commodity summary for dates with readings in the topic and return it."""
    dataset = Dataset(spark, data_dir)
    job = summaries.DailyMart(spark, work_folder(spark), dataset.readings)
    return job.catch_up(dataset.stream("sensor_messages"))


def stream_commodity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by commodity over one-hour windows that slide every 15 minutes."""
    job = summaries.CommodityWindows(spark, work_folder(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_sensor_data"))


def stream_spoilage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each container's spoilage and risk level from the live table."""
    dataset = Dataset(spark, data_dir)
    job = containers.SpoilageRisk(spark, work_folder(spark), dataset.profiles)
    return job.catch_up(dataset.stream("raw_sensor_data_live")).select(
        "container_id",
        "commodity_type",
        "first_reading_ts",
        "latest_reading_ts",
        "current_temperature_c",
        "avg_temperature_c",
        "peak_temp_deviation_c",
        "total_valid_readings",
        "remaining_shelf_life_hours",
        "spoilage_pct",
        "risk_level",
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each container's best market from the topic and stored history."""
    dataset = Dataset(spark, data_dir)
    job = containers.Recommendations(
        spark,
        work_folder(spark),
        dataset.history,
        dataset.profiles,
        dataset.metadata,
        dataset.markets,
    )
    return job.catch_up(dataset.stream("sensor_messages")).select(
        *HEADLINE_COLUMNS, "recommended_market_id", "recommended_market_profit"
    )


def stream_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a price-enriched alert for each message above the fleet-wide temperature threshold."""
    dataset = Dataset(spark, data_dir)
    job = alerts.TemperatureAlerts(
        spark, work_folder(spark), dataset.prices, dataset.profiles
    )
    return job.catch_up(dataset.stream("sensor_messages"))


def stream_excursion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each container's out-of-band live readings with a maximum gap of four hours."""
    dataset = Dataset(spark, data_dir)
    job = alerts.ExcursionSessions(spark, work_folder(spark), dataset.profiles)
    return job.catch_up(dataset.stream("raw_sensor_data_live"))


def stream_silent_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect containers with no messages on the topic for more than six hours."""
    job = alerts.SilentContainers(spark, work_folder(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("sensor_messages"))


def stream_anomaly_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the temperature was back in band within six hours of each flagged anomaly."""
    dataset = Dataset(spark, data_dir)
    job = alerts.AnomalyRecovery(spark, work_folder(spark), dataset.profiles)
    return job.catch_up(dataset.stream("raw_sensor_data_live"))
