"""Queries that train ML models on sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.models import (
    anomalies,
    bands,
    calibration,
    cargo,
    early_warning,
    forecast,
    outliers,
    trends,
)
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.sources.dataset import Dataset


def observed_commodity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed temperature and humidity range for each commodity."""
    return bands.observed_bands(Dataset(spark, data_dir).readings)


def spoilage_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each commodity's temperature and humidity spoilage rates to inspection results."""
    dataset = Dataset(spark, data_dir)
    spoilage = time_to_spoilage(container_state(dataset.readings), dataset.profiles)
    inspections = dataset.table("cargo_inspections")
    return calibration.calibrate_spoilage_rates(spoilage, dataset.profiles, inspections)


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each container's temperature drift and predict when it will go out of band."""
    dataset = Dataset(spark, data_dir)
    return trends.temperature_trends(dataset.readings, dataset.profiles)


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the anomaly probability of each reading in the last week, flagged or not."""
    dataset = Dataset(spark, data_dir)
    return anomalies.score_anomalies(dataset.readings, dataset.profiles)


def excursion_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the six-hour excursion probability of in-band containers over the last week."""
    dataset = Dataset(spark, data_dir)
    return early_warning.excursion_early_warning(dataset.readings, dataset.profiles)


def commodity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the commodity from climate data for new containers and those with unknown cargo."""
    dataset = Dataset(spark, data_dir)
    return cargo.classify_cargo(dataset.readings, dataset.profiles)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each container's next hourly temperature over the last week."""
    return forecast.temperature_forecast(Dataset(spark, data_dir).readings)


def unusual_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank containers for maintenance by outlier score relative to same-commodity peers."""
    dataset = Dataset(spark, data_dir)
    return outliers.score_container_outliers(dataset.readings, dataset.profiles)
