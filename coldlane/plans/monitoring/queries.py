"""Queries for event detection and statistics on temperature time series."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators import monitoring, sketches
from coldlane.sources.dataset import Dataset

FAULT_CODES_SETTING = "spark.coldlane.faultCodes"
FAULT_CODES = "-99.9 120"


def band_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside their commodity's ideal bands, with the deviation."""
    dataset = Dataset(spark, data_dir)
    return monitoring.band_excursions(dataset.readings, dataset.profiles)


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive over- or under-temperature readings into episodes for claims and audits."""
    dataset = Dataset(spark, data_dir)
    return monitoring.excursion_episodes(dataset.readings, dataset.profiles)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than six hours in each container's readings."""
    return monitoring.reporting_gaps(Dataset(spark, data_dir).readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that repeatedly reported the same values and may have masked an excursion."""
    return monitoring.stuck_sensors(Dataset(spark, data_dir).readings)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings at least three degrees above their container's trailing 24-hour baseline."""
    return monitoring.temperature_spikes(Dataset(spark, data_dir).readings)


def hourly_container_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each container's readings to an hourly series for charts, filling short gaps."""
    return monitoring.hourly_container_series(Dataset(spark, data_dir).readings)


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean kinetic temperature of each container's cargo for pharmaceutical audits.

    `spark.coldlane.faultCodes` is a space-separated list of sensor fault codes.
    """
    codes = [
        float(code) for code in spark.conf.get(FAULT_CODES_SETTING, FAULT_CODES).split()
    ]
    dataset = Dataset(spark, data_dir)
    return monitoring.mean_kinetic_temperature(
        dataset.readings, dataset.profiles, codes
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per commodity, by day and overall."""
    return sketches.temperature_percentiles(Dataset(spark, data_dir).readings)
