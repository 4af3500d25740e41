"""Queries for container state and the spoilage model."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators import spoilage, state
from coldlane.plans.jobs import build_spoilage
from coldlane.session import work_folder
from coldlane.sources.dataset import Dataset


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are valid input for the spoilage model."""
    return state.valid_readings(Dataset(spark, data_dir).readings)


def container_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's latest valid reading and lifetime exposure."""
    return state.container_state(Dataset(spark, data_dir).readings)


def time_to_spoilage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each container's shelf life, spoilage percentage and risk level."""
    dataset = Dataset(spark, data_dir)
    return build_spoilage(dataset.readings, dataset.profiles, work_folder(spark))


def time_weighted_spoilage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate spoilage per reading so that warm and cold excursions do not cancel out."""
    dataset = Dataset(spark, data_dir)
    return spoilage.time_weighted_spoilage(dataset.readings, dataset.profiles)


def spoilage_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spoilage separately for each load that a container has carried."""
    dataset = Dataset(spark, data_dir)
    return spoilage.spoilage_per_load(dataset.readings, dataset.profiles)


def risk_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each container's risk level periods."""
    dataset = Dataset(spark, data_dir)
    return spoilage.risk_level_periods(dataset.readings, dataset.profiles)
