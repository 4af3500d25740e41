"""Queries for data quality tests and audits."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.operators import audits, delivery, quality, sketches
from coldlane.plans.jobs import quarantine, run_data_tests
from coldlane.session import work_folder
from coldlane.sources.dataset import Dataset


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data test declared on the staged readings."""
    return run_data_tests(Dataset(spark, data_dir).readings, work_folder(spark)).report


def incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a null reading ID, container ID or timestamp."""
    return quality.check_not_null(
        Dataset(spark, data_dir).readings, *quality.REQUIRED_COLUMNS
    )


def duplicate_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reading IDs, classified as replays or collisions."""
    return quality.duplicate_reading_ids(Dataset(spark, data_dir).readings)


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid readings separately, and return the invalid ones with reasons."""
    return quarantine(Dataset(spark, data_dir).readings, work_folder(spark))


def identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a malformed container ID or invalid coordinates."""
    return quality.check_identity(Dataset(spark, data_dir).readings)


def dimension_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting and missing keys in the price, market and load tables."""
    dataset = Dataset(spark, data_dir)
    return quality.dimension_key_checks(
        {name: dataset.table(name) for name in quality.DIMENSION_KEYS}
    )


def reconcile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that the two consumers dropped, duplicated or modified, by day."""
    dataset = Dataset(spark, data_dir)
    return delivery.reconcile_raw_tables(
        dataset.readings, dataset.table("raw_sensor_data_live")
    )


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each container gets a usable recommendation, or which stage drops it."""
    dataset = Dataset(spark, data_dir)
    return audits.model_coverage(
        dataset.readings, dataset.profiles, dataset.metadata, dataset.markets
    )


def commodity_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commodity names missing from a lookup table and suggest the likeliest match."""
    dataset = Dataset(spark, data_dir)
    return audits.commodity_name_matching(
        dataset.readings, dataset.profiles, dataset.prices, dataset.markets
    )


def alert_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false positives and negatives for the fleet-wide threshold and the device flag."""
    dataset = Dataset(spark, data_dir)
    return audits.alert_rule_audit(dataset.readings, dataset.profiles)


def approx_chatty_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter containers in the raw table, with approximate row counts."""
    return sketches.heavy_hitter_containers(Dataset(spark, data_dir).readings)
