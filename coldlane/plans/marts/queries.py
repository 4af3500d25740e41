"""Queries for the staging views and reporting marts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.functions.numeric import or_zero
from coldlane.operators import marts
from coldlane.plans.jobs import VIEWS, build_models, publish_views
from coldlane.session import work_folder
from coldlane.sources.dataset import Dataset
from coldlane.sources.tables import materialize


def stg_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the nine-column staging view over the raw readings."""
    staged = marts.stage_readings(Dataset(spark, data_dir).readings)
    return materialize(staged, "stg_sensor_data", "view")


def sensor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view that labels each reading ALERT or NORMAL using the fleet-wide threshold."""
    return publish_views(Dataset(spark, data_dir).readings)


def mart_commodity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize climate averages, reading counts and flagged anomaly counts per commodity."""
    summary = marts.commodity_summary(sensor_clean(spark, data_dir))
    return materialize(summary, "mart_commodity_summary", "table", work_folder(spark))


def mart_container_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize lifetime temperature statistics per container and commodity."""
    history = marts.container_history(sensor_clean(spark, data_dir))
    return materialize(history, "mart_container_history", "table", work_folder(spark))


def mart_sensor_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labelled readings joined with commodity list prices."""
    priced = marts.price_readings(
        sensor_clean(spark, data_dir), Dataset(spark, data_dir).prices
    )
    return materialize(priced, "mart_sensor_pricing", "table", work_folder(spark))


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both views and all three marts, and count the rows and readings in each."""
    dataset = Dataset(spark, data_dir)
    relations = build_models(dataset.readings, dataset.prices, work_folder(spark))
    return reduce(
        DataFrame.union,
        (_summarize_relation(name, df) for name, df in relations.items()),
    )


def _summarize_relation(name: str, df: DataFrame) -> DataFrame:
    is_summary = "total_readings" in df.columns
    return df.agg(
        F.lit(name).alias("relation"),
        F.lit("view" if name in VIEWS else "table").alias("kind"),
        F.count("*").alias("row_count"),
        (or_zero(F.sum("total_readings")) if is_summary else F.count("*")).alias(
            "readings"
        ),
    )
