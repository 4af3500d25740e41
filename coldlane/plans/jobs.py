"""Entry points that publish tables to a target directory. Each is safe to interrupt and rerun."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.readings import ALERT_THRESHOLD_C
from coldlane.operators import arbitrage, marts, quality
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.schemas import READINGS
from coldlane.sources.dataset import CATALOG_PREFIX, Dataset
from coldlane.sources.tables import materialize, register_table
from coldlane.streaming.ingest import Ingest

log = logging.getLogger(__name__)

VIEWS = ("stg_sensor_data", "sensor_clean")


class DataTestOutcome(NamedTuple):
    """The materialized data test report, and whether all tests passed."""

    report: DataFrame
    passed: bool


def publish_views(raw_df: DataFrame, threshold: float = ALERT_THRESHOLD_C) -> DataFrame:
    """Publish `stg_sensor_data` and the derived `sensor_clean` view, and return the latter."""
    staged = materialize(marts.stage_readings(raw_df), "stg_sensor_data", "view")
    return materialize(
        marts.flag_temperature(staged, threshold), "sensor_clean", "view"
    )


def publish_persistent_views(
    spark: SparkSession,
    raw_location: str,
    database: str,
    threshold: float = ALERT_THRESHOLD_C,
) -> None:
    """Create both views in a catalog database, over the raw table at a path or `table:<name>`.

    The catalog stores views as SQL text, so this duplicates the `publish_views` logic in SQL.
    """
    source_table = raw_location.removeprefix(CATALOG_PREFIX)
    if source_table == raw_location:
        source_table = f"{database}.raw_sensor_data"
        register_table(spark, source_table, raw_location, READINGS)
    staging_view, clean_view = (f"{database}.{name}" for name in VIEWS)
    columns = ", ".join(READINGS.names)
    spark.sql(
        f"CREATE OR REPLACE VIEW {staging_view} AS SELECT {columns} FROM {source_table}"
    )
    *passthrough_cols, status_col = marts.flag_temperature(
        spark.table(staging_view)
    ).columns
    is_alert = f"temperature_c > {float(threshold)}D"
    columns = ", ".join(
        [*passthrough_cols, f"if({is_alert}, 'ALERT', 'NORMAL') AS {status_col}"]
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {clean_view} AS SELECT {columns} FROM {staging_view}"
    )


def build_models(
    raw_df: DataFrame,
    prices: DataFrame,
    target: str,
    threshold: float = ALERT_THRESHOLD_C,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Publish both views, rebuild the three marts, and return all five keyed by name."""
    flagged = publish_views(raw_df, threshold)
    published = {name: raw_df.sparkSession.table(name) for name in VIEWS}
    for name, mart_df in (
        ("mart_commodity_summary", marts.commodity_summary(flagged)),
        ("mart_container_history", marts.container_history(flagged)),
        ("mart_sensor_pricing", marts.price_readings(flagged, prices)),
    ):
        published[name] = materialize(mart_df, name, "table", target, database)
    return published


def run_data_tests(raw_df: DataFrame, target: str) -> DataTestOutcome:
    """Run data quality tests on the staged readings and write the report.

    Each test's violations are published as a view named like `not_null_reading_id`.
    """
    staged = marts.stage_readings(raw_df)
    for (test, column), violations in quality.staging_violations(staged).items():
        materialize(violations, f"{test}_{column}", "view")
    report = materialize(
        quality.staging_test_report(staged), "staging_data_tests", "table", target
    )
    return DataTestOutcome(report, quality.all_passed(report))


def quarantine(raw_df: DataFrame, target: str) -> DataFrame:
    """Rebuild `passing_readings` and `quarantined_readings`, and return the latter."""
    valid_df, invalid_df = quality.split_invalid(raw_df)
    materialize(valid_df, "passing_readings", "table", target)
    return materialize(invalid_df, "quarantined_readings", "table", target)


def build_spoilage(
    raw_df: DataFrame, profiles: DataFrame, target: str, database: str | None = None
) -> DataFrame:
    """Rebuild `time_to_spoilage` from the raw readings."""
    spoilage = time_to_spoilage(container_state(raw_df), profiles)
    return materialize(spoilage, "time_to_spoilage", "table", target, database)


def build_recommendations(
    spoilage: DataFrame,
    metadata: DataFrame,
    markets: DataFrame,
    target: str,
    database: str | None = None,
) -> DataFrame:
    """Rebuild `spoilage_arbitrage`, and return it sorted by gain in descending order."""
    recommendations = arbitrage.spoilage_arbitrage(spoilage, metadata, markets)
    materialized = materialize(
        recommendations, "spoilage_arbitrage", "table", target, database
    )
    return arbitrage.order_by_gain(materialized)


def run_flow(
    messages: DataFrame, data: Dataset, target: str, sender_zone: str = "UTC"
) -> DataFrame:
    """Ingest new messages, run data tests, rebuild every model, and return the recommendations.

    On the first run, the raw table in `target` is seeded with the readings in `data`. Failing data
    tests are reported but do not stop the run.
    """
    ingest = Ingest(data.spark, target, sender_zone=sender_zone)
    ingest.readings.load_history(data.readings)
    raw_df = ingest.catch_up(messages)
    if not run_data_tests(raw_df, target).passed:
        log.warning("Some data tests failed; see staging_data_tests in %s", target)
    build_models(raw_df, data.prices, target)
    spoilage = build_spoilage(raw_df, data.profiles, target)
    return build_recommendations(spoilage, data.metadata, data.markets, target)
