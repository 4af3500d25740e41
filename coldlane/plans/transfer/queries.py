"""Queries that move readings and price lists between files, tables and databases."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.operators import consolidation
from coldlane.schemas import READINGS, TEXT
from coldlane.session import is_local, work_folder
from coldlane.sources import exports, files, price_lists
from coldlane.sources.dataset import Dataset
from coldlane.sources.tables import raw_table, replace_table

WAREHOUSE_URL_SETTING = "spark.coldlane.warehouseUrl"


def _export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.split_records(Dataset(spark, data_dir).table("export_files"))


def _quarantine_rejects(spark: SparkSession, result: files.ImportResult) -> DataFrame:
    replace_table(result.rejected, f"{work_folder(spark)}/rejected_records.parquet")
    return result.rows.select("file_name", *READINGS.names)


def load_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three price files into tables and return the union of their prices."""
    records = files.split_records(Dataset(spark, data_dir).table("price_files"))
    tables = price_lists.load_price_lists(records, work_folder(spark))

    def select_prices(name: str, *columns: Column | str) -> DataFrame:
        prices = tables[name].select(F.lit(name), *columns)
        return prices.toDF("price_list", "place", "commodity_type", "price")

    return (
        select_prices(
            "commodity_prices", F.lit(None).cast(TEXT), "commodity_type", "price_per_kg"
        )
        .union(select_prices("city_prices", "city", "commodity", "price"))
        .union(
            select_prices(
                "market_price_data", "market_id", "commodity_type", "price_per_unit"
            )
        )
    )


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import readings from the loggers' CSV files, with source file names."""
    return _quarantine_rejects(
        spark, files.import_csv(_export_records(spark, data_dir))
    )


def import_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import readings from the loggers' JSON array and JSON Lines files, with source file names."""
    return _quarantine_rejects(
        spark, files.import_json(_export_records(spark, data_dir))
    )


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV and read it back."""
    export_dir = work_folder(spark)
    exports.write_readings_csv(Dataset(spark, data_dir).readings, export_dir)
    return exports.read_readings_csv(spark, export_dir)


def export_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as JSON Lines and read it back."""
    export_dir = work_folder(spark)
    exports.write_readings_json(Dataset(spark, data_dir).readings, export_dir)
    return exports.read_readings_json(spark, export_dir)


def merge_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both raw tables into a deduplicated Parquet table and return it."""
    dataset = Dataset(spark, data_dir)
    target = consolidation.merged_table(
        spark, f"{work_folder(spark)}/merged_readings.parquet"
    )
    consolidation.merge_raw_tables(
        dataset.readings, dataset.table("raw_sensor_data_live"), target
    )
    return target.read()


def backfill_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing readings from exports into the raw table and return the inserted rows."""
    work_dir = work_folder(spark)
    target = raw_table(spark, f"{work_dir}/raw_sensor_data.parquet")
    target.load_history(Dataset(spark, data_dir).readings)
    exported = files.import_readings(_export_records(spark, data_dir))
    return consolidation.backfill(
        exported, target, f"{work_dir}/rejected_records.parquet"
    )


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the raw table, sorted by container, and return it."""
    return consolidation.compact(Dataset(spark, data_dir).readings, work_folder(spark))
