"""Export readings as CSV or JSON for external tools, and read the exports back."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.conversions import CSV_QUOTING, ISO_TIMESTAMP_OPTIONS
from coldlane.schemas import READINGS
from coldlane.sources.tables import new_edition

# Preserve whitespace, and write both nulls and empty strings as empty fields.
_CSV_DIALECT = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_readings_csv(readings: DataFrame, export_dir: str) -> None:
    """Write readings as CSV files with headers, overwriting any previous export."""
    writer = readings.select(*READINGS.names).write.options(
        **_CSV_DIALECT, **ISO_TIMESTAMP_OPTIONS
    )
    with new_edition(readings.sparkSession, export_dir) as staging_path:
        writer.csv(staging_path)


def read_readings_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a `write_readings_csv` export, including multiline fields. Empty strings become null."""
    reader = spark.read.schema(READINGS).options(**_CSV_DIALECT)
    return reader.csv(export_dir, multiLine=True, mode="FAILFAST")


def write_readings_json(readings: DataFrame, export_dir: str) -> None:
    """Write readings as JSON Lines with explicit nulls, overwriting any previous export."""
    writer = readings.select(*READINGS.names).write.options(**ISO_TIMESTAMP_OPTIONS)
    with new_edition(readings.sparkSession, export_dir) as staging_path:
        writer.json(staging_path, ignoreNullFields=False)


def read_readings_json(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a `write_readings_json` export. The round trip is lossless."""
    return spark.read.schema(READINGS).json(export_dir, mode="FAILFAST")
