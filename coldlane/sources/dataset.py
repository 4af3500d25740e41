"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldlane import schemas
from coldlane.sources.paths import SharedPath

# Prefix that distinguishes a catalog table name from a file path.
CATALOG_PREFIX = "table:"

# Larger file backlogs are split across multiple micro-batches.
MAX_BYTES_PER_BATCH = 2**31

TABLES = {
    "raw_sensor_data": schemas.READINGS,
    "raw_sensor_data_live": schemas.READINGS,
    "sensor_messages": schemas.MESSAGES,
    "export_files": schemas.EXPORT_FILES,
    "container_metadata": schemas.CONTAINER_METADATA,
    "cargo_inspections": schemas.INSPECTIONS,
    "spoilage_reference": schemas.PROFILES,
    "market_price_data": schemas.MARKETS,
    "commodity_prices": schemas.COMMODITY_PRICES,
    "city_prices": schemas.CITY_PRICES,
    "price_files": schemas.PRICE_FILES,
    "shipping_lanes": schemas.LANES,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from a Parquet path with any partitioning, or `table:<name>`."""
    if path.startswith(CATALOG_PREFIX):
        return spark.table(path.removeprefix(CATALOG_PREFIX)).to(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine reading columns from a raw table."""
    return read_table(spark, path, schemas.READINGS)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if SharedPath(spark, path).is_file():
        # The file source treats a plain path as a directory, so use a glob to match a single file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path).select(*schema.names)


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return read_table(self.spark, self._path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a stream."""
        return stream_table(self.spark, self._path(name), TABLES[name])

    @property
    def readings(self) -> DataFrame:
        """The raw table that all models read."""
        return self.table("raw_sensor_data")

    @property
    def history(self) -> DataFrame:
        """The raw table with its partition columns, for jobs that prune partitions by date."""
        return self.spark.read.schema(schemas.READINGS).parquet(
            self._path("raw_sensor_data")
        )

    @property
    def profiles(self) -> DataFrame:
        """Each commodity's ideal bands, shelf life and spoilage rates."""
        return self.table("spoilage_reference")

    @property
    def metadata(self) -> DataFrame:
        """The quantity and origin market of each container's load."""
        return self.table("container_metadata")

    @property
    def markets(self) -> DataFrame:
        """Commodity prices and transport costs for each market."""
        return self.table("market_price_data")

    @property
    def prices(self) -> DataFrame:
        """The list price of each commodity."""
        return self.table("commodity_prices")

    @property
    def lanes(self) -> DataFrame:
        """The bounding boxes of the shipping lanes."""
        return self.table("shipping_lanes")

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
