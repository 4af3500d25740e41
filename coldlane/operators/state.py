"""Container state: the latest reading and the cumulative exposure over all readings.

State is derived from *totals*: partial aggregates with an associative, commutative merge. The same
definition therefore supports full rebuilds, incremental updates, streaming and historical replays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import hours_between
from coldlane.functions.numeric import or_false
from coldlane.functions.readings import READING_ORDER, is_valid_reading

# Maps each totals column to the aggregate function that merges it.
TOTAL_AGGREGATES = {
    "first_reading_ts": F.min,
    "latest": F.max,
    "temperature_sum": F.sum,
    "max_temperature_c": F.max,
    "min_temperature_c": F.min,
    "humidity_sum": F.sum,
    "anomaly_reading_count": F.sum,
    "total_valid_readings": F.sum,
}

STATE_COLUMNS = (
    "container_id",
    "commodity_type",
    "first_reading_ts",
    "latest_reading_ts",
    "hours_elapsed",
    "current_temperature_c",
    "current_humidity_pct",
    "current_gps_lat",
    "current_gps_lon",
    "avg_temperature_c",
    "max_temperature_c",
    "min_temperature_c",
    "avg_humidity_pct",
    "anomaly_reading_count",
    "total_valid_readings",
)


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a container ID, timestamp, finite temperature and in-range humidity."""
    return readings.where(is_valid_reading())


def distinct_valid_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings, deduplicating rows that were delivered more than once."""
    return valid_readings(readings).select("container_id", *READING_ORDER).distinct()


def reading_totals(readings: DataFrame) -> DataFrame:
    """Initialise the totals columns for each valid reading from its own values."""
    return valid_readings(readings).withColumns(
        {
            "first_reading_ts": F.col("timestamp"),
            "latest": F.struct(*READING_ORDER),
            "temperature_sum": F.col("temperature_c"),
            "max_temperature_c": F.col("temperature_c"),
            "min_temperature_c": F.col("temperature_c"),
            "humidity_sum": F.col("humidity_pct"),
            "anomaly_reading_count": or_false("anomaly").cast("long"),
            "total_valid_readings": F.lit(1).cast("long"),
        }
    )


def totals_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge a group's totals."""
    return [agg_func(name).alias(name) for name, agg_func in TOTAL_AGGREGATES.items()]


def merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge totals, grouping by container and any additional `group_cols`."""
    return totals.groupBy("container_id", *group_cols).agg(*totals_merge_exprs())


def with_state(totals: DataFrame) -> DataFrame:
    """Add the state columns derived from the totals."""
    reading_count = F.col("total_valid_readings")
    return totals.withColumns(
        {
            "commodity_type": F.col("latest.commodity_type"),
            "latest_reading_ts": F.col("latest.timestamp"),
            "hours_elapsed": hours_between("first_reading_ts", "latest.timestamp"),
            "current_temperature_c": F.col("latest.temperature_c"),
            "current_humidity_pct": F.col("latest.humidity_pct"),
            "current_gps_lat": F.col("latest.gps_lat"),
            "current_gps_lon": F.col("latest.gps_lon"),
            "avg_temperature_c": F.col("temperature_sum") / reading_count,
            "avg_humidity_pct": F.col("humidity_sum") / reading_count,
        }
    )


def container_state(readings: DataFrame) -> DataFrame:
    """Return the latest reading and lifetime exposure of each container with a valid reading.

    Map-side aggregation reduces each task's readings to one row per container before the shuffle,
    so a high-volume device only adds scan cost.
    """
    return with_state(merge_totals(reading_totals(readings))).select(*STATE_COLUMNS)
