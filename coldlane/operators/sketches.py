"""Approximate aggregates using mergeable sketches, with a fixed shuffle size per group and task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import utc_date
from coldlane.functions.numeric import all_not_null, is_finite
from coldlane.operators.lanes import tag_lanes

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000

# 2**14 registers give a standard error of 0.8%.
HYPERLOGLOG_BITS = 14

# The count error is at most 3.5 / 16,384 of all rows, about 0.02%.
FREQUENT_ITEMS_TRACKED = 10_000


def temperature_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate temperature percentiles per commodity and day; a null date rolls up all days."""
    valid_df = readings.where(F.isnotnull("timestamp") & is_finite("temperature_c"))
    estimates = F.percentile_approx(
        "temperature_c", [*PERCENTILES.values()], PERCENTILE_ACCURACY
    )
    group_cols = ["commodity_type", "reading_date"]
    return (
        valid_df.withColumn("reading_date", utc_date("timestamp"))
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def active_containers(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Estimate distinct containers per lane for each day and its trailing seven-day window."""
    valid_df = readings.where(all_not_null("container_id", "timestamp"))
    # Hash the IDs because HLL sketches ignore empty strings, which are valid IDs here.
    container_sketch = F.hll_sketch_agg(F.xxhash64("container_id"), HYPERLOGLOG_BITS)
    daily = (
        tag_lanes(valid_df, lanes, "inner")
        .groupBy("lane", utc_date("timestamp").alias("reading_date"))
        .agg(F.count("*").alias("readings"), container_sketch.alias("sketch"))
    )
    window_7d = (
        Window.partitionBy("lane")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "lane",
        "reading_date",
        "readings",
        F.hll_sketch_estimate("sketch").alias("containers_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_7d)).alias(
            "containers_week"
        ),
    )


def heavy_hitter_containers(
    readings: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find containers whose estimated share of readings is at least `min_share`, in one pass."""
    max_heavy_hitters = int(1 / min_share) + 1
    max_items_tracked = max(FREQUENT_ITEMS_TRACKED, 15 * max_heavy_hitters)
    top_k = F.expr(
        f"approx_top_k(container_id, {2 * max_heavy_hitters}, {max_items_tracked})"
    )
    return (
        readings.where(F.isnotnull("container_id"))
        .agg(top_k.alias("frequent"), F.count("*").alias("fleet_readings"))
        .select(
            F.inline("frequent").alias("container_id", "estimated_readings"),
            "fleet_readings",
        )
        .where(F.col("estimated_readings") >= min_share * F.col("fleet_readings"))
    )
