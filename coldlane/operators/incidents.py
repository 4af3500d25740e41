"""Detect concurrent warm excursions in nearby containers, such as from a vessel power failure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import epoch_hour, hour_start
from coldlane.functions.geo import chord_km, to_cartesian, is_position, euclidean_km
from coldlane.functions.numeric import or_false
from coldlane.functions.spoilage import is_too_warm
from coldlane.operators.graph import connected_components
from coldlane.operators.proximity import cube, near_pairs, spanning_links
from coldlane.operators.spoilage import attach_profile
from coldlane.operators.state import valid_readings
from coldlane.session import checkpoint

NEARBY_KM = 25


def hourly_warm_positions(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the `point` of the latest over-temperature reading per container and epoch `hour`.

    Each container has at most one row per hour, so a plain per-container window is safe.
    """
    warm_readings = attach_profile(valid_readings(readings), profiles).where(
        is_position() & is_too_warm()
    )
    return (
        warm_readings.groupBy("container_id", epoch_hour("timestamp").alias("hour"))
        .agg(F.max(F.struct("timestamp", "gps_lat", "gps_lon")).alias("latest"))
        .select(
            "container_id",
            "hour",
            to_cartesian("latest.gps_lat", "latest.gps_lon").alias("point"),
        )
    )


def shared_excursions(
    readings: DataFrame,
    profiles: DataFrame,
    radius_km: float = NEARBY_KM,
    min_hours: int = 3,
) -> DataFrame:
    """Return container pairs that were too warm within `radius_km` in at least `min_hours` hours.

    Uses prefix filtering: a qualifying pair must share an hour outside either container's
    `min_hours - 1` densest hours. Those hours are excluded from candidate generation and checked
    only for the pairs found. The result is exact, and a short-lived hotspot, such as a whole
    port for one hour, generates no candidate pairs.
    """
    max_chord_km = chord_km(radius_km)
    positions = checkpoint(hourly_warm_positions(readings, profiles))
    binned = positions.withColumn("cube", cube("point", 2 * max_chord_km))
    density_window = Window.partitionBy("container_id").orderBy(F.desc("count"), "hour")
    ranked = checkpoint(
        binned.join(binned.groupBy("hour", "cube").count(), ["hour", "cube"]).select(
            *positions.columns,
            (F.row_number().over(density_window) < min_hours).alias("held_back")
        )
    )
    pair_cols = ("container_a", "container_b")
    candidate_pairs = (
        near_pairs(ranked.where(~F.col("held_back")), positions, max_chord_km)
        .withColumns(
            {
                pair_cols[0]: F.col("a.container_id"),
                pair_cols[1]: F.col("b.container_id"),
            }
        )
        .where(F.col("container_a") < F.col("container_b"))
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("hours"),
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
        )
    )
    deferred = (
        ranked.where("held_back")
        .drop("held_back")
        .toDF("container_a", "hour", "point_a")
    )
    matched_hour = F.when(
        euclidean_km("point_a", "point_b") <= max_chord_km, F.col("hour")
    )
    return (
        candidate_pairs.join(deferred, "container_a", "left")
        .join(
            positions.toDF("container_b", "hour", "point_b"),
            ["container_b", "hour"],
            "left",
        )
        .groupBy(*pair_cols)
        .agg(
            (F.max("hours") + F.count(matched_hour)).alias("shared_hours"),
            hour_start(F.min(F.least("first", matched_hour))).alias("first_hour"),
            hour_start(F.max(F.greatest("last", matched_hour))).alias("last_hour"),
        )
        .where(F.col("shared_hours") >= min_hours)
    )


def incident_groups(
    readings: DataFrame,
    profiles: DataFrame,
    radius_km: float = NEARBY_KM,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Group warm excursions that are linked by proximity into multi-container incidents.

    Each container's warm hours are sessionized first, so the graph has one node per session
    rather than per hour.
    """
    hour_window = Window.partitionBy("container_id").orderBy("hour")
    is_same_session = or_false(
        F.col("hour") - F.lag("hour").over(hour_window) <= max_gap_hours
    )
    positions = checkpoint(
        hourly_warm_positions(readings, profiles)
        .withColumn("start", F.when(~is_same_session, F.col("hour")))
        .withColumn("start", F.max("start").over(hour_window))
        .select(F.struct("start", "container_id").alias("node"), "hour", "point")
    )
    sessions = positions.groupBy("node").agg(
        F.max("hour").alias("end"), F.count("*").alias("spots")
    )
    incidents = connected_components(spanning_links(positions, chord_km(radius_km)))
    return (
        sessions.join(incidents, "node")
        .groupBy("component")
        .agg(
            hour_start(F.min("node")["start"]).alias("first_hour"),
            F.min("node")["container_id"].alias("first_container_id"),
            hour_start(F.max("end")).alias("last_hour"),
            F.count_distinct("node.container_id").alias("containers"),
            F.sum("spots").alias("spots"),
        )
        .drop("component")
    )
