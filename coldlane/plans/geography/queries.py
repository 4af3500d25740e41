"""Geospatial queries for tracks, shipping lanes and incidents."""

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.readings import KEY_COLUMNS
from coldlane.operators import incidents, lanes, siting, sketches, tracks
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.sources.dataset import Dataset


def lane_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading with every shipping lane that contains its position."""
    data = Dataset(spark, data_dir)
    tagged = lanes.tag_lanes(data.readings, data.lanes)
    return tagged.select(*KEY_COLUMNS, "gps_lat", "gps_lon", "lane")


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each container's GPS fixes, flagging jumps over 250 km."""
    return tracks.track_steps(Dataset(spark, data_dir).readings)


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track for a fleet map, staying within 200 km of every reported position."""
    return tracks.simplify_tracks(Dataset(spark, data_dir).readings)


def lane_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry, exit and dwell time of each container's lane visits."""
    data = Dataset(spark, data_dir)
    return lanes.lane_visits(data.readings, data.lanes)


def lane_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise compliance with the cargo's ideal range by lane, commodity and day."""
    data = Dataset(spark, data_dir)
    return lanes.lane_daily_conditions(data.readings, data.profiles, data.lanes)


def approx_active_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct containers in each lane, per day and trailing week."""
    data = Dataset(spark, data_dir)
    return sketches.active_containers(data.readings, data.lanes)


def excursion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of excursions on a smoothed one-degree grid."""
    data = Dataset(spark, data_dir)
    return lanes.excursion_heatmap(data.readings, data.profiles)


def shared_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find container pairs with warm excursions within 25 km of each other in at least 3 hours."""
    data = Dataset(spark, data_dir)
    return incidents.shared_excursions(data.readings, data.profiles)


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group excursions across containers and hours into incidents, e.g. a vessel power failure."""
    data = Dataset(spark, data_dir)
    return incidents.incident_groups(data.readings, data.profiles)


def cold_store_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 12 emergency cold store sites and assign each high-risk container to the nearest."""
    data = Dataset(spark, data_dir)
    return siting.cold_store_sites(
        time_to_spoilage(container_state(data.readings), data.profiles)
    )
