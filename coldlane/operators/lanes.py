"""Spatial aggregation of readings by shipping lane and grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import hours_between, utc_date
from coldlane.functions.geo import is_position
from coldlane.functions.numeric import clamp, or_false
from coldlane.functions.spoilage import is_out_of_band
from coldlane.operators.spoilage import attach_profile
from coldlane.operators.state import distinct_valid_readings
from coldlane.operators.tracks import tracks

TILE_DEGREES = 10


def _tile_index(coord_col: str, limit: int) -> Column:
    return F.floor(clamp(coord_col, -limit, limit) / TILE_DEGREES)


def _in_box(lat: str, lon: str) -> Column:
    in_lat_range = F.col(lat).between(F.col("lat_min"), F.col("lat_max"))
    return in_lat_range & F.col(lon).between(F.col("lon_min"), F.col("lon_max"))


def tag_lanes(readings: DataFrame, lanes: DataFrame, how: str = "left") -> DataFrame:
    """Join each reading to every lane whose bounding box contains it, bounds inclusive.

    Unmatched readings get a null lane, or are dropped if `how` is "inner". Bounding boxes are
    split into tiles, which turns the range join into a hash join that tests only nearby boxes.
    """
    tiles = lanes
    for axis, limit in (("lat", 90), ("lon", 180)):
        indices = F.sequence(
            _tile_index(f"{axis}_min", limit), _tile_index(f"{axis}_max", limit)
        )
        tiles = tiles.withColumn(f"tile_{axis}", F.explode(indices))
    join_conditions = [
        _tile_index("gps_lat", 90) == F.col("tile_lat"),
        _tile_index("gps_lon", 180) == F.col("tile_lon"),
        _in_box("gps_lat", "gps_lon"),
    ]
    return readings.join(tiles, join_conditions, how).drop("tile_lat", "tile_lon")


def lane_visits(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return lane entry and exit times per container. One GPS fix outside a lane ends the visit."""
    exits_lane = ~or_false(_in_box("following.gps_lat", "following.gps_lon"))
    lane_tracks = tracks(readings).transform(
        lambda fixes: tag_lanes(fixes, lanes, "inner")
    )
    visits = lane_tracks.split_by("lane").runs(
        exits_lane,
        entered_ts=(F.min, "timestamp"),
        last_inside_ts=(F.max, "timestamp"),
        left_ts=(F.max, F.when(exits_lane, F.col("following.timestamp"))),
        fixes=(F.sum, F.lit(1)),
    )
    return visits.select(
        "container_id",
        "lane",
        F.col("run_no").alias("visit_no"),
        "entered_ts",
        "last_inside_ts",
        "left_ts",
        hours_between("entered_ts", "last_inside_ts").alias("dwell_hours"),
        "fixes",
    )


def lane_daily_conditions(
    readings: DataFrame, profiles: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Summarize temperature band compliance per lane, commodity and day."""
    group_cols = ("lane", "commodity_type", "reading_date")
    container_stats = (
        tag_lanes(attach_profile(distinct_valid_readings(readings), profiles), lanes)
        .withColumn("reading_date", utc_date("timestamp"))
        .groupBy(*group_cols, "container_id")
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_out_of_band()).alias("outside"),
            F.sum("temperature_c").alias("degrees"),
        )
    )
    reading_count = F.sum("count")
    excursion_count = F.sum("outside")
    return container_stats.groupBy(*group_cols).agg(
        reading_count.alias("readings"),
        F.count("*").alias("containers"),
        excursion_count.alias("excursion_readings"),
        F.count_if(F.col("outside") > 0).alias("excursion_containers"),
        ((reading_count - excursion_count) / reading_count).alias("in_band_share"),
        (F.sum("degrees") / reading_count).alias("avg_temperature_c"),
    )


def _wrap_longitude(longitude: Column) -> Column:
    return F.pmod(longitude + 180, F.lit(360)) - 180


def excursion_heatmap(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count excursions per one-degree cell and smooth the excursion rate over adjacent cells."""
    cells = (
        attach_profile(distinct_valid_readings(readings.where(is_position())), profiles)
        .groupBy(
            F.least(F.floor("gps_lat"), F.lit(89)).cast("int").alias("cell_lat"),
            _wrap_longitude(F.floor("gps_lon")).cast("int").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("container_id").alias("containers"),
            F.count_if(is_out_of_band()).alias("excursions"),
        )
    )
    # Explode each cell over its 3x3 neighbourhood, then sum the counts per target cell.
    lat_offset = F.col("north")
    lon_offset = F.col("east")
    cell_counts = F.when(
        (lat_offset == 0) & (lon_offset == 0),
        F.struct("readings", "containers", "excursions"),
    )
    return (
        cells.withColumn("north", F.explode(F.lit([-1, 0, 1])))
        .withColumn("east", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            (F.col("cell_lat") + lat_offset).alias("cell_lat"),
            _wrap_longitude(F.col("cell_lon") + lon_offset).alias("cell_lon"),
        )
        .agg(
            F.max(cell_counts).alias("own"),
            (F.sum("excursions") / F.sum("readings")).alias("smoothed_share"),
        )
        .where(F.isnotnull("own"))
        .select("cell_lat", "cell_lon", "own.*", "smoothed_share")
    )
