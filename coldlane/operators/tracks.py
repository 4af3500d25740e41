"""Container tracks: steps between consecutive GPS fixes, and track simplification for maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import hours_between
from coldlane.functions.geo import haversine_km, is_position
from coldlane.functions.numeric import all_not_null, or_false, or_zero
from coldlane.functions.readings import KEY_COLUMNS
from coldlane.operators.rows import repeat_rows
from coldlane.operators.sequences import RunningAggregate, Sequences

FIX_ORDER = ("timestamp", "gps_lat", "gps_lon")
MILLIMETRES_PER_KM = 1_000_000


def fixes(readings: DataFrame) -> DataFrame:
    """Return readings with a container ID, a timestamp and a valid GPS position."""
    return readings.where(all_not_null("container_id", "timestamp") & is_position())


def tracks(readings: DataFrame) -> Sequences:
    """Order each container's distinct GPS fixes and add the `previous` and `following` fix."""
    return Sequences.of(
        fixes(readings), ["container_id"], FIX_ORDER, neighbours=FIX_ORDER
    )


def step_km() -> Column:
    """Return the haversine distance in km from the `previous` fix."""
    return haversine_km("previous.gps_lat", "previous.gps_lon", "gps_lat", "gps_lon")


def track_steps(readings: DataFrame, max_step_km: float = 250) -> DataFrame:
    """Compute the distance and time between consecutive fixes, flagging implausible jumps.

    Fixes are deduplicated for sorting. Duplicates are added back with zero distance and duration.
    """
    cols = (*KEY_COLUMNS, "gps_lat", "gps_lon")
    ordered = Sequences.of(
        fixes(readings),
        cols[:1],
        cols[1:],
        F.count("*").alias("copies"),
        neighbours=FIX_ORDER,
    ).rows
    distinct_steps = ordered.select(
        *cols,
        step_km().alias("step_km"),
        hours_between("previous.timestamp", "timestamp").alias("step_hours"),
    )
    duplicates = repeat_rows(ordered.select(*cols, "copies"), F.col("copies") - 1)
    steps = distinct_steps.union(duplicates.select(*cols, F.lit(0.0), F.lit(0.0)))
    return steps.withColumn("is_jump", or_false(F.col("step_km") > max_step_km))


def simplify_tracks(readings: DataFrame, tolerance_km: float = 200) -> DataFrame:
    """Downsample each track so every dropped fix is within tolerance of the last retained fix.

    Fixes are bucketed by cumulative distance in steps of `tolerance_km`. The first fix in each
    bucket and the track's final fix are retained. Unlike a greedy algorithm, this needs only a
    running sum, so long tracks are processed in parallel. Summing whole millimetres keeps the
    result deterministic.
    """
    step_mm = or_zero(step_km() * MILLIMETRES_PER_KM).cast("decimal(18, 0)")
    cumulative = (
        tracks(readings)
        .transform(lambda df: df.withColumn("step", step_mm))
        .with_running(
            fix_no=RunningAggregate(F.sum, F.lit(1)),
            travelled=RunningAggregate(F.sum, "step"),
        )
    )
    bucket_mm = round(tolerance_km * MILLIMETRES_PER_KM)
    is_bucket_start = F.expr(
        f"travelled div {bucket_mm} > (travelled - step) div {bucket_mm}"
    )
    is_endpoint = F.isnull("previous") | F.isnull("following")
    simplified_df = cumulative.rows.where(is_bucket_start | is_endpoint)
    return simplified_df.select("container_id", "fix_no", *FIX_ORDER)
