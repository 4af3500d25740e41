"""Current and historical cargo spoilage metrics per container."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions import spoilage as formula
from coldlane.functions.clock import hours_between
from coldlane.functions.numeric import or_zero, strict_least
from coldlane.functions.readings import READING_ORDER
from coldlane.operators.sequences import RunningAggregate, Sequences
from coldlane.operators.state import (
    TOTAL_AGGREGATES,
    totals_merge_exprs,
    reading_totals,
    valid_readings,
    with_state,
)
from coldlane.session import checkpoint

TEMPERATURE_RATE = "temp_spoilage_rate_per_degree"
HUMIDITY_RATE = "humidity_spoilage_rate_per_pct"

SPOILAGE_COLUMNS = (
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
    "avg_humidity_pct",
    "avg_temp_deviation_c",
    "avg_humidity_deviation_pct",
    "peak_temp_deviation_c",
    "anomaly_reading_count",
    "total_valid_readings",
    "degradation_factor",
    "remaining_shelf_life_hours",
    "spoilage_pct",
    "risk_level",
)


def attach_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each row to its commodity profile, dropping unmatched rows."""
    return df.join(profiles, "commodity_type")


def with_spoilage(exposure: DataFrame) -> DataFrame:
    """Add spoilage metrics based on mean temperature, mean humidity and `hours_elapsed`.

    The input must already be joined to the commodity profiles.
    """
    factor = formula.degradation_factor(
        "avg_temp_deviation_c",
        TEMPERATURE_RATE,
        "avg_humidity_deviation_pct",
        HUMIDITY_RATE,
    )
    shelf_life = formula.shelf_life("base_shelf_life_hours", "degradation_factor")
    return (
        exposure.withColumns(
            {
                "avg_temp_deviation_c": formula.temperature_deviation(
                    "avg_temperature_c"
                ),
                "avg_humidity_deviation_pct": formula.humidity_deviation(
                    "avg_humidity_pct"
                ),
            }
        )
        .withColumn("degradation_factor", factor)
        .withColumn("remaining_shelf_life_hours", F.round(shelf_life, 1))
        .withColumn("spoilage_pct", formula.spoilage_pct("hours_elapsed", shelf_life))
        .withColumn("risk_level", formula.risk_level("spoilage_pct"))
    )


def with_spoilage_if_profiled(exposure: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `spoilage_pct` and `risk_level`, both null for a commodity without a profile."""
    joined = exposure.join(
        profiles.withColumn("profiled", F.lit(True)), "commodity_type", "left"
    )
    return with_spoilage(joined).select(
        *exposure.columns,
        F.when(F.col("profiled"), F.col("spoilage_pct")).alias("spoilage_pct"),
        F.when(F.col("profiled"), F.col("risk_level")).alias("risk_level"),
    )


def time_to_spoilage(state: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute shelf life, spoilage and risk level for each container with a commodity profile.

    `remaining_shelf_life_hours` is the total shelf life at the container's degradation rate:
    elapsed time is not subtracted. If the spoilage percentage cannot be computed, it defaults to
    0, giving "Low" risk. The peak deviation is reported but does not affect the risk level.
    """
    peak_deviation = formula.peak_deviation(
        "min_temperature_c", "max_temperature_c", "ideal_temp_min_c", "ideal_temp_max_c"
    )
    scored = with_spoilage(attach_profile(state, profiles))
    return scored.withColumn("peak_temp_deviation_c", peak_deviation).select(
        *SPOILAGE_COLUMNS
    )


def time_weighted_spoilage(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum spoilage over reading intervals, so that warm and cold periods do not cancel out.

    Each reading applies until the container's next reading. If several share a timestamp, only
    the last one is used.
    """
    valid_profiles = profiles.dropna(subset=[TEMPERATURE_RATE, HUMIDITY_RATE]).where(
        F.col("base_shelf_life_hours") > 0
    )
    last_reading = F.max(
        F.struct("reading_id", "commodity_type", "temperature_c", "humidity_pct")
    )
    sequences = Sequences.of(
        valid_readings(readings).join(valid_profiles, "commodity_type", "left_semi"),
        ["container_id"],
        ["timestamp"],
        last_reading.alias("last"),
        neighbours=["timestamp"],
    )
    intervals = attach_profile(
        sequences.rows.select("*", "last.*"), valid_profiles
    ).withColumns(
        {
            "hours": or_zero(hours_between("timestamp", "following.timestamp")),
            "degrees": formula.temperature_deviation(),
        }
    )
    hours = F.col("hours")
    temp_deviation = F.col("degrees")
    factor = formula.degradation_factor(
        temp_deviation, TEMPERATURE_RATE, formula.humidity_deviation(), HUMIDITY_RATE
    )
    spoilage_pct = F.sum(formula.life_used_pct(hours * factor, "base_shelf_life_hours"))
    return intervals.groupBy("container_id").agg(
        F.sum(hours).alias("hours_observed"),
        or_zero(F.sum(F.when(temp_deviation > 0, hours))).alias("hours_out_of_band"),
        F.sum(hours * temp_deviation).alias("degree_hours"),
        strict_least(100.0, spoilage_pct).alias("spoilage_pct"),
    )


def spoilage_per_load(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute spoilage per load: a container's consecutive readings with the same commodity."""
    valid_df = valid_readings(readings).dropna(subset="commodity_type")
    row_count = F.col("copies")
    totals = Sequences.of(
        valid_df,
        ["container_id"],
        READING_ORDER,
        F.count("*").alias("copies"),
        neighbours=["commodity_type"],
    ).runs(
        ends=~F.equal_null("commodity_type", "following.commodity_type"),
        commodity_type=(F.max, "commodity_type"),
        first_reading_ts=(F.min, "timestamp"),
        latest_reading_ts=(F.max, "timestamp"),
        readings=(F.sum, row_count),
        temperature_sum=(F.sum, row_count * F.col("temperature_c")),
        humidity_sum=(F.sum, row_count * F.col("humidity_pct")),
    )
    loads = (
        totals.withColumnRenamed("run_no", "load_no")
        .withColumn("avg_temperature_c", F.col("temperature_sum") / F.col("readings"))
        .withColumn("avg_humidity_pct", F.col("humidity_sum") / F.col("readings"))
        .drop("temperature_sum", "humidity_sum")
    )
    hours_elapsed = hours_between("first_reading_ts", "latest_reading_ts")
    scored = with_spoilage_if_profiled(
        loads.withColumn("hours_elapsed", hours_elapsed), profiles
    )
    return scored.select(*loads.columns, "spoilage_pct", "risk_level")


def risk_level_periods(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build each container's risk level history (SCD Type 2) by rescoring at every timestamp."""
    score_cols = ["timestamp", "risk_level", "spoilage_pct"]
    changes = checkpoint(
        Sequences.of(
            reading_totals(readings),
            ["container_id"],
            ["timestamp"],
            *totals_merge_exprs(),
        )
        .with_running(
            **{
                name: RunningAggregate(func, name)
                for name, func in TOTAL_AGGREGATES.items()
            }
        )
        .transform(
            lambda totals: with_spoilage(attach_profile(with_state(totals), profiles))
        )
        .possible_changes("risk_level")
        .select("container_id", *score_cols)
    )
    is_period_end = ~F.equal_null("risk_level", "following.risk_level")
    periods = Sequences.of(
        changes, ["container_id"], score_cols, neighbours=score_cols
    ).runs(
        is_period_end,
        entry=(F.min, F.struct(*score_cols, "previous")),
        valid_to=(F.max, F.when(is_period_end, F.col("following.timestamp"))),
    )
    return periods.select(
        "container_id",
        F.col("entry.timestamp").alias("valid_from"),
        "valid_to",
        "entry.risk_level",
        F.col("entry.previous.risk_level").alias("previous_risk_level"),
        F.col("entry.spoilage_pct").alias("entry_spoilage_pct"),
    )
