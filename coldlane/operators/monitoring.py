"""Per-container monitoring: excursions, reporting gaps, stuck sensors and temperature spikes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions import spoilage as formula
from coldlane.functions.clock import (
    MICROS_PER_DAY,
    epoch_hour,
    hour_start,
    hours_between,
    utc_date,
)
from coldlane.functions.numeric import or_zero, safe_divide
from coldlane.functions.readings import KEY_COLUMNS, READING_ORDER
from coldlane.operators.rows import count_copies
from coldlane.operators.sequences import RunningAggregate, Sequences
from coldlane.operators.spoilage import attach_profile
from coldlane.operators.state import distinct_valid_readings, valid_readings
from coldlane.session import checkpoint

ZERO_CELSIUS_K = 273.15

# The standard activation energy, 83.144 kJ/mol, divided by the gas constant.
ACTIVATION_K = 10_000


def band_excursions(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return readings outside their commodity's temperature or humidity band, with deviations."""
    deviations = attach_profile(valid_readings(readings), profiles).select(
        *KEY_COLUMNS,
        "commodity_type",
        "temperature_c",
        "humidity_pct",
        formula.temperature_deviation().alias("temp_deviation_c"),
        formula.humidity_deviation().alias("humidity_deviation_pct"),
    )
    return deviations.where(
        F.greatest("temp_deviation_c", "humidity_deviation_pct") > 0
    )


def excursion_episodes(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return runs of too-warm or too-cold readings, with peak deviation and next reading time."""
    direction = F.when(formula.is_too_warm(), "warm").when(
        formula.is_too_cold(), "cold"
    )
    labelled = attach_profile(valid_readings(readings), profiles).withColumn(
        "direction", direction
    )
    ordered = Sequences.of(
        labelled,
        ["container_id"],
        [*READING_ORDER, "direction"],
        F.max(formula.temperature_deviation()).alias("deviation"),
        neighbours=["timestamp", "direction"],
    )
    is_run_end = ~F.equal_null("direction", "following.direction")
    episodes = ordered.where(F.isnotnull("direction")).runs(
        is_run_end,
        direction=(F.max, "direction"),
        start_ts=(F.min, "timestamp"),
        end_ts=(F.max, "timestamp"),
        next_ts=(F.max, F.when(is_run_end, F.col("following.timestamp"))),
        readings=(F.sum, F.lit(1)),
        peak_deviation_c=(F.max, "deviation"),
    )
    return episodes.withColumnRenamed("run_no", "episode_no")


def reporting_gaps(readings: DataFrame, max_hours: float = 6) -> DataFrame:
    """Return gaps longer than `max_hours`, with the container's median reporting interval."""
    timestamps = readings.select("container_id", "timestamp").dropna()
    ordered = Sequences.of(
        timestamps, ["container_id"], ["timestamp"], neighbours=["timestamp"]
    )
    hours = hours_between("timestamp", "following.timestamp")
    gap = F.struct(
        F.col("timestamp").alias("gap_start"),
        F.col("following.timestamp").alias("gap_end"),
    )
    # Non-gap intervals of equal length are aggregated into one row. Intervals sum to at most the
    # container's lifetime, and k distinct lengths need k * k / 2 clock ticks, so the window
    # partition below stays small regardless of how often a device reports.
    interval_counts = count_copies(
        ordered.rows.where(F.isnotnull("following")).select(
            "container_id",
            hours.alias("hours"),
            F.when(hours > max_hours, gap).alias("gap"),
        )
    )
    by_container = Window.partitionBy("container_id")
    cum_count = F.sum("copies").over(by_container.orderBy("hours", "gap"))
    total = F.col("total")
    is_median_row = (total / 2).between(
        F.col("up_to") - F.col("copies"), F.col("up_to")
    )
    return (
        interval_counts.withColumns(
            {"up_to": cum_count, "total": F.sum("copies").over(by_container)}
        )
        .withColumn(
            "usual", F.avg(F.when(is_median_row, F.col("hours"))).over(by_container)
        )
        .where(F.isnotnull("gap"))
        .select(
            "container_id",
            "gap.*",
            F.col("hours").alias("gap_hours"),
            F.col("usual").alias("usual_interval_hours"),
        )
    )


def stuck_sensors(readings: DataFrame, min_timestamps: int = 6) -> DataFrame:
    """Return runs of consecutive readings with identical temperature and humidity."""
    ordered = Sequences.of(
        valid_readings(readings),
        ["container_id"],
        READING_ORDER,
        neighbours=["timestamp", "temperature_c", "humidity_pct"],
    )

    def matches(neighbour: str) -> Column:
        same_temperature = F.equal_null("temperature_c", f"{neighbour}.temperature_c")
        return same_temperature & F.equal_null(
            "humidity_pct", f"{neighbour}.humidity_pct"
        )

    is_run_end = ~matches("following")
    is_last_at_timestamp = is_run_end | (
        F.col("timestamp") < F.col("following.timestamp")
    )
    runs = ordered.where(matches("previous") | matches("following")).runs(
        is_run_end,
        start_ts=(F.min, "timestamp"),
        end_ts=(F.max, "timestamp"),
        moments=(F.sum, is_last_at_timestamp.cast("long")),
        temperature_c=(F.max, "temperature_c"),
        humidity_pct=(F.max, "humidity_pct"),
        ongoing=(F.max, F.isnull("following")),
    )
    return runs.where(F.col("moments") >= min_timestamps).drop("run_no")


def _trailing_24h_baselines(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean of the preceding 24 hours per container and timestamp.

    The window consists of today's readings before this time of day and yesterday's from this time
    onward. Each reading is duplicated one day later (`is_echo`), so both parts become running
    totals within a single day. This takes linear time, whereas a sliding frame is quadratic.
    """
    is_copy = F.col("is_echo")
    shifted = F.timestamp_micros(
        F.unix_micros("timestamp") + is_copy.cast("long") * MICROS_PER_DAY
    )
    duplicated = (
        readings.withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn("timestamp", shifted)
        .withColumn("day", utc_date("timestamp"))
    )
    totals = Sequences.of(
        duplicated,
        ["container_id", "day"],
        ["timestamp", "is_echo"],
        F.count("*").alias("count"),
        F.sum("temperature_c").alias("sum"),
        F.max("temperature_c").alias("warmest_c"),
    ).with_running(
        count_today=RunningAggregate(
            F.sum, F.when(~is_copy, F.col("count")), inclusive=False
        ),
        sum_today=RunningAggregate(
            F.sum, F.when(~is_copy, F.col("sum")), inclusive=False
        ),
        count_yesterday=RunningAggregate(
            F.sum, F.when(is_copy, F.col("count")), backward=True
        ),
        sum_yesterday=RunningAggregate(
            F.sum, F.when(is_copy, F.col("sum")), backward=True
        ),
    )
    count = or_zero("count_today") + or_zero("count_yesterday")
    return totals.rows.where(~is_copy).select(
        "container_id",
        "timestamp",
        "warmest_c",
        count.alias("baseline_readings"),
        safe_divide(or_zero("sum_today") + or_zero("sum_yesterday"), count).alias(
            "baseline_c"
        ),
    )


def temperature_spikes(
    readings: DataFrame, min_rise_c: float = 3, min_baseline_readings: int = 4
) -> DataFrame:
    """Return readings at least `min_rise_c` above their container's trailing 24-hour mean."""

    def is_spike(temperature_col: str) -> Column:
        return F.round(F.col(temperature_col) - F.col("baseline_c"), 6) >= min_rise_c

    deduped = checkpoint(
        distinct_valid_readings(readings).select(
            *KEY_COLUMNS, "temperature_c", "anomaly"
        )
    )
    candidates = _trailing_24h_baselines(deduped).where(
        (F.col("baseline_readings") >= min_baseline_readings) & is_spike("warmest_c")
    )
    spikes = deduped.join(candidates, ["container_id", "timestamp"]).where(
        is_spike("temperature_c")
    )
    return spikes.select(
        *deduped.columns,
        "baseline_readings",
        "baseline_c",
        (F.col("temperature_c") - F.col("baseline_c")).alias("rise_c"),
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the count and means of distinct valid readings per container and epoch `hour`.

    A container has at most 8,784 such rows a year, so windows over them stay small under skew.
    """
    return (
        distinct_valid_readings(readings)
        .groupBy("container_id", epoch_hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature_c").alias("avg_temperature_c"),
            F.avg("humidity_pct").alias("avg_humidity_pct"),
        )
    )


def hourly_container_series(readings: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Build an hourly series per container, forward-filling up to `max_fill_hours` of each gap."""
    next_hour = F.lead("hour").over(Window.partitionBy("container_id").orderBy("hour"))
    fill_hours = F.least(
        or_zero(next_hour - F.col("hour") - 1), F.lit(max_fill_hours)
    ).cast("int")
    age = F.col("hours_since_observed")
    return (
        hourly_means(readings)
        .withColumn("bridged", fill_hours)
        .withColumn("hours_since_observed", F.explode(F.sequence(F.lit(0), "bridged")))
        .select(
            "container_id",
            hour_start(F.col("hour") + age).alias("hour_start"),
            F.when(age == 0, F.col("readings")).otherwise(0).alias("readings"),
            "avg_temperature_c",
            "avg_humidity_pct",
            age,
        )
    )


def mean_kinetic_temperature(
    readings: DataFrame, profiles: DataFrame, fault_codes: Collection[float] = ()
) -> DataFrame:
    """Compute the mean kinetic temperature (MKT) of each container's cargo.

    MKT is the constant temperature that would cause the same degradation (Haynes, 1971), and is
    used in pharmaceutical shipment audits. Warm hours weigh more than cold ones, so `above_band`
    can be true while the arithmetic mean is inside the band. Readings are deduplicated, and each
    observed hour counts equally regardless of its number of readings.

    `fault_codes` are sentinel values that sensors send in place of a temperature. These and values
    at or below absolute zero are excluded from the means and counted in `fault_readings`.
    """
    raw_temperature = F.col("temperature_c")
    is_fault = raw_temperature.isin(list(fault_codes)) | (
        raw_temperature <= -ZERO_CELSIUS_K
    )
    temperature = F.when(~is_fault, raw_temperature)
    reaction_rate = F.exp(-ACTIVATION_K / (temperature + ZERO_CELSIUS_K))
    load_key = ("container_id", "commodity_type")
    load_stats = (
        distinct_valid_readings(readings)
        .groupBy(*load_key, epoch_hour("timestamp"))
        .agg(
            F.avg(temperature).alias("mean"),
            F.avg(reaction_rate).alias("rate"),
            F.count_if(is_fault).alias("faults"),
        )
        .groupBy(*load_key)
        .agg(
            F.count("mean").alias("observed_hours"),
            F.sum("faults").alias("fault_readings"),
            F.avg("mean").alias("avg_temperature_c"),
            (-ACTIVATION_K / F.log(F.avg("rate")) - ZERO_CELSIUS_K).alias(
                "mean_kinetic_c"
            ),
        )
    )
    above_band = F.round("mean_kinetic_c", 6) > F.col("ideal_temp_max_c")
    with_profiles = load_stats.join(profiles, "commodity_type", "left")
    return with_profiles.select(*load_stats.columns, above_band.alias("above_band"))
