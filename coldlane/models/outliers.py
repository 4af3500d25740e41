"""Rank containers for maintenance by how far they deviate from peers with the same commodity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.clock import epoch_hour, hours_between
from coldlane.functions.geo import haversine_km, is_position
from coldlane.functions.numeric import finite_or_null, or_false, safe_divide
from coldlane.functions.readings import is_valid_reading
from coldlane.functions.spoilage import is_out_of_band
from coldlane.session import checkpoint

# Minimum scale per feature, so that a tiny deviation is not scored as an outlier when the feature
# has near-zero variance among peers.
MIN_SPREADS = {
    "mean_temperature": 0.5,
    "temperature_swing": 0.3,
    "out_of_band_share": 0.1,
    "mean_humidity": 1.0,
    "humidity_swing": 0.5,
    "log_readings": 0.7,
    "log_reporting_rate": 0.5,
    "longest_silence_hours": 3.0,
    "invalid_share": 0.03,
    "speed_kmh": 5.0,
}

FEATURE_GROUPS = {
    "temperature": ("mean_temperature", "temperature_swing", "out_of_band_share"),
    "humidity": ("mean_humidity", "humidity_swing"),
    "reporting": (
        "log_readings",
        "log_reporting_rate",
        "longest_silence_hours",
        "invalid_share",
    ),
    "movement": ("speed_kmh",),
}

# Commodity quartiles are shrunk towards the fleet-wide ones, which count as this many containers.
# Mean temperature and humidity depend on the cargo, so they are only compared within a commodity.
FLEET_WEIGHT = 3
CARGO_DEPENDENT_FEATURES = ("mean_temperature", "mean_humidity")

QUARTILES = [0.25, 0.5, 0.75]

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

_LOAD_KEY = ("container_id", "commodity_type")


def _aggregate_hourly(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate by container, commodity and hour, adding the gap and speed since the previous row."""
    is_valid = or_false(is_valid_reading())
    moment_aggs = []
    for name, measure in (
        ("temperature", "temperature_c"),
        ("humidity", "humidity_pct"),
    ):
        value = F.when(is_valid, F.col(measure))
        moment_aggs += [
            F.sum(value).alias(name),
            F.sum(value * value).alias(f"{name}_squares"),
        ]
    hourly = (
        readings.where(F.isnotnull("container_id"))
        .join(profiles, "commodity_type", "left")
        .groupBy(*_LOAD_KEY, epoch_hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("sent"),
            F.count_if(is_valid).alias("valid"),
            F.sum(F.when(is_valid, is_out_of_band().cast("int"))).alias("outside"),
            F.max(F.when(is_valid, F.col("timestamp"))).alias("latest_ts"),
            F.max(
                F.when(is_position(), F.struct("timestamp", "gps_lat", "gps_lon"))
            ).alias("fix"),
            *moment_aggs,
        )
    )
    window = Window.partitionBy(*_LOAD_KEY).orderBy("hour")
    distance_km = haversine_km(
        "before.gps_lat", "before.gps_lon", "fix.gps_lat", "fix.gps_lon"
    )
    return hourly.withColumns(
        {
            "pause": F.col("hour") - F.lag("hour").over(window),
            "before": F.lag("fix").over(window),
        }
    ).withColumn(
        "speed", distance_km / hours_between("before.timestamp", "fix.timestamp")
    )


def container_features(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute features and the valid reading count for each container's latest declared commodity.

    Earlier commodities are excluded so that a cargo change does not inflate the climate variance.
    """
    valid_count = F.sum("valid")
    total_count = F.sum("sent")
    climate_aggs = []
    for name in ("temperature", "humidity"):
        mean = safe_divide(F.sum(name), valid_count)
        variance = safe_divide(F.sum(f"{name}_squares"), valid_count) - mean * mean
        stddev = F.sqrt(F.abs(variance))
        climate_aggs += [
            finite_or_null(mean).alias(f"mean_{name}"),
            finite_or_null(stddev).alias(f"{name}_swing"),
        ]
    loads = (
        _aggregate_hourly(readings, profiles)
        .groupBy(*_LOAD_KEY)
        .agg(
            F.max("latest_ts").alias("latest_ts"),
            valid_count.alias("readings"),
            *climate_aggs,
            F.log1p(valid_count).alias("log_readings"),
            safe_divide(F.sum("outside"), valid_count).alias("out_of_band_share"),
            F.log(total_count / (F.max("hour") - F.min("hour") + 1)).alias(
                "log_reporting_rate"
            ),
            F.max("pause").cast("double").alias("longest_silence_hours"),
            (1 - valid_count / total_count).alias("invalid_share"),
            F.median("speed").alias("speed_kmh"),
        )
    )
    has_valid_readings = F.col("readings") > 0
    sort_key = F.struct(
        has_valid_readings, F.isnotnull("commodity_type"), "latest_ts", "commodity_type"
    )
    latest_load = F.max_by(
        F.struct("commodity_type", "readings", *MIN_SPREADS), sort_key
    )
    return (
        loads.groupBy("container_id")
        .agg(latest_load.alias("load"))
        .select("container_id", "load.*")
    )


def score_container_outliers(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score containers against peers with the same commodity, highest outlier score first.

    Each feature gets an absolute robust z-score relative to the commodity median, and each feature
    group takes its maximum. `unusual_score` is the L2 norm of the four group scores, and
    `main_trait` names the top-scoring feature. Every container is scored on its non-null
    features, and the valid reading count is itself a feature. `readings` and
    `commodity_containers` give the sample sizes behind a score.
    """
    features = checkpoint(container_features(readings, profiles))
    quartile_aggs = [
        F.percentile_approx(name, QUARTILES).alias(f"{name}_q") for name in MIN_SPREADS
    ]
    fleet_stats = features.agg(*quartile_aggs).first()
    join_key = F.struct("commodity_type").alias("cargo")
    peer_stats = features.groupBy(join_key).agg(
        F.count("*").alias("commodity_containers"), *quartile_aggs
    )

    def estimate_quartile(feature: str, index: int) -> Column:
        peer_quartile = F.col(f"{feature}_q")[index]
        fleet_quartiles = fleet_stats[f"{feature}_q"]
        if feature in CARGO_DEPENDENT_FEATURES or fleet_quartiles is None:
            return peer_quartile
        num_peers = F.col("commodity_containers") - 1
        return (num_peers * peer_quartile + FLEET_WEIGHT * fleet_quartiles[index]) / (
            num_peers + FLEET_WEIGHT
        )

    def robust_z_score(feature: str) -> Column:
        scale = (
            estimate_quartile(feature, 2) - estimate_quartile(feature, 0)
        ) / NORMAL_IQR
        abs_deviation = F.abs(F.col(feature) - estimate_quartile(feature, 1))
        return abs_deviation / F.greatest(scale, F.lit(MIN_SPREADS[feature]))

    with_peer_stats = features.select("*", join_key).join(peer_stats, "cargo")
    scored = with_peer_stats.withColumns(
        {feature: robust_z_score(feature) for feature in MIN_SPREADS}
    )
    group_scores = {
        f"{name}_score": F.array_max(F.array(*FEATURE_GROUPS[name]))
        for name in FEATURE_GROUPS
    }
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("score"), F.lit(name).alias("name"))
            for name in MIN_SPREADS
        )
    )
    l2_norm = F.sqrt(
        sum(F.coalesce(score * score, F.lit(0.0)) for score in group_scores.values())
    )
    return scored.select(
        "container_id",
        "commodity_type",
        "readings",
        "commodity_containers",
        *(score.alias(name) for name, score in group_scores.items()),
        l2_norm.alias("unusual_score"),
        top_feature["name"].alias("main_trait"),
    ).orderBy(F.desc("unusual_score"), "container_id")
