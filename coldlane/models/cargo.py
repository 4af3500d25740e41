"""Classify a container's commodity from its temperature and humidity readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import epoch_hour
from coldlane.functions.numeric import clamp
from coldlane.models.linear import first_test_hour
from coldlane.operators.state import valid_readings
from coldlane.session import checkpoint

QUARTILES = [0.25, 0.5, 0.75]
SKETCH_ACCURACY = 1000

# Minimum scale per feature, so that a commodity with only one or two training containers does not
# get a degenerate distribution.
MIN_SPREADS = {
    "temperature": 0.4,
    "humidity": 1.0,
    "log_temperature_range": 0.15,
    "log_humidity_range": 0.1,
}

# Student's t with few degrees of freedom has heavy tails, so one outlying feature (e.g. after a
# power failure) does not dominate the likelihood.
DEGREES_OF_FREEDOM = 2


def _climate_features(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute outlier-robust climate features per container: each measure's median and log IQR."""
    features = []
    for name, measure in (
        ("temperature", "temperature_c"),
        ("humidity", "humidity_pct"),
    ):
        quartiles = F.percentile_approx(
            clamp(measure, -1000, 1000), QUARTILES, SKETCH_ACCURACY
        )
        log_iqr = F.log(quartiles[2] - quartiles[0] + 0.05)
        features += [quartiles[1].alias(name), log_iqr.alias(f"log_{name}_range")]
    latest = F.max(F.struct("timestamp", "reading_id", "commodity_type"))
    return (
        valid_readings(readings)
        .groupBy("container_id")
        .agg(
            latest["commodity_type"].alias("commodity_type"),
            F.min("timestamp").alias("first_reading_ts"),
            F.max("timestamp").alias("latest_reading_ts"),
            F.count("*").alias("readings"),
            *features,
        )
        .where(F.col("readings") >= min_readings)
    )


def _fit_classes(training: DataFrame) -> DataFrame:
    """Compute each commodity's container count and the location and scale of each feature."""

    def fit_distribution(feature: str) -> Column:
        quartiles = F.percentile_approx(feature, QUARTILES, SKETCH_ACCURACY)
        scale = F.greatest(
            (quartiles[2] - quartiles[0]) / 2, F.lit(MIN_SPREADS[feature])
        )
        return F.struct(quartiles[1].alias("centre"), scale.alias("spread")).alias(
            feature
        )

    return training.groupBy("commodity_type").agg(
        F.count("*").alias("containers"), *map(fit_distribution, MIN_SPREADS)
    )


def _negative_log_likelihood(commodity: Column) -> Column:
    """Return a struct of the row's negative log-likelihood under one class and the class name."""
    nll = -F.log(commodity["containers"])
    for feature in MIN_SPREADS:
        scale = commodity[feature]["spread"]
        z_score = (F.col(feature) - commodity[feature]["centre"]) / scale
        log_term = F.log1p(z_score * z_score / DEGREES_OF_FREEDOM)
        nll += F.log(scale) + (DEGREES_OF_FREEDOM + 1) / 2 * log_term
    return F.struct(nll.alias("misfit"), commodity["commodity_type"].alias("name"))


def classify_cargo(
    readings: DataFrame, profiles: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Classify containers that first appear in the last week or declare no known commodity.

    Uses a heavy-tailed naive Bayes model trained on older containers whose declared commodity has
    a profile. The model has one entry per profile and is passed to tasks as a scalar subquery.
    """
    profiled = profiles.select("commodity_type", F.lit(True).alias("has_profile"))
    features = checkpoint(
        _climate_features(readings, min_readings).join(
            profiled, "commodity_type", "left"
        )
    )
    is_new = epoch_hour("first_reading_ts") >= first_test_hour(
        features, "latest_reading_ts"
    )
    is_training = F.isnotnull("has_profile") & ~is_new
    class_params = (
        _fit_classes(features.where(is_training))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    to_classify = features.where(~is_training).withColumn("classes", class_params)
    return to_classify.select(
        "container_id",
        F.col("commodity_type").alias("declared_commodity"),
        F.array_min(F.transform("classes", _negative_log_likelihood))["name"].alias(
            "predicted_commodity"
        ),
    )
