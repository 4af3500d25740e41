"""Calibrate the manually configured spoilage rates against arrival inspections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.numeric import or_zero
from coldlane.functions.spoilage import life_used_pct
from coldlane.operators.spoilage import HUMIDITY_RATE, TEMPERATURE_RATE, attach_profile
from coldlane.session import checkpoint


def _build_examples(
    spoilage: DataFrame, profiles: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return each inspection's `excess` spoilage over baseline ageing, and a regressor per rate."""
    observed_pct = F.col("spoiled_pct")
    baseline_pct = life_used_pct("hours_elapsed", "base_shelf_life_hours")
    return (
        attach_profile(spoilage, profiles.where(F.col("base_shelf_life_hours") > 0))
        .join(
            inspections.where((observed_pct >= 0) & (observed_pct < 100)),
            "container_id",
        )
        .select(
            "commodity_type",
            (observed_pct - baseline_pct).alias("excess"),
            (baseline_pct * F.col("avg_temp_deviation_c")).alias("warmth"),
            (baseline_pct * F.col("avg_humidity_deviation_pct")).alias("damp"),
            or_zero(TEMPERATURE_RATE).alias("listed_temp_rate"),
            or_zero(HUMIDITY_RATE).alias("listed_humidity_rate"),
        )
    )


def calibrate_spoilage_rates(
    spoilage: DataFrame, profiles: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Fit least-squares rates per commodity and report the RMSE of the listed and fitted rates.

    The prediction is linear in the two rates. A ridge penalty shrinks each towards its listed
    value, so a rate is unchanged if the inspections carry no information about it. Fully spoiled
    loads are excluded as censored observations: they only show that the cap was reached.
    """
    examples = checkpoint(_build_examples(spoilage, profiles, inspections))
    excess = F.col("excess")
    x_temp = F.col("warmth")
    x_humidity = F.col("damp")

    # Solve the two normal equations with Cramer's rule.
    temp_sum_sq = F.sum(x_temp * x_temp) + 1
    humidity_sum_sq = F.sum(x_humidity * x_humidity) + 1
    cross_sum = F.sum(x_temp * x_humidity)
    temp_rhs = F.sum(x_temp * excess) + F.max("listed_temp_rate")
    humidity_rhs = F.sum(x_humidity * excess) + F.max("listed_humidity_rate")
    determinant = temp_sum_sq * humidity_sum_sq - cross_sum * cross_sum
    temp_rate = (temp_rhs * humidity_sum_sq - humidity_rhs * cross_sum) / determinant
    humidity_rate = (humidity_rhs * temp_sum_sq - temp_rhs * cross_sum) / determinant
    fitted_rates = examples.groupBy("commodity_type").agg(
        F.count("*").alias("cases"),
        temp_rate.alias("fitted_temp_rate"),
        humidity_rate.alias("fitted_humidity_rate"),
    )

    def rmse(prefix: str) -> Column:
        predicted = x_temp * F.col(f"{prefix}_temp_rate") + x_humidity * F.col(
            f"{prefix}_humidity_rate"
        )
        return F.sqrt(F.avg(F.pow(excess - predicted, 2))).alias(f"{prefix}_rmse")

    with_rates = examples.join(fitted_rates, "commodity_type")
    return with_rates.groupBy(*fitted_rates.columns).agg(rmse("listed"), rmse("fitted"))
