"""Spoilage formulas: cargo degrades faster the further it deviates from its ideal bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlane.functions.numeric import (
    Value,
    column,
    or_zero,
    safe_divide,
    strict_greatest,
    strict_least,
)

# Minimum spoilage percentage for each risk level; anything lower is "Low".
RISK_THRESHOLDS = {"Critical": 90, "High": 70, "Medium": 40}
URGENT_RISK_LEVELS = ("High", "Critical")


def band_deviation(value: Value, low: Value, high: Value) -> Column:
    """Return how far a value lies outside [low, high], or 0 if it is in range."""
    value, low, high = map(column, (value, low, high))
    return strict_greatest(0.0, value - high) + strict_greatest(0.0, low - value)


def peak_deviation(
    min_value: Value, max_value: Value, low: Value, high: Value
) -> Column:
    """Return the largest deviation of an observed minimum or maximum from [low, high]."""
    return strict_greatest(
        0.0, column(max_value) - column(high), column(low) - column(min_value)
    )


def temperature_deviation(temperature: Value = "temperature_c") -> Column:
    """Return the degrees outside the ideal band. Requires commodity profile columns."""
    return band_deviation(temperature, "ideal_temp_min_c", "ideal_temp_max_c")


def humidity_deviation(humidity: Value = "humidity_pct") -> Column:
    """Return the percentage points outside the ideal band. Requires commodity profile columns."""
    return band_deviation(humidity, "ideal_humidity_min_pct", "ideal_humidity_max_pct")


def is_too_warm() -> Column:
    """Return true if a reading is above the temperature band of its joined profile."""
    return F.col("temperature_c") > F.col("ideal_temp_max_c")


def is_too_cold() -> Column:
    """Return true if a reading is below the temperature band of its joined profile."""
    return F.col("temperature_c") < F.col("ideal_temp_min_c")


def is_out_of_band() -> Column:
    """Return true if a reading is outside the temperature band of its joined profile."""
    return is_too_warm() | is_too_cold()


def degradation_factor(
    temp_dev: Value, temp_rate: Value, humidity_dev: Value, humidity_rate: Value
) -> Column:
    """Return the degradation rate multiplier for the given temperature and humidity deviations."""
    return (
        1
        + column(temp_dev) * column(temp_rate)
        + column(humidity_dev) * column(humidity_rate)
    )


def shelf_life(base_hours: Value, factor: Value) -> Column:
    """Return the total shelf life in hours, adjusted for the degradation factor."""
    return safe_divide(base_hours, factor)


def life_used_pct(hours: Value, shelf_life_hours: Value) -> Column:
    """Return the uncapped percentage of shelf life used in `hours`; null for zero shelf life."""
    return safe_divide(100 * column(hours), shelf_life_hours)


def spoilage_pct(hours: Value, shelf_life_hours: Value) -> Column:
    """Return the spoilage percentage to two decimal places, capped at 100. Null becomes 0."""
    return or_zero(
        strict_least(100.0, F.round(life_used_pct(hours, shelf_life_hours), 2))
    )


def risk_level(spoiled_pct: Value) -> Column:
    """Return the highest risk level whose threshold the spoilage percentage reaches."""
    level_exprs = (
        F.when(column(spoiled_pct) >= threshold, level)
        for level, threshold in RISK_THRESHOLDS.items()
    )
    return F.coalesce(*level_exprs, F.lit("Low"))
