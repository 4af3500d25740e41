"""Predict the device-reported anomaly flag from sensor measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import epoch_hour
from coldlane.functions.numeric import clamp, or_zero
from coldlane.functions.readings import KEY_COLUMNS, READING_ORDER
from coldlane.models.linear import (
    first_test_hour,
    fit_probability,
    piecewise_linear_basis,
    with_features,
)
from coldlane.operators.sequences import Sequences
from coldlane.operators.state import valid_readings
from coldlane.session import checkpoint

# Default temperature band width for commodities without a profile.
USUAL_BAND_WIDTH_C = 4.0

_FLAG_VALUES = (None, False, True)


def _build_examples(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return distinct valid readings with temperature deltas to the previous and next reading."""
    order_cols = [name for name in READING_ORDER if name != "anomaly"]
    # Treat rows that differ only in the anomaly flag as one measurement to avoid label leakage.
    flags_seen = (F.bool_or(F.col("anomaly").eqNullSafe(flag)) for flag in _FLAG_VALUES)
    sequences = Sequences.of(
        valid_readings(readings),
        ["container_id"],
        order_cols,
        F.array(*flags_seen).alias("seen"),
        neighbours=["temperature_c"],
    )
    temperature = F.col("temperature_c")
    rise = temperature - F.col("previous.temperature_c")
    fall = temperature - F.col("following.temperature_c")
    band_width = F.coalesce(
        F.col("ideal_temp_max_c") - F.col("ideal_temp_min_c"), F.lit(USUAL_BAND_WIDTH_C)
    )
    return (
        sequences.rows.join(profiles, "commodity_type", "left")
        .select(
            "*", F.posexplode(F.lit(list(_FLAG_VALUES))).alias("flag_no", "anomaly")
        )
        .where(F.col("seen")[F.col("flag_no")])
        .select(
            *KEY_COLUMNS,
            "anomaly",
            or_zero(F.coalesce(rise, fall)).alias("rise"),
            or_zero(F.coalesce(fall, rise)).alias("fall"),
            F.greatest(band_width, F.lit(1.0)).alias("width"),
        )
    )


def score_anomalies(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict the anomaly probability of each distinct valid reading in the last week.

    An anomaly is a short temperature spike, so the features are the deltas to the previous and
    next reading, both in degrees and relative to the commodity's band width. The model is trained
    on all earlier labelled readings; labels from the last week are held out.
    """
    examples = checkpoint(_build_examples(readings, profiles))
    rise = F.col("rise")
    fall = F.col("fall")
    band_width = F.col("width")
    featurized, feature_cols = with_features(
        examples,
        [
            *piecewise_linear_basis(rise, [0, 1.5, 2.5, 3.5, 5, 8, 20]),
            *piecewise_linear_basis(fall, [0, 1, 2, 3, 6, 20]),
            *piecewise_linear_basis(rise / band_width, [0, 0.3, 0.6, 1]),
            *piecewise_linear_basis(fall / band_width, [0, 0.3, 0.6]),
        ],
    )
    is_test = epoch_hour("timestamp") >= first_test_hour(examples, "timestamp")
    training = featurized.where(~is_test & F.isnotnull("anomaly"))
    # Anomalies are rare: the prior reaches 50% at a rise and fall of about four degrees each.
    prior = -4.5 + 0.6 * clamp(rise, 0.0, 6.0) + 0.5 * clamp(fall, 0.0, 6.0)
    probability = fit_probability(training, feature_cols, F.col("anomaly"), prior)
    return featurized.where(is_test).select(
        *KEY_COLUMNS, "anomaly", probability.alias("probability")
    )
