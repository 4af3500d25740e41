"""Estimate each commodity's observed temperature and humidity bands."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions.numeric import clamp
from coldlane.operators.state import distinct_valid_readings
from coldlane.session import checkpoint, pickle_by_value

MEASURES = ("temperature_c", "humidity_pct")

# Histogram bins are 0.01 wide to match the sensor resolution, and values beyond the limit go into
# the two outermost bins. A task therefore receives at most 60,001 rows per band.
BINS_PER_UNIT = 100
BIN_LIMIT = 300

_BAND_KEY = ["commodity_type", "measure"]
_CLIP_STATE_SCHEMA = (
    "commodity_type string, measure string, readings long, kept_readings long, rounds int, "
    "band_min double, band_max double, band_mean double, settled boolean"
)


def _clip_bins(bins: pd.DataFrame, num_stddevs: float) -> pd.DataFrame:
    """Sigma-clip a histogram until it converges or a clipping bound falls inside a bin."""
    first_row = bins.iloc[0]
    num_readings = max(first_row["readings"], bins["count"].sum())
    iterations = first_row["rounds"]
    bin_stats = bins.sort_values("least")[
        ["count", "mean", "variance", "least", "greatest"]
    ]
    inlier_bins = bin_stats.to_numpy(float)
    while True:
        counts, means, variances, mins, maxs = inlier_bins.T
        means = np.clip(means, mins, maxs)
        mean = np.clip(np.average(means, weights=counts), mins[0], maxs[-1])
        sum_squares = counts @ (variances + (means - mean) ** 2)
        threshold = num_stddevs * np.sqrt(sum_squares / max(counts.sum() - 1, 1))
        low = max(mins[0], mean - threshold)
        high = min(maxs[-1], mean + threshold)
        inside = (mins >= low) & (maxs <= high)
        outside = (maxs < low) | (mins > high)
        converged = inside.all()
        iterations += not converged
        if converged or not (inside | outside).all():
            break
        inlier_bins = inlier_bins[inside]
    state = [
        *first_row[_BAND_KEY],
        num_readings,
        int(counts.sum()),
        iterations,
        low,
        high,
        mean,
        converged,
    ]
    return pd.DataFrame([state])


def observed_bands(
    readings: DataFrame, num_stddevs: float = 3, min_readings: int = 30
) -> DataFrame:
    """Compute each commodity's value ranges by sigma clipping until no outliers remain.

    An outlier lies more than `num_stddevs` sample standard deviations from the mean. Clipping runs
    on a bounded histogram, so dozens of iterations usually need only one pass over the data. A band
    is re-aggregated within its new bounds only when a bound falls between two values in the same
    bin, which keeps the result exact for values of any precision.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one standard deviation could clip every value")
    values = (
        distinct_valid_readings(readings.dropna(subset="commodity_type"))
        .unpivot("commodity_type", list(MEASURES), "measure", "value")
        .withColumn(
            "bin", F.rint(clamp("value", -BIN_LIMIT, BIN_LIMIT) * BINS_PER_UNIT)
        )
    )
    clip = pickle_by_value(_clip_bins)
    inliers = values.withColumns({"readings": F.lit(0), "rounds": F.lit(0)})
    converged_bands = []
    while True:
        bins = inliers.groupBy(*_BAND_KEY, "readings", "rounds", "bin").agg(
            F.count("*").alias("count"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        clipped = bins.groupBy(*_BAND_KEY).applyInPandas(
            lambda pdf: clip(pdf, num_stddevs), _CLIP_STATE_SCHEMA
        )
        state = checkpoint(clipped.where(F.col("readings") >= min_readings))
        converged_bands.append(state.where("settled").drop("settled"))
        unconverged = state.where(~F.col("settled"))
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged_bands)
        if len(converged_bands) == 1:
            values = checkpoint(values.join(unconverged, _BAND_KEY, "left_semi"))
        within_bounds = F.col("value").between(F.col("band_min"), F.col("band_max"))
        inliers = values.join(unconverged, _BAND_KEY).where(within_bounds)
