"""Mergeable quantile sketches with a relative error bound (see Masson et al., "DDSketch", 2019).

A sketch is a histogram with geometrically growing bucket widths, stored as one row per bucket. It
has at most a few thousand rows, is independent of input order, and is merged by summing counts.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The error of a quantile x is at most about RELATIVE_ERROR * (x + RESOLUTION).
RELATIVE_ERROR = 0.005
RESOLUTION = 0.001

_LOG_GROWTH = math.log((1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR))


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group for a non-negative column, ignoring nulls."""
    bucket = (
        F.rint(F.log1p(value / RESOLUTION) / _LOG_GROWTH).cast("int").alias("bucket")
    )
    return df.where(value.isNotNull()).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into coarser groups, with the same result as sketching the raw values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `n_values` and one quantile column per named probability."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("reached") >= probability, F.col("bucket")))
        return F.expm1(bucket * _LOG_GROWTH) * RESOLUTION

    quantile_cols = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    grouped_buckets = sketches.withColumn("reached", cumulative_fraction).groupBy(
        *group_cols
    )
    return grouped_buckets.agg(F.sum("count").alias("n_values"), *quantile_cols)
