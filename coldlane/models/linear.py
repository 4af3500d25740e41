"""Linear models fitted with Spark ML and returned as plain column expressions.

The losses are convex, so unlike with tree ensembles the fit does not depend on how the data is
partitioned. Scoring compiles into the query plan like any other arithmetic.

Each model learns a correction to a heuristic prior supplied by the caller. The prior dominates on
small training sets and the data on large ones, so the same method suits any length of history.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.clock import utc_date
from coldlane.sources.tables import cached

TEST_DAYS = 7
RIDGE_PENALTY = 1e-4

# Approximate effective sample size of the prior.
PRIOR_EXAMPLES = 300

# Prior precision of the coefficients. Unlike the fixed ridge penalty, its effect decays with more data.
WEIGHT_PRECISION = 5


def first_test_hour(df: DataFrame, timestamp_col: Column | str) -> int:
    """Return the epoch hour at which the last seven UTC calendar days of `df` begin."""
    last_day = df.agg(F.unix_date(utc_date(F.max(timestamp_col)))).first()[0] or 0
    return (last_day + 1 - TEST_DAYS) * 24


def piecewise_linear_basis(value: Column, knots: Sequence[float]) -> list[Column]:
    """Expand `value` into a linear spline basis with the given knots.

    The basis is constant beyond the outer knots, which limits the influence of outliers.
    """
    return [
        F.least(F.greatest(value, F.lit(low)), F.lit(high))
        for low, high in zip(knots, knots[1:])
    ]


def with_features(
    df: DataFrame, features: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Add a column for each feature and return the DataFrame with the new column names."""
    columns = {
        f"feature_{index}": value.cast("double") for index, value in enumerate(features)
    }
    return df.withColumns(columns), list(columns)


def _training_examples(
    df: DataFrame, feature_cols: Sequence[str], label: Column, prior: Column
) -> DataFrame:
    """Select only the label, prior and feature vector, which training caches and scans repeatedly."""
    labelled = df.select(
        *feature_cols, label.cast("double").alias("label"), prior.alias("prior")
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(labelled).drop(*feature_cols)


def _linear_predictor(
    model: GeneralizedLinearRegressionModel, feature_cols: Sequence[str]
) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _penalty(num_examples: int) -> float:
    return RIDGE_PENALTY + WEIGHT_PRECISION / num_examples


def _prior_weight(num_examples: int) -> float:
    """Return the prior's mixing weight for a training set of the given size."""
    return PRIOR_EXAMPLES / (PRIOR_EXAMPLES + num_examples)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_probability(
    df: DataFrame, feature_cols: Sequence[str], label: Column, prior_log_odds: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label`, or 0 if `df` is empty."""
    with cached(
        _training_examples(df, feature_cols, label, prior_log_odds)
    ) as examples:
        if not (num_examples := examples.count()):
            return F.lit(0.0)
        prior_weight = _prior_weight(num_examples)
        # Smooth labels towards the prior to keep coefficients finite when there is only one class.
        smoothed_label = (1 - prior_weight) * F.col("label") + prior_weight * _sigmoid(
            F.col("prior")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="prior",
            regParam=_penalty(num_examples),
            tol=0.01,
        )
        model = estimator.fit(examples.withColumn("label", smoothed_label))
    return _sigmoid(prior_log_odds + _linear_predictor(model, feature_cols))


def fit_median(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    prior: Column,
    noise_floor: float,
    num_iterations: int = 5,
) -> Column:
    """Fit a least absolute deviations regression by iteratively reweighted least squares.

    Residuals smaller than `noise_floor` all get the same weight. Returns `prior` if `df` is empty.
    """
    weight = 1 / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(noise_floor)
    )
    with cached(
        _training_examples(df, feature_cols, target - prior, prior)
    ) as examples:
        if not (num_examples := examples.count()):
            return prior
        estimator = GeneralizedLinearRegression(
            weightCol="weight", regParam=_penalty(num_examples)
        )
        correction = F.lit(0.0)
        predictions = examples.withColumn("prediction", correction)
        for _ in range(num_iterations):
            model = estimator.fit(
                predictions.select("features", "label", weight.alias("weight"))
            )
            correction, predictions = _linear_predictor(
                model, feature_cols
            ), model.transform(examples)
    return prior + (1 - _prior_weight(num_examples)) * correction
