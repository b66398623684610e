"""Fit logistic regression to convergence, for interpreting coefficients rather than scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    stddev_samp,
    struct,
    when,
)

from churnlab.functions.values import has_variance
from churnlab.operators.classifiers import TrainingSet
from churnlab.operators.encoding import numeric_features

NEWTON_STEPS = 25
NEWTON_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogisticFit:
    """Fit results on the original feature scale. All estimates are None if a class is missing."""

    n_rows: int
    intercept: float | None
    coefficients: dict[str, float | None]
    log_loss: float | None


def _maximise_likelihood(training_set: TrainingSet) -> Transformer:
    """Try Newton's method, which needs few passes but can overshoot, and fall back to L-BFGS."""
    newton_model = training_set.fit(
        GeneralizedLinearRegression(
            family="binomial", maxIter=NEWTON_STEPS, tol=NEWTON_TOLERANCE
        )
    )
    if newton_model.summary.numIterations < NEWTON_STEPS:
        return newton_model
    return training_set.fit(LogisticRegression(maxIter=500, tol=1e-14))


def fit_logistic(df: DataFrame, key: str, feature_cols: Sequence[str]) -> LogisticFit:
    """Fit unregularised logistic regression on ``label``. Constant columns get coefficient 0."""
    stats = df.agg(
        count("*").alias("n_rows"),
        avg("label").alias("rate"),
        *(
            struct(avg(name), when(has_variance(name), stddev_samp(name))).alias(name)
            for name in feature_cols
        ),
    ).first()
    if stats.rate in (None, 0, 1):
        return LogisticFit(stats.n_rows, None, dict.fromkeys(feature_cols), None)

    # Standardise the features so the solver tolerance applies equally to all of them.
    scaling_stats = {name: stats[name] for name in feature_cols if stats[name][1]}
    coefficients = dict.fromkeys(feature_cols, 0.0)
    intercept = math.log(stats.rate / (1 - stats.rate))
    if scaling_stats:
        scaled_df = df.select(key, "label", *scaling_stats).withColumns(
            {
                name: (col(name) - mean) / stddev
                for name, (mean, stddev) in scaling_stats.items()
            }
        )
        training_set = TrainingSet(
            scaled_df, key, stats.n_rows, numeric_features(list(scaling_stats))
        )
        model = _maximise_likelihood(training_set)
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
        for (name, (mean, stddev)), weight in zip(
            scaling_stats.items(), weights, strict=True
        ):
            coefficients[name] = weight / stddev
            intercept -= coefficients[name] * mean

    margin = sum(
        (col(name) * coefficients[name] for name in scaling_stats), lit(intercept)
    )
    wrong_class_logit = when(col("label") == 1, -margin).otherwise(margin)
    loss = greatest(wrong_class_logit, lit(0.0)) + log1p(exp(-F.abs(wrong_class_logit)))
    return LogisticFit(
        stats.n_rows, intercept, coefficients, df.agg(avg(loss)).first()[0]
    )
