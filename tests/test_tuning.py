"""Tests that grid search scores match separate fits of each configuration on any cluster."""

from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from churnlab.domain import LOAN_FEATURES
from churnlab.functions.splits import random_fold
from churnlab.operators.classifiers import (
    BOOSTED,
    TrainingSet,
    TreeEnsembleConfig,
    select_trainable_rows,
    with_probabilities,
    with_staged_probabilities,
)
from churnlab.operators.encoding import numeric_features
from churnlab.sources.tables import read_table


@pytest.fixture(scope="module")
def loans(spark, small_dir):
    df = select_trainable_rows(
        read_table(spark, small_dir, "loans"), LOAN_FEATURES, "defaulted"
    )
    features_df = numeric_features(LOAN_FEATURES).stages.transform(df)
    return features_df.withColumn("fold", random_fold("loan_id"))


@pytest.fixture(scope="module")
def many_rows(spark):
    columns = {"x": col("id") % 10, "label": col("id") % 2, "fold": random_fold("id")}
    df = spark.range(0, 60_000, numPartitions=8).withColumns(columns)
    return numeric_features(["x"]).stages.transform(df)


@pytest.fixture(scope="module")
def graded_rows(spark):
    """Build large folds whose positive rate rises with grade (0-9). The first feature is noise."""
    noise, grade, threshold = (
        pmod(xxhash64("id", lit(n)), lit(n)) for n in (1000, 10, 11)
    )
    columns = {
        "noise": noise,
        "grade": grade,
        "label": (threshold <= grade).cast("int"),
    }
    df = spark.range(0, 90_000, numPartitions=2).withColumns(columns)
    features_df = numeric_features(["noise", "grade"]).stages.transform(df)
    return features_df.withColumn("fold", random_fold("id"))


def collect_grades(features_df) -> list[float]:
    return features_df.select(vector_to_array("features")[1]).toArrow()[0].to_pylist()


def transition_rate(values: list[float]) -> float:
    return fmean(previous != current for previous, current in pairwise(values))


def test_staged_probabilities_match_separately_fitted_boosted_models(loans):
    tree_counts = {"one": 1, "two": 2, "four": 4}
    training_set = TrainingSet(loans, "loan_id", loans.count())
    models = training_set.fit_all(
        {
            f"p_{name}": TreeEnsembleConfig(BOOSTED, n).estimator()
            for name, n in tree_counts.items()
        }
    )
    scored_df = with_staged_probabilities(
        with_probabilities(loans, models), models["p_four"], tree_counts
    )
    actual, expected = zip(
        *scored_df.select(array(*tree_counts), array(*models)).collect(), strict=True
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
