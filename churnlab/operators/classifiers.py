"""Fit and apply Spark ML classifiers."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import RLock

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from churnlab.domain import SEED
from churnlab.functions.values import all_finite, is_labelled
from churnlab.operators.encoding import FeaturePipeline
from churnlab.operators.evaluation import auc_by_key
from churnlab.sources.tables import create_local_df, materialize
from churnlab.workspace import MAX_CONCURRENT_ACTIONS, checkpoint_df, run_in_parallel

LOGISTIC = "logistic"
FOREST = "forest"
BOOSTED = "boosted"

# A fit makes hundreds of short passes, so task overhead dominates on small partitions. Partitions
# start at the minimum size, then grow in count and size at the same rate up to the maximum size.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 1_000_000

# Small fits are mostly idle between passes and benefit from concurrency. Large fits saturate the
# cluster and produce large models. This caps the total row count across concurrent fits.
MAX_CONCURRENT_FIT_ROWS = 5_000_000

# Trees deeper than this are large enough to be expensive to send to each task.
SHALLOW_DEPTH = 5

# Regardless of row count, a task receives every node and returns a histogram per active node. For
# deep trees this overhead dominates on small partitions, so they use a larger minimum size.
MIN_ROWS_PER_DEEP_TASK = 50_000

# Deep trees do not fit in the CPU cache, but similar rows visit the same nodes. From this row
# count up, sorting rows by their leaf in a pilot tree improves cache locality enough to pay off.
MIN_ROWS_FOR_PILOT = 50_000
PILOT_DEPTH = 10

# Declaring both classes saves a pass and yields two probabilities even if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class EmptyTrainingSetError(ValueError):
    """Raised when there are no valid rows to train a model on."""


@dataclass(frozen=True)
class TreeEnsembleConfig:
    """Hyperparameters for a random forest or gradient-boosted trees."""

    kind: str
    num_trees: int
    max_depth: int = 5
    min_leaf_rows: int = 1

    def estimator(self, seed: int = SEED) -> Estimator:
        """Build the Spark ML estimator for this configuration."""
        tree_params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
        }
        # Tasks carry all nodes built since the last checkpoint, so checkpoint deep trees more often.
        if self.kind == FOREST:
            estimator = RandomForestClassifier(
                numTrees=self.num_trees, seed=seed, **tree_params
            )
            deep_params = {"cacheNodeIds": True, "checkpointInterval": 3}
        else:
            estimator = GBTClassifier(maxIter=self.num_trees, seed=seed, **tree_params)
            deep_params = {"checkpointInterval": 1}
        return (
            estimator.setParams(**deep_params)
            if self.max_depth > SHALLOW_DEPTH
            else estimator
        )


def logistic_regression() -> LogisticRegression:
    """Build an unregularised logistic regression estimator limited to 100 iterations."""
    return LogisticRegression(maxIter=100, regParam=0.0)


def is_trainable(numeric_cols: Sequence[str], label_col: str) -> Column:
    """Return whether a row has a valid label and finite numeric features; never null."""
    return is_labelled(label_col) & all_finite(numeric_cols)


def select_trainable_rows(
    rows: DataFrame, numeric_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Filter to valid training rows and copy ``label_col`` to ``label``."""
    return rows.filter(is_trainable(numeric_cols, label_col)).withColumn(
        "label", col(label_col)
    )


def fit_parallelism(n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows to run concurrently. Does not affect the models."""
    return min(
        max(1, MAX_CONCURRENT_FIT_ROWS // max(1, n_rows)), MAX_CONCURRENT_ACTIONS
    )


def num_training_partitions(n_rows: int, min_rows: int = MIN_ROWS_PER_TASK) -> int:
    """Return the partition count for a training set of ``n_rows`` rows."""
    return max(math.isqrt(n_rows // min_rows), math.ceil(n_rows / MAX_ROWS_PER_TASK))


def num_grid_partitions(n_rows: int, max_depth: int) -> int:
    """Return the partition count for one fit in a grid search, where many fits share the cluster."""
    if max_depth <= SHALLOW_DEPTH:
        return num_training_partitions(n_rows)
    return min(
        num_training_partitions(n_rows),
        max(2, num_training_partitions(n_rows, MIN_ROWS_PER_DEEP_TASK)),
    )


def should_fit_pilot(n_rows: int, max_depth: int) -> bool:
    """Return whether the speedup from sorting rows by leaf outweighs the cost of a pilot tree."""
    return max_depth > SHALLOW_DEPTH and n_rows >= MIN_ROWS_FOR_PILOT


class TrainingSet:
    """Evenly partitioned ``(features, label)`` rows that can be reused across model fits.

    Tree sampling depends on partitioning and row order. Both are determined only by the data,
    ``key`` and partition count, so core count, file layout and task retries do not affect a model.
    Without ``feature_pipeline``, the rows must already contain feature vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        n_rows: int,
        feature_pipeline: FeaturePipeline | None = None,
    ):
        if n_rows == 0:
            raise EmptyTrainingSetError(
                "no row has a label of 0 or 1 and finite numbers"
            )
        self.spark = rows.sparkSession
        self.n_rows = n_rows
        encoded_df = (
            feature_pipeline.stages.transform(rows) if feature_pipeline else rows
        )
        self._rows = encoded_df.select(key, "features", "label")
        self._key = key
        self._layouts: dict[tuple[int, bool], DataFrame] = {}
        self._pilot: Transformer | None = None
        self._lock = RLock()

    def sorted_by_leaf(self, rows: DataFrame) -> DataFrame:
        """Sort encoded rows within partitions by pilot tree leaf, so similar rows are adjacent.

        The pilot tree is fitted once on the training rows and is used only for sorting.
        """
        with self._lock:
            if self._pilot is None:
                pilot = DecisionTreeRegressor(
                    maxDepth=PILOT_DEPTH, leafCol="leaf", seed=SEED
                )
                self._pilot = self.fit(pilot)
            with_leaf_df = self._pilot.transform(rows)
        other_cols = rows.drop("features").columns
        return with_leaf_df.sortWithinPartitions(
            "leaf", "features", *other_cols
        ).select(rows.columns)

    def _vectors(self, n_partitions: int, sort_by_leaf: bool) -> DataFrame:
        """Return the repartitioned, sorted rows, checkpointed once per layout for reuse."""
        with self._lock:
            if (n_partitions, sort_by_leaf) not in self._layouts:
                partitioned_df = self._rows.repartition(n_partitions, self._key)
                if sort_by_leaf:
                    sorted_df = self.sorted_by_leaf(partitioned_df)
                else:
                    sorted_df = partitioned_df.sortWithinPartitions(
                        partitioned_df.columns
                    )
                vectors_df = sorted_df.select(
                    col("features").alias("features", metadata={}),
                    col("label")
                    .cast("double")
                    .alias("label", metadata=_BINARY_LABEL_METADATA),
                )
                self._layouts[n_partitions, sort_by_leaf] = checkpoint_df(vectors_df)
            return self._layouts[n_partitions, sort_by_leaf]

    def fit(
        self,
        estimator: Estimator,
        n_partitions: int | None = None,
        sort_by_leaf: bool = False,
    ) -> Transformer:
        """Fit one estimator. The default partitioning and sort order suit a standalone fit."""
        return estimator.fit(
            self._vectors(
                n_partitions or num_training_partitions(self.n_rows), sort_by_leaf
            )
        )

    def fit_all(self, estimators: Mapping[str, Estimator]) -> dict[str, Transformer]:
        """Fit several estimators, concurrently if the training set is small enough."""
        fit_fns = [partial(self.fit, estimator) for estimator in estimators.values()]
        models = run_in_parallel(self.spark, fit_fns, fit_parallelism(self.n_rows))
        return dict(zip(estimators, models, strict=True))


def with_probabilities(rows: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Add a positive-class probability column for each model, named after the model."""
    for name, model in models.items():
        probability = vector_to_array(col("probability"))[1]
        rows = model.transform(rows).select(*rows.columns, probability.alias(name))
    return rows


def with_null_probabilities(rows: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Add null placeholders for the ``with_probabilities`` columns when no model is available."""
    return rows.withColumns(dict.fromkeys(model_names, lit(None).cast("double")))


def with_staged_probabilities(
    rows: DataFrame, model: GBTClassificationModel, tree_counts: Mapping[str, int]
) -> DataFrame:
    """Add a positive-class probability column per ``tree_counts`` entry, using that many trees.

    Boosting is sequential, so the first N trees predict the same as a model fitted with N trees.
    """
    staged_df = rows.withColumn("margin", lit(0.0))
    margin = col("margin")
    for n_trees, (tree, weight) in enumerate(
        zip(model.trees, model.treeWeights, strict=True), 1
    ):
        new_margin = margin + weight * col("prediction")
        staged_df = (
            tree.transform(staged_df)
            .withColumn("margin", new_margin)
            .drop("prediction")
        )
        output_cols = (name for name, count in tree_counts.items() if count == n_trees)
        staged_df = staged_df.withColumns(
            dict.fromkeys(output_cols, 1 / (1 + exp(-2 * margin)))
        )
    return staged_df.drop("margin")


def compute_model_aucs(
    rows: DataFrame, models: Mapping[str, Transformer]
) -> dict[str, float | None]:
    """Compute each model's exact ROC AUC on labelled rows; None if either class is missing."""
    scored_df = materialize(with_probabilities(rows, models).select("label", *models))
    unpivoted_df = scored_df.unpivot("label", list(models), "model", "probability")
    return dict.fromkeys(models) | auc_by_key(unpivoted_df, "model")


def feature_importances(
    model: Transformer, widths: Mapping[str, int]
) -> dict[str, float]:
    """Return each input column's impurity-based importance, summed over its vector slots."""
    importances = model.featureImportances
    slots = (
        importances.indices
        if isinstance(importances, SparseVector)
        else np.arange(len(importances))
    )
    column_indices = np.searchsorted(
        np.cumsum(list(widths.values())), slots, side="right"
    )
    totals = np.bincount(column_indices, importances.values, len(widths))
    return dict(zip(widths, map(float, totals), strict=True))


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float], n_rows: int
) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    return create_local_df(
        spark,
        [
            (name, n_rows, importances[name], rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature string, n_rows bigint, importance double, place int",
    )
