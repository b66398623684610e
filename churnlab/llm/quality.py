"""Document quality classifier: an additive model of lookup tables over text-only features.

The model is trained on a bounded sample of labelled documents. Scoring is one pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, pmod, xxhash64

from churnlab.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from churnlab.llm.corpus import select_rows_with_id, select_texts_with_id, text_or_empty
from churnlab.llm.tasks import distribute_library, to_contiguous_array
from churnlab.llm.text_features import FEATURES, text_features
from churnlab.operators.frames import join_lookup
from churnlab.sources.tables import materialize

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.5


def _feature_arrays(texts: pa.Array) -> pa.Array:
    values = text_features(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(FEATURES)), values
    )


def _sample_training_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label)`` for at most ``max_rows`` documents, sampled by id hash."""
    valid_labels = select_rows_with_id(labels, "doc_id", col("quality")).filter(
        col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = materialize(
        mean_labels.join(select_rows_with_id(docs, "doc_id"), "doc_id", "left_semi")
    )
    # Prefilter so that the number of rows sent to the final sort and limit also stays near the cap.
    sample_key = pmod(xxhash64("doc_id"), 2**53) / 2**53
    prefiltered = matched_labels.filter(
        sample_key * matched_labels.count() < 2 * max_rows
    )
    return materialize(prefiltered.orderBy(sample_key, "doc_id").limit(max_rows))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality``, on at most ``max_training_rows`` documents.

    Labels other than 0 and 1, and labels of unknown documents, are ignored. Rows are deduplicated
    by id and their labels averaged. With no labels, every text scores 0.5. Feature indices in the
    model's terms refer to ``text_features.FEATURES``.
    """
    distribute_library(docs.sparkSession)
    sample = _sample_training_labels(docs, labels, max_training_rows)
    features = arrow_udf(_feature_arrays, "array<double>")("text")
    labelled_docs = join_lookup(
        select_texts_with_id(docs), sample, ["doc_id"]
    ).withColumn("features", features)
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    training = deduplicated.toArrow().sort_by("doc_id")
    feature_matrix = (
        to_contiguous_array(training["features"])
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, training["label"].to_numpy(), config)


def _score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    distribute_library(docs.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return quality_score(text_or_empty())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each document.

    ``score`` is the probability of good quality, and ``predicted`` is 1 if it is at least 0.5.
    Null and empty texts are scored like any other, and identical texts get identical scores.
    """
    scored = select_rows_with_id(
        docs, "doc_id", _score_column(docs, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def keep_good_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_quality`` predicts 1, keeping all columns."""
    return docs.filter(
        col("doc_id").isNotNull() & (_score_column(docs, model) >= QUALITY_THRESHOLD)
    )
