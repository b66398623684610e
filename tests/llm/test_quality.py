"""Tests for the quality classifier and its additive model, evaluated by held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnlab.llm.additive_model import BoostingConfig, fit_additive_model
from churnlab.llm.quality import fit_quality_model, keep_good_documents, score_quality
from churnlab.llm.queries import quality_scores
from churnlab.llm.text_features import FEATURES, text_features
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

HIGH_QUALITY_DOCS = [(n, generate_text(n, 40 + 5 * n)) for n in range(60)]
# Synthetic low-quality documents: the same kind of text, uppercased and with symbols inserted.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, n).upper().replace(" ", "$$!! ")) for n in range(60, 100)
]
LABELS = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 100, 2)]


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, bank_dir, tmp_path):
    label_rows = pq.read_table(f"{bank_dir}/labels.parquet").to_pylist()
    scores = {row.doc_id: row for row in quality_scores(spark, bank_dir).collect()}
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    held_out = [label for label in label_rows if is_held_out(label["doc_id"])]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{bank_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_handles_edge_case_documents_and_labels(spark):
    texts = [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *edge_case_texts()]
    docs_df = documents(spark, texts)
    edge_case_labels = [
        (None, 0),
        (1, None),
        (3, 7),
        (5555, 0),
        (906, 1),
        (906, 1),
        (901, 0),
        (901, 1),
    ]
    model = fit_quality_model(docs_df, labels(spark, LABELS + edge_case_labels))
    scores = score_quality(docs_df, model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in drop_null_ids(texts)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert all(
        row.predicted == (row.doc_id < 60) for row in scores if 0 <= row.doc_id < 100
    )

    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    accepted_ids = sorted(row.doc_id for row in scores if row.predicted)
    assert sorted(row.doc_id for row in filtered_df.collect()) == accepted_ids


def test_training_sample_is_capped_at_max_training_rows(spark):
    positive_labels_df = labels(spark, [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS])
    model = fit_quality_model(
        documents(spark, HIGH_QUALITY_DOCS), positive_labels_df, max_training_rows=20
    )
    assert model.intercept == pytest.approx(np.log(20 + 1))


def test_handles_empty_labels_or_documents(spark):
    model = fit_quality_model(documents(spark, HIGH_QUALITY_DOCS), labels(spark, []))
    assert set(
        collect_sorted_rows(
            score_quality(documents(spark, LOW_QUALITY_DOCS), model), "score"
        )
    ) == {(0.5,)}
    empty_df = documents(spark, [])
    assert score_quality(
        empty_df, fit_quality_model(empty_df, labels(spark, LABELS))
    ).isEmpty()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == targets[4000:])

    interaction_model = fit_additive_model(
        features[:4000], targets[:4000], BoostingConfig(pairs=1)
    )
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and compute_accuracy(interaction_model) > 0.95
    )
    assert (
        compute_accuracy(
            fit_additive_model(features[:4000], targets[:4000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_features_match_hand_computed_values():
    empty_features, sample_features = text_features(
        pa.array(["", "ab ab ab ab.\nX1\nX1"])
    )
    assert np.isfinite(empty_features).all()
    expected = {
        "bytes": 18,
        "upper_case_share": 2 / 18,
        "mean_word_bytes": 13 / 6,
        "distinct_word_share": 3 / 6,
        "top_word_share": 2 / 6,
        "repeated_trigram_share": 0,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {
        name: sample_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
