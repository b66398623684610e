"""Tests comparing feature vectors and principal components with Spark ML's built-in stages."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from churnlab.domain import CARD_FEATURES, CATEGORY_COLUMNS, NUMERIC_COLUMNS
from churnlab.operators.dictionary import DictionaryEncoder
from churnlab.operators.encoding import fit_encoding, explode_nonzero_slots
from churnlab.plans.features import (
    card_component_projection,
    card_principal_components,
    churn_feature_preparation,
    read_examples,
)
from churnlab.sources.tables import create_local_df, read_table
from tests.support import (
    assert_same_rows,
    filter_complete_rows,
    read_table_rows,
    write_tables,
)


def slots(model: PipelineModel, df: DataFrame) -> DataFrame:
    return explode_nonzero_slots(model.transform(df).select("customer_id", "features"))


def expected_feature_values(examples: list[dict]) -> set[tuple]:
    def get_category(row: dict, name: str) -> str:
        return "unknown" if row[name] is None else row[name]

    encoded_categories = []
    for name in CATEGORY_COLUMNS:
        counts = Counter(get_category(row, name) for row in examples)
        encoded_categories += [
            (name, value)
            for value in sorted(counts, key=lambda v: (-counts[v], v))[:-1]
        ]
    return {
        (row["record_id"], slot, value, row["churned"])
        for row in examples
        for slot, value in enumerate(
            [
                get_category(row, name) == category
                for name, category in encoded_categories
            ]
            + [row[n] for n in NUMERIC_COLUMNS]
        )
        if value
    }


@pytest.mark.parametrize("data", ["bank_dir", "awkward_dir", "empty_dir"])
def test_train_test_splits_contain_each_valid_record_once(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    history = read_table_rows(data_dir, "customer_history")
    examples = filter_complete_rows(history, NUMERIC_COLUMNS, "churned")
    prepared = churn_feature_preparation(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:4] for row in prepared) == sorted(
        expected_feature_values(examples)
    )

    n = len(examples)
    split_counts = Counter(
        split for _, split in {(row.record_id, row.side) for row in prepared}
    )
    assert split_counts.total() == n and abs(
        split_counts["test"] - n / 5
    ) <= 2 * math.sqrt(n)
    assert spark.read.parquet(f"{tmp_path}/row_counts").collect() == [
        (n, len(history) - n)
    ]


def test_existing_splits_and_encoding_are_not_overwritten(
    spark, small_dir, awkward_dir, tmp_path
):
    churn_feature_preparation(spark, small_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        churn_feature_preparation(spark, awkward_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files


def test_vectors_match_string_indexer_and_one_hot_encoder(spark, small_dir):
    df = read_examples(spark, small_dir).fillna("unknown")
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORY_COLUMNS] for suffix in ("index", "hot")
    )
    reference_stages = [
        StringIndexer(inputCols=list(CATEGORY_COLUMNS), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_COLUMNS], outputCol="features"
        ),
    ]
    expected_df = slots(Pipeline(stages=reference_stages).fit(df), df)
    assert_same_rows(slots(fit_encoding(df).stages, df), expected_df)


def test_encoding_supports_booleans_and_ignores_constant_or_unseen_categories(spark):
    schema = "flag boolean, constant string, x double"
    train_df = create_local_df(
        spark, [(True, "a", 1.0), (True, "a", 2.0), (False, "a", 3.0)], schema
    )
    encoding = fit_encoding(train_df, ["flag", "constant"], ["x"])
    test_df = create_local_df(spark, [(True, "b", 5.0), (None, "a", 6.0)], schema)
    vectors = [
        list(row.features) for row in encoding.stages.transform(test_df).collect()
    ]
    assert (encoding.widths, vectors) == (
        {"flag": 1, "constant": 0, "x": 1},
        [[1, 5], [0, 6]],
    )


def test_long_category_values_use_dictionary_encoder(spark):
    df = create_local_df(
        spark, [("a" * 10_000, 1.0), ("b", 2.0)], "job string, x double"
    )
    model = fit_encoding(df, ["job"], ["x"]).stages
    assert isinstance(model.stages[0], DictionaryEncoder)
    vectors = [list(row.features) for row in model.transform(df).collect()]
    assert sorted(vectors) == [[0, 2], [1, 1]]


def test_components_match_standard_scaler_and_pca(spark, bank_dir):
    cards_df = read_table(spark, bank_dir, "card_holders").dropna(
        subset=list(CARD_FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=list(CARD_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled"),
        PCA(k=3, inputCol="scaled", outputCol="scores"),
    ]
    reference_model = Pipeline(stages=stages).fit(cards_df)
    components = reference_model.stages[-1].pc.toArray().T
    signs = np.sign([max(component, key=abs) for component in components])

    actual = card_principal_components(spark, bank_dir).collect()
    assert [row.loading for row in actual] == pytest.approx(
        (components * signs[:, None]).ravel()
    )
    variance_ratios = [row.explained_share for row in actual[::8]]
    assert variance_ratios == pytest.approx(
        reference_model.stages[-1].explainedVariance.toArray()
    )

    projected = card_component_projection(spark, bank_dir).orderBy("card_id").collect()
    expected = [
        row.scores * signs
        for row in reference_model.transform(cards_df).orderBy("card_id").collect()
    ]
    np.testing.assert_allclose([row[1:4] for row in projected], expected, atol=1e-8)


def test_pca_scores_are_uncorrelated_and_constant_feature_has_zero_loadings(
    spark, awkward_dir
):
    loadings = (
        card_principal_components(spark, awkward_dir)
        .filter("feature = 'pub_rec'")
        .collect()
    )
    assert [row.loading for row in loadings] == pytest.approx([0, 0, 0])
    scores = [
        row[1:4] for row in card_component_projection(spark, awkward_dir).collect()
    ]
    covariance = np.cov(scores, rowvar=False)
    np.testing.assert_allclose(
        covariance, np.diag(np.sort(np.diag(covariance))[::-1]), atol=1e-9
    )


@pytest.mark.parametrize("n_cards", [0, 1])
def test_pca_output_is_empty_for_fewer_than_two_cards(spark, tmp_path, n_cards):
    cards = [dict.fromkeys(["card_id", *CARD_FEATURES], 1)] * n_cards
    data_dir = write_tables(tmp_path, card_holders=cards)
    assert card_principal_components(spark, data_dir).isEmpty()
    assert card_component_projection(spark, data_dir).isEmpty()
