"""Tests for source mixing, checked against hand-computed targets."""

import math
from collections import Counter, defaultdict

import pytest

from churnlab.llm.mixing import MixConfig, mix_sources, plan_mix
from churnlab.llm.queries import STANDARD_MIX
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    drop_null_ids,
    edge_case_texts,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

# Sorted by code point with nulls last, these sources get weights 5, 2, 1, 5 and 2.
DOC_LENGTHS_BY_SOURCE = {
    "Z": [10] * 10,
    "a": list(range(101)),
    "é": [17] * 200,
    "\U0001f600": [0],
    None: [145] * 10,
}
ROWS = [
    (1000 * source_index + doc_index, "word " * size, source)
    for source_index, (source, sizes) in enumerate(DOC_LENGTHS_BY_SOURCE.items())
    for doc_index, size in enumerate(sizes)
]


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )


def index_by_source(plan_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[list(DOC_LENGTHS_BY_SOURCE)[row.doc_id // 1000]].append(row)
    return rows_by_source


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        (STANDARD_MIX, [300, 3880, 1940, 0, 3880]),
        (MixConfig((5, 2, 1), volume=2.0), [300, 15350 * 2 / 3, 15350 / 3, 0, 4350]),
        (MixConfig({"Z": 1, None: 0.5}), [300, 0, 0, 0, 4350]),
    ],
)
def test_sampled_sizes_are_within_one_document_of_targets(spark, recipe, targets):
    rows_by_source = index_by_source(plan_mix(table(spark, ROWS), recipe))
    for (source, sizes), target in zip(
        DOC_LENGTHS_BY_SOURCE.items(), targets, strict=True
    ):
        rows, sampling_rate = rows_by_source[source], target / max(1, sum(sizes))
        assert sorted(row.size for row in rows) == sizes
        assert all(row.source_size == sum(sizes) for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(sizes)


def test_mix_matches_plan_regardless_of_partitioning(spark, configure):
    docs_df = table(spark, ROWS)
    planned_counts = Counter(
        dict(collect_sorted_rows(plan_mix(docs_df, STANDARD_MIX), "doc_id", "copies"))
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed_df = mix_sources(docs_df.repartition(5), STANDARD_MIX)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_single_source_edge_case_rows_are_sampled_once(spark):
    rows = [(doc_id, text, None) for doc_id, text in edge_case_texts()]
    word_counts = Counter()
    for doc_id, text, _ in drop_null_ids(rows):
        word_counts[doc_id] += len(split_words(text))
    docs_df = table(spark, rows)
    assert dict(
        collect_sorted_rows(plan_mix(docs_df, STANDARD_MIX), "doc_id", "taken")
    ) == dict(word_counts)
    assert collect_sorted_rows(
        mix_sources(docs_df, STANDARD_MIX)
    ) == collect_sorted_rows(docs_df.dropna(subset="doc_id"))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, []), STANDARD_MIX).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
