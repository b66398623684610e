"""Tests for byte- and word-level substring deduplication, checked against a dict of all windows."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlab.llm.queries import suffix_array_dedup
from churnlab.llm.repeats import PartitionConfig
from churnlab.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    CoverMatcher,
    remove_repeated_words,
)
from churnlab.llm.suffix_dedup import (
    SuffixMatcher,
    build_bounded_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    sort_rows,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    split_words,
)

# Force many blocks and partitions, and treat anchors with four or more occurrences as hot keys.
FRAGMENTED_LAYOUT = PartitionConfig(block_bytes=9000, region_bytes=128, crowd=3)


def find_repeated_window_starts(
    sequences: list[tuple[int, tuple | bytes]], window: int
) -> list[list[int]]:
    first_doc_ids = {}
    for doc_id, units in sorted(sequences):
        for start in range(len(units) - window + 1):
            first_doc_ids.setdefault(units[start : start + window], doc_id)
    return [
        [
            pos
            for pos in range(len(units) - window + 1)
            if first_doc_ids[units[pos : pos + window]] < doc_id
        ]
        for doc_id, units in sequences
    ]


def brute_force_repeats(
    sequences: list[tuple[int, tuple | bytes]], window: int, join_units
) -> list[tuple]:
    expected = []
    for (doc_id, units), starts in zip(
        sequences, find_repeated_window_starts(sequences, window), strict=True
    ):
        removed_mask = np.zeros(len(units), bool)
        for start in starts:
            removed_mask[start : start + window] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(units)), removed_mask.item)
            if is_removed
        )
        deduped = join_units(
            unit
            for unit, is_removed in zip(units, removed_mask, strict=True)
            if not is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        expected.append((doc_id, len(units), int(removed_mask.sum()), spans, deduped))
    return sort_rows(expected)


def plain(result_df) -> list[tuple]:
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), row.kept) for row in result_df.collect()
    )


def make_corpus_with_repeats() -> list[tuple]:
    rng = random.Random(7)
    passage = generate_text(10, 90)
    original = generate_text(11, 400)
    texts = [
        f"{generate_text(n, rng.randrange(60))} {passage} {generate_text(-n, 9)}"
        for n in range(20, 60)
    ]
    texts += [original] * 12
    texts += [
        original.replace(rng.choice(split_words(original)), "x", 2) for _ in range(12)
    ]
    texts += [
        "a" * 3000,
        "a" * 700,
        "no " * 900,
        "no\t" * 400,
        generate_text(12, 60) * 3,
    ]
    for length in (49, 50, 51):
        shared_words = " ".join(split_words(generate_text(length + 100, length)))
        shared_bytes = str(7**length * 10**9)[:length]
        texts += [
            f"{marker} {shared_words} {marker}{shared_bytes}{marker}" for marker in "@#"
        ]
    ids = rng.sample(range(800), len(texts))
    # Document 803 concatenates adjacent documents; matches must not cross document boundaries.
    prefix = "0123456789" * 3
    suffix = "abcdefghij" * 3
    return [
        *zip(ids, texts),
        (801, prefix),
        (802, suffix),
        (803, prefix + suffix),
        *edge_case_texts(),
    ]


@pytest.mark.parametrize("layout", [PartitionConfig(), FRAGMENTED_LAYOUT])
def test_byte_dedup_matches_brute_force(spark, layout):
    texts = make_corpus_with_repeats()
    sequences = [
        (doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(texts)
    ]
    result_df = remove_repeated_bytes(documents(spark, texts), layout=layout)
    assert plain(result_df) == brute_force_repeats(sequences, 50, bytes)


@pytest.mark.parametrize("layout", [PartitionConfig(), FRAGMENTED_LAYOUT])
def test_word_dedup_matches_brute_force(spark, layout):
    texts = make_corpus_with_repeats()
    sequences = [
        (doc_id, tuple(split_words(text))) for doc_id, text in drop_null_ids(texts)
    ]
    result_df = remove_repeated_words(documents(spark, texts), layout=layout)
    assert plain(result_df) == brute_force_repeats(sequences, 50, " ".join)


def test_sample_document_digests_match_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = brute_force_repeats(
        [(doc["doc_id"], doc["text"].encode()) for doc in docs], 50, bytes
    )
    assert collect_sorted_rows(suffix_array_dedup(spark, small_dir)) == sort_rows(
        (*counts, len(spans), hashlib.sha256(deduped).hexdigest())
        for *counts, spans, deduped in expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_handles_corpora_without_text(spark, remove, texts):
    result_df = remove(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (doc_id, 0) for doc_id, _ in texts
    ]


def test_executed_plan_scans_corpus_once(spark, small_dir):
    result_df = suffix_array_dedup(spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_lcp_array_from_bwt_matches_brute_force(symbols, limit):
    text = np.array([*symbols, 0], np.uint16)
    suffixes = sorted(text[start:].tolist() for start in range(len(text)))
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    actual = build_bounded_lcp_array(text[suffix_array - 1], limit)
    assert actual.tolist() == [min(length, limit) for length in lcp_lengths]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("kind", "separator"), [(SuffixMatcher, ""), (CoverMatcher, " ")]
)
@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("ab", max_size=60))),
    st.integers(1, 24),
)
def test_matchers_find_all_repeats_and_equal_windows_share_an_anchor(
    kind, separator, texts, window
):
    matcher = kind(window)
    units = matcher.units(
        pa.array([separator.join(text) for _, text in texts], pa.string())
    )
    actual = matcher.repeats(units, np.array([doc_id for doc_id, _ in texts], np.int64))
    expected = zip(
        units.bounds[:-1], find_repeated_window_starts(texts, window), strict=True
    )
    assert actual.tolist() == [
        doc_offset + pos for doc_offset, starts in expected for pos in starts
    ]

    joined = "".join(text for _, text in texts)
    anchors = set(matcher.anchors(units))
    offsets_by_window = {}
    for start in range(len(joined) - window + 1):
        anchor_offsets = {
            pos
            for pos in range(window - matcher.anchor_length + 1)
            if start + pos in anchors
        }
        offsets_by_window.setdefault(joined[start : start + window], set()).add(
            frozenset(anchor_offsets)
        )
    assert all(
        a & b
        for offset_sets in offsets_by_window.values()
        for a in offset_sets
        for b in offset_sets
    )
