"""Tests for exact deduplication and its hash index, checked against a dict-based reference."""

import hashlib
from collections import Counter, defaultdict

import pytest

from churnlab.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    sort_rows,
    lower_ascii,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
)

TEXTS = [
    *edge_case_texts(),
    *(
        (
            n,
            (
                generate_text(n % 150, 12).upper()
                if n % 7 == 0
                else generate_text(n % 150, 12)
            ),
        )
        for n in range(200)
    ),
    *((n, "Ein HEIßER Text" if n % 2 else "ein heißer text") for n in range(200, 320)),
]


def group_ids_by_text() -> dict[str, list[int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in drop_null_ids(TEXTS):
        ids_by_text[lower_ascii(text)].append(doc_id)
    return ids_by_text


def expected_rows() -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    )


def test_index_doubles_directory_and_splits_only_overflowing_buckets(spark, tmp_path):
    result_df = find_exact_duplicates(
        documents(spark, TEXTS), str(tmp_path / "index"), keys_per_bucket=11
    )
    assert collect_sorted_rows(result_df) == expected_rows()

    bucket_by_slot = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "index/directory")), "slot", "bucket"
        )
    )
    entries = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "index/buckets")), "bucket", "key"
    )
    global_depth = len(bucket_by_slot).bit_length() - 1
    assert sorted(bucket_by_slot) == list(range(2**global_depth))
    assert len(set(Counter(bucket_by_slot.values()).values())) > 1
    assert all(
        bucket_by_slot[key >> 60 - global_depth] == bucket for bucket, key in entries
    )
    assert max(Counter(bucket for bucket, _ in entries).values()) <= 11


@pytest.mark.parametrize("key_bits", [0, 6])
def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(
    spark, tmp_path, key_bits
):
    result_df = find_exact_duplicates(
        documents(spark, TEXTS), str(tmp_path / "index"), key_bits=key_bits
    )
    assert collect_sorted_rows(result_df) == expected_rows()
    chain_positions = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "index/buckets")), "link"
    )
    assert len(chain_positions) == len(group_ids_by_text()) and max(chain_positions) > (
        1,
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = documents(spark, TEXTS).selectExpr("*", "map('a', 1) AS `un.ordered`")
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [(row.doc_id, lower_ascii(row.text)) for row in deduped_df.collect()]
    assert sort_rows(actual) == sort_rows(
        (max(ids), text) for text, ids in group_ids_by_text().items()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
