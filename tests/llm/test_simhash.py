"""Tests for SimHash, BK-trees and connected components, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from churnlab.llm import simhash
from churnlab.llm.bk_trees import build_forest, search_forest
from churnlab.llm.components import with_components
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    sort_rows,
    min_reachable_ids,
    lower_ascii,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(
    ids: list[int], fingerprints: list[int], radius: int = 4
) -> list[int]:
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return min_reachable_ids(ids, edges)


def random_walk_fingerprints(n_walks: int, n_steps: int) -> list[int]:
    """Generate fingerprints by flipping 1-6 bits per step, so many pairs are near the Hamming radius."""
    rng, fingerprints = random.Random(3), []
    for _ in range(n_walks):
        walk = [rng.getrandbits(64)]
        for _ in range(n_steps):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            walk.append(rng.choice(walk) ^ flip_mask)
        fingerprints += walk
    return fingerprints


def make_near_duplicates() -> list[tuple]:
    variants = [
        (10 + n, f"{generate_text(n % 3 + 50, 900)} {generate_text(n, n)}")
        for n in range(30)
    ]
    return [
        *variants,
        (60, "a b c d"),
        (61, "A  b\nc d"),
        (62, "a b c d e"),
        *edge_case_texts(),
    ]


def test_duplicate_groups_match_brute_force(spark):
    ids, texts = zip(*drop_null_ids(make_near_duplicates()), strict=True)
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        expected_components(ids, fingerprints),
        strict=True,
    )
    assert collect_sorted_rows(
        simhash.find_simhash_duplicates(documents(spark, make_near_duplicates()))
    ) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    ids, texts = zip(*drop_null_ids(make_near_duplicates()), strict=True)
    docs_df = documents(spark, make_near_duplicates())
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    canonical_ids = set(expected_components(ids, list(map(fingerprint, texts))))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(canonical_ids)


@pytest.mark.parametrize("broadcast", [True, False])
def test_shard_splitting_preserves_components(spark, monkeypatch, broadcast):
    monkeypatch.setattr(simhash, "fits_broadcast", lambda _: broadcast)
    fingerprints = random_walk_fingerprints(3, 200)
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    fingerprints_df = create_local_df(spark, rows, "doc_id long, bits long")
    components_df = simhash.hamming_components(fingerprints_df, 4, nodes_per_shard=16)
    expected = enumerate(
        expected_components(list(range(len(fingerprints))), fingerprints)
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.unique(np.array(random_walk_fingerprints(4, 200), np.uint64))
    tree_ids = np.arange(len(fingerprints)) % 2
    forest = build_forest(tree_ids, fingerprints)
    children = forest[forest["parent"] != np.arange(len(forest))]
    assert len(np.unique(children[["parent", "distance"]])) == len(children)

    matches = np.zeros((len(fingerprints), len(forest)), bool)
    for probes, nodes in search_forest(forest, tree_ids, fingerprints, radius):
        matches[probes, nodes] = True
    within_radius = (
        np.bitwise_count(fingerprints[:, None] ^ forest["fingerprint"]) <= radius
    )
    assert (matches == within_radius & (tree_ids[:, None] == forest["tree"])).all()


@pytest.mark.parametrize("n_fingerprints", [0, 10**8, 10**10, 10**13])
def test_four_bit_flips_leave_at_least_one_masked_key_unchanged(n_fingerprints):
    masks = simhash.key_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_connected_components_merge_across_partitions(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(200, leaf) for leaf in range(120, 200)]
    edges_df = create_local_df(
        spark, [*chain, *star, *star, (7, 7)], "first long, second long"
    )
    nodes_df = create_local_df(
        spark, [(n, -n) for n in range(210)], "node long, first_id long"
    )
    expected = enumerate(min_reachable_ids([-n for n in range(210)], chain + star))
    components_df = with_components(nodes_df, edges_df, links_per_task=30)
    assert collect_sorted_rows(components_df, "node", "component_id") == sort_rows(
        expected
    )


def test_repeated_doc_id_keeps_unique_text_and_drops_duplicates(spark):
    shared_text = "a " + generate_text(1, 200)
    unique_text = "z " + generate_text(2, 200)
    texts = [
        (1, shared_text),
        (2, shared_text),
        (2, unique_text),
        (2, unique_text),
        (3, None),
        (3, shared_text),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, shared_text),
        (2, unique_text),
        (3, None),
    ]
