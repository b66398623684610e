"""Tests for tokenization and sequence packing, checked against the tokenizer and simple bounds."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnlab.llm import tokens
from churnlab.llm.configurations import (
    solve_bounded_knapsack,
    best_fit_decreasing,
    plan_sequences,
    solve_fractional_cover,
)
from churnlab.llm.packing import assemble_sequences, pack_pieces
from churnlab.llm.queries import TOKENIZER_FILE, packing_report
from churnlab.llm.tokens import tokenize_pieces
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    sort_rows,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

TEXTS = [
    *edge_case_texts(),
    (1, "It's <|endoftext|> ΟΔΟΣ é ́x 's 1234 !!'ll　end"),
    *((100 + n, generate_text(n, 37 * n % 900)) for n in range(60)),
    *((200 + n, "a " * n) for n in (4094, 4095, 4096)),
]


def vocabulary_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in drop_null_ids(TEXTS):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return sort_rows(pieces)


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    pieces_df = tokenize_pieces(
        documents(spark, TEXTS), vocabulary_path(name), 512, end_id=1
    )
    assert collect_sorted_rows(pieces_df) == expected_pieces(vocabulary_path(name), 512)


def test_report_packs_all_pieces_with_near_optimal_sequence_count(spark):
    packed_rows = packing_report(documents(spark, TEXTS)).collect()
    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(vocabulary_path(), 4096)
    ]
    assert sort_rows(tuple(row[:5]) for row in packed_rows) == sort_rows(expected)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert count_gapless_sequences(packed_rows, 4096) <= lower_bound + 1


def test_pieces_round_trip_through_assembled_sequences(spark):
    pieces_df = tokenize_pieces(
        documents(spark, TEXTS), vocabulary_path(), 512, end_id=1
    )
    actual = [
        (doc_id, piece, sequence.ids[4 * offset : 4 * (offset + length)])
        for sequence in assemble_sequences(pack_pieces(pieces_df, 512)).collect()
        for offset, length, doc_id, piece in sequence.pieces
    ]
    expected = expected_pieces(vocabulary_path(), 512)
    assert sort_rows(actual) == sort_rows(
        (doc_id, piece, token_ids) for doc_id, piece, *_, token_ids in expected
    )


def test_packs_skewed_lengths_with_duplicate_rows(spark):
    rows = [(n // 2, 0, 25 if n % 3 else 50) for n in range(3000)]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, piece int, length long")
    )
    packed_rows = pack_pieces(pieces_df, 100).collect()
    assert sort_rows(tuple(row[:3]) for row in packed_rows) == sort_rows(rows)
    assert count_gapless_sequences(packed_rows, 100) == 1000


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(spark, length):
    pieces_df = create_local_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        pack_pieces(pieces_df, 100)


def test_empty_input_returns_no_rows(spark):
    assert packing_report(documents(spark, [])).isEmpty()


def test_linear_program_beats_best_fit_on_known_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert best_fit_decreasing(demand, {}).total() == 11 * 10**9
    assert sum(solve_fractional_cover(demand).values()) == pytest.approx(9 * 10**9)
    assert plan_sequences(demand).total() == 9 * 10**9


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**11 + 1]), min_size=1, max_size=40)
)
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    packed_counts = Counter()
    plan = plan_sequences(demand)
    for configuration, n_sequences in plan.items():
        assert (
            0 < sum(length * copies for length, copies in configuration) <= len(counts)
        )
        for length, copies in configuration:
            packed_counts[length] += copies * n_sequences
    assert packed_counts == Counter(dict(enumerate(demand)))
    assert plan.total() <= best_fit_decreasing(demand, {}).total()


def test_plan_matches_best_fit_when_lp_rounding_is_worse():
    demand = np.array([0, 1, 7, 100, 0, 7, 100, 1])
    assert (
        plan_sequences(demand).total() == best_fit_decreasing(demand, {}).total() == 158
    )


@pytest.mark.parametrize("n_pieces", [300, 30_000, 3_000_000])
def test_plan_for_lognormal_lengths_is_within_one_of_lower_bound(n_pieces):
    lengths = np.random.default_rng(0).lognormal(4.5, 1, n_pieces).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513)
    assert plan_sequences(demand).total() <= math.ceil(lengths.sum() / 512) + 1


def test_bounded_knapsack_matches_brute_force():
    rng = random.Random(2)
    for capacity in range(40):
        items = [
            (size, rng.random(), rng.randrange(5))
            for size in rng.sample(range(1, 15), 4)
        ]
        sizes, prices, max_counts = zip(*items, strict=True)
        feasible = (
            n
            for n in product(*(range(n + 1) for n in max_counts))
            if np.dot(n, sizes) <= capacity
        )
        solution = solve_bounded_knapsack(items, capacity)
        value = sum(solution[size] * price for size, price, _ in items)
        assert value == pytest.approx(max(np.dot(n, prices) for n in feasible))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 2000)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    encode = tokens._CachingEncoder(tokenizer.to_str())
    for text in (
        "",
        generate_text(1, 500),
        generate_text(2, 500),
        "",
        generate_text(1, 500),
        "x,y. z.'s a)b w!!",
    ):
        token_ids, _ = encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
