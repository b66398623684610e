"""Byte-level substring deduplication across documents, using suffix arrays and their BWTs.

Suffixes that start with the same window are adjacent in the suffix array. The boundaries of these
runs are computed from the Burrows-Wheeler transform (BWT) with the breadth-first interval expansion
of Beller, Gog, Ohlebusch and Schnattinger (2013), truncated at the window length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from churnlab.llm.repeats import PartitionConfig, remove_repeats
from churnlab.llm.tasks import is_run_start, concat_ranges
from churnlab.llm.units import HASH_MULTIPLIER, Bytes

MIN_BYTES = 50

# Windows processed at a time during anchor selection, sized to keep the arrays in the CPU cache.
_TILE_SIZE = 2**15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Symbols must be below 512 and end with a unique 0 sentinel.
    """
    n, prefix_length = len(symbols), 7
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys = keys << 9 | padded[offset : offset + n]
    suffixes = np.arange(n)
    tied_idx = np.arange(n)
    rank = np.empty(n, np.int64)
    while len(tied_idx):
        order = np.argsort(keys)
        starts = suffixes[tied_idx] = suffixes[tied_idx][order]
        is_group_start = is_run_start(keys[order])
        group_ranks = rank[starts] = np.maximum.accumulate(tied_idx * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_idx = tied_idx[is_tied]
        keys = group_ranks[is_tied] * n + rank[starts[is_tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from a BWT, capping values at ``limit``.

    Suffixes that share a prefix form an interval. Backward extension by each BWT symbol in that
    interval gives the intervals for the next prefix length. An interval with a previously unseen
    end position determines the LCP value at that position, and only those intervals are extended
    further.
    """
    n = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_group_start = is_run_start(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, n), np.int32)
    lf_mapping[order] = np.arange(n)
    prev_occurrence[order] = np.where(is_group_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_group_start, -1), n, np.roll(order, -1)
    )

    lcp = np.full(n + 1, limit, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for length in range(limit):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # A symbol's first and last occurrence in an interval bound that interval's extension.
        first = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last = rows[next_occurrence[rows] >= np.repeat(ends, sizes)]
        starts = np.sort(lf_mapping[first])
        ends = np.sort(lf_mapping[last]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:n]


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds duplicate byte windows. Sharding uses minimizers, which depend only on content."""

    window: int
    units = Bytes

    @property
    def anchor_length(self) -> int:
        """Anchor size: long enough to make chance matches rare, short enough for windows to share."""
        return max(1, self.window * 3 // 5)

    def anchors(self, units: Bytes) -> np.ndarray:
        """Return each window's minimizers: the anchor positions with the lowest prefix hash."""
        n_candidates = self.window - self.anchor_length + 1
        prefixes = units.packed(min(self.anchor_length, 8))
        is_anchor = np.zeros(len(units), bool)
        for start in range(0, len(units) - self.window + 1, _TILE_SIZE):
            tile = slice(start, start + _TILE_SIZE + n_candidates - 1)
            hashes = (prefixes[tile] * HASH_MULTIPLIER >> np.uint64(32)).astype(
                np.uint32
            )
            min_hashes = np.pad(
                _sliding_extreme(np.minimum, hashes, n_candidates), n_candidates - 1
            )
            is_anchor[tile] |= hashes == _sliding_extreme(
                np.maximum, min_hashes, n_candidates
            )
        return np.flatnonzero(is_anchor)

    def repeats(self, units: Bytes, doc_ids: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that also occur in a document with a smaller id."""
        symbols = np.append(units.symbols + np.uint16(1), np.uint16(0))
        suffixes = build_suffix_array(symbols)
        run_ids = np.cumsum(
            build_bounded_lcp_array(symbols[suffixes - 1], self.window) < self.window
        )

        sizes = np.append(np.diff(units.bounds), 1)
        text_idx = np.repeat(np.arange(len(sizes)), sizes)[suffixes]
        in_bounds = suffixes + self.window <= np.append(units.bounds[1:], 0)[text_idx]
        starts = suffixes[in_bounds]
        run_ids = run_ids[in_bounds]
        window_doc_ids = doc_ids[text_idx[in_bounds]]
        min_doc_ids = np.full(len(suffixes) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, run_ids, window_doc_ids)
        return np.sort(starts[window_doc_ids > min_doc_ids[run_ids]])


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove substrings of ``min_bytes`` bytes from ``text`` that occur under a smaller ``doc_id``.

    Returns ``doc_id, n_bytes, n_removed, spans, kept`` for every row. ``spans`` holds the maximal
    removed UTF-8 byte ranges. ``kept`` is binary because a removal may split a multibyte character.
    Substrings are matched against the original input and never cross document boundaries.

    Nothing is removed from null or empty texts, or from texts shorter than ``min_bytes``. Repeats
    within a single text are ignored. Rows with the same id are returned separately and are not
    deduplicated against each other.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    result = remove_repeats(docs, SuffixMatcher(min_bytes), layout)
    return result.withColumnRenamed("n_units", "n_bytes")
