"""Texts flattened into a single array of bytes or words for vectorized matching."""

from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from churnlab.llm.tasks import to_binary_array, flatten_bytes, flatten_words, splitmix64

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Units(ABC):
    """Flattened text units, where text ``i`` spans positions ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, bounds: np.ndarray):
        self.bounds = bounds

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. Positions must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def within_one_text(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Filter ascending ``starts`` to windows of ``length`` units that fit within one text."""
        return starts[starts + length <= self.bounds[1:][self.text_of(starts)]]

    @abstractmethod
    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a uint64 hash of ``length`` units from each start, deterministic across tasks."""

    @abstractmethod
    def assemble(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build binary texts from units selected by mask or by index, split at ``offsets``."""


def _combine_hashes(
    values: np.ndarray, starts: np.ndarray, offsets: list[int]
) -> np.ndarray:
    state = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        state ^= values[offset:][starts]
        state *= HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return splitmix64(state)


class Bytes(Units):
    """The bytes of UTF-8 or binary texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.symbols, offsets = flatten_bytes(texts)
        super().__init__(offsets)

    def packed(self, width: int) -> np.ndarray:
        """Pack the ``width`` bytes (at most eight) starting at each position into an integer."""
        padded = np.concatenate([self.symbols, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self), "<u8", padded, strides=(1,))
        return values if width == 8 else values & np.uint64(256**width - 1)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        width = min(length, 8)
        return _combine_hashes(
            self.packed(width), starts, [*range(0, length - width, 8), length - width]
        )

    def assemble(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return to_binary_array(self.symbols[selection], offsets)


class Words(Units):
    """The words of UTF-8 texts. Reassembled texts join words with a single space."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._words, offsets = flatten_words(texts.cast(pa.string(), safe=False))
        super().__init__(offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self._words.cast(pa.binary()).dictionary_encode()

    @property
    def symbols(self) -> np.ndarray:
        """The dictionary index of each word; indices are equal iff the words match."""
        return self._coded.indices.to_numpy()

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        vocabulary = self._coded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.symbols
        ]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return _combine_hashes(self._word_hashes, starts, list(range(length)))

    def assemble(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        select_words = (
            self._words.filter if selection.dtype == bool else self._words.take
        )
        word_lists = pa.ListArray.from_arrays(offsets, select_words(selection))
        return pc.binary_join(word_lists, " ").cast(pa.binary())


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges that match on all ``keys``.

    Returns the starts, ends and keys of the merged ranges. Input must be sorted by start, and
    ranges with different keys must not overlap.
    """
    max_ends = np.maximum.accumulate(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return (
        starts[is_start],
        max_ends[np.roll(is_start, -1)],
        *(key[is_start] for key in keys),
    )
