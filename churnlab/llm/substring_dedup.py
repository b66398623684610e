"""Word-level substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every residue modulo its
period. For any two positions, some offset smaller than the period therefore moves both onto cover
positions. Only the shorter windows at those positions are hashed, yet any two equal windows share
an aligned anchor. Matches are found by extending equal anchors to the left and right.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnlab.llm.repeats import PartitionConfig, remove_repeats
from churnlab.llm.units import Words

MIN_WORDS = 50

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


class _CommonExtensionIndex:
    """Common prefix lengths of word sequences, computed by sorting to avoid comparing all pairs."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}")[:, 0])
        matches = rows[order] == np.roll(rows[order], 1, axis=0)
        self._agreed = np.where(
            matches.all(axis=1), rows.shape[1], matches.argmin(axis=1)
        )
        self._place = np.argsort(order)

    def classes(self, n_words: int) -> np.ndarray:
        """Return a class id per row; ids are equal iff the first ``n_words`` words match."""
        return np.cumsum(self._agreed < n_words)[self._place]


@dataclass(frozen=True)
class CoverMatcher:
    """Finds duplicate word windows using difference-cover anchors."""

    window: int
    units = Words

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of the window, to stay selective."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) <= 2 * self.window
        )

    @property
    def anchor_length(self) -> int:
        """The window length minus the maximum alignment offset."""
        return self.window - self.period + 1

    def anchors(self, units: Words) -> np.ndarray:
        """Return the word positions that belong to the difference cover."""
        period_starts = np.arange(0, len(units), self.period)
        positions = np.add.outer(period_starts, DIFFERENCE_COVERS[self.period]).ravel()
        return positions[positions < len(units)]

    def repeats(self, units: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that also occur in a document with a smaller id.

        Extends each anchor to every window around it, then compares ids within equivalence classes.
        """
        anchors = units.within_one_text(self.anchors(units), self.anchor_length)
        text_idx = units.text_of(anchors)
        padded = np.pad(units.symbols, (self.period, self.window))
        contexts = sliding_window_view(padded, self.period + self.window)[anchors]
        left_index = _CommonExtensionIndex(contexts[:, self.period - 1 :: -1])
        right_index = _CommonExtensionIndex(contexts[:, self.period :])

        is_repeat = np.zeros(len(units), bool)
        max_left = anchors - units.bounds[text_idx]
        max_right = units.bounds[text_idx + 1] - anchors
        for left in range(self.period):
            right = self.window - left
            valid_idx = np.flatnonzero((max_left >= left) & (max_right >= right))
            keys = left_index.classes(left) << 32 | right_index.classes(right)
            class_ids = np.unique(keys[valid_idx], return_inverse=True)[1]
            window_doc_ids = doc_ids[text_idx[valid_idx]]
            min_doc_ids = np.full(len(valid_idx), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, class_ids, window_doc_ids)
            is_repeat[
                anchors[valid_idx[window_doc_ids > min_doc_ids[class_ids]]] - left
            ] = True
        return np.flatnonzero(is_repeat)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove sequences of ``min_words`` words from ``text`` that occur under a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, spans, kept`` for every row. ``spans`` holds the maximal
    removed word ranges, and ``kept`` holds the remaining words joined by spaces. Words are compared
    exactly, ignoring the whitespace between them, and are matched against the original input.

    Nothing is removed from null or empty texts, or from texts shorter than ``min_words``. Repeats
    within a single text are ignored. Rows with the same id are returned separately and are not
    deduplicated against each other.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    result = remove_repeats(docs, CoverMatcher(min_words), layout)
    decoded = result.withColumn("kept", col("kept").cast("string"))
    return decoded.withColumnRenamed("n_units", "n_words")
