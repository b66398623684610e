"""Language-independent byte, word and line features for whole texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlab.llm.tasks import (
    flatten_bytes,
    flatten_words,
    is_run_start,
    splitmix64,
    slice_by_bytes,
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15
SHORT_LINE_BYTES = 30

# Byte categories whose proportions are used as features. Unlisted bytes are control characters.
BYTE_KINDS = {
    "control": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_feed": b"\n",
    "full_stop": b".",
    "punctuation": b",;:'\"()-",
    "exclamation": b"!?",
    "markup": b"<>[]{}|/\\=_`",
    "symbol": b"#$%&*+@^~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "bytes",
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
)

_KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(BYTE_KINDS.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


class _TextItems:
    """Groups flattened words or lines by text, given the per-text item ``counts``."""

    def __init__(self, counts: np.ndarray):
        self.owner = np.repeat(np.arange(len(counts)), counts)
        self.divisor = np.maximum(counts, 1)

    def mean(
        self, values: np.ndarray, text_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` by text and divide by each text's item count."""
        text_idx = self.owner if text_idx is None else text_idx
        return np.bincount(text_idx, values, len(self.divisor)) / self.divisor


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count for each distinct (text, 32-bit code) pair."""
    pairs = np.sort(text_idx << 32 | codes.astype(np.uint32))
    starts = np.flatnonzero(is_run_start(pairs))
    return pairs[starts] >> 32, np.diff(starts, append=len(pairs))


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    sizes, n_kinds = np.diff(offsets), len(BYTE_KINDS)
    bins = np.repeat(np.arange(len(texts)) * n_kinds, sizes)
    bins += _KIND_OF_BYTE[data]
    counts = np.bincount(bins, minlength=len(texts) * n_kinds).reshape(-1, n_kinds)
    shares = counts.T / np.maximum(sizes, 1)
    return {"bytes": sizes} | {
        f"{kind}_share": shares[i] for i, kind in enumerate(BYTE_KINDS)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = flatten_words(texts)
    by_text = _TextItems(np.diff(offsets))
    sizes = pc.binary_length(words).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy()
    text_idx, word_counts = _count_codes_per_text(by_text.owner, codes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_idx, word_counts - 1)

    hashes = splitmix64(codes)
    in_same_text = by_text.owner[:-2] == by_text.owner[2:]
    trigrams = hashes[:-2] + np.uint64(3) * hashes[1:-1] + np.uint64(9) * hashes[2:]
    trigram_text_idx, trigram_counts = _count_codes_per_text(
        by_text.owner[2:][in_same_text], trigrams[in_same_text]
    )
    return {
        "mean_word_bytes": by_text.mean(sizes),
        "short_word_share": by_text.mean(sizes <= SHORT_WORD_BYTES),
        "long_word_share": by_text.mean(sizes >= LONG_WORD_BYTES),
        "distinct_word_share": by_text.mean(word_counts > 0, text_idx),
        "top_word_share": max_repeats / by_text.divisor,
        "repeated_trigram_share": by_text.mean(trigram_counts - 1, trigram_text_idx),
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    by_text = _TextItems(line_lists.value_lengths().to_numpy())
    lines = line_lists.flatten()
    last_byte = pc.binary_slice(lines.cast(pa.binary()), -1)
    has_end_punctuation = pc.is_in(last_byte, pa.array([b".", b"!", b"?", b'"']))
    text_idx, line_counts = _count_codes_per_text(
        by_text.owner, lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "short_line_share": by_text.mean(
            pc.binary_length(lines).to_numpy() <= SHORT_LINE_BYTES
        ),
        "finished_line_share": by_text.mean(
            has_end_punctuation.to_numpy(zero_copy_only=False)
        ),
        "repeated_line_share": by_text.mean(line_counts - 1, text_idx),
    }


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of finite ``FEATURES`` per non-null text. A zero denominator gives 0."""
    matrices = [np.empty((0, len(FEATURES)))]
    for chunk in slice_by_bytes(texts):
        features = _byte_features(chunk) | _word_features(chunk) | _line_features(chunk)
        matrices.append(np.column_stack([features[name] for name in FEATURES]))
    return np.concatenate(matrices)
