"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnlab.llm.corpus import select_texts_with_id
from churnlab.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_words,
    concat_ranges,
    distribute_library,
    slice_by_bytes,
)

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Size limit for the per-process LRU cache of words and their token ids.
MAX_KNOWN_BYTES = 16 * 2**20

_ENCODE_BATCH_SIZE = 128
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?)"))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split off closing punctuation to reduce word cardinality, then apply ``flatten_words``."""
    data, offsets = flatten_bytes(texts)
    punct_idx = np.flatnonzero(_IS_CLOSING_PUNCTUATION[data])
    punct_idx = punct_idx[_IS_LETTER[data[punct_idx - 1]]]
    spaced = to_binary_array(
        np.insert(data, punct_idx, ord(" ")), offsets + punct_idx.searchsorted(offsets)
    )
    return flatten_words(spaced.view(pa.string()))


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when encoding is context-independent.

    This requires a tokenizer that drops whitespace and splits off punctuation, which is checked
    with a probe string. Other tokenizers fall back to encoding whole texts.
    """

    _PROBE = " It's  an\tordinary text,\r\n\nof 42 wörds :\v)\f(a) b; c: d!? e.g. end. "

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._entries(pa.array([], pa.string()))
        per_word_ids = b"".join(
            self._encode(_pretokenize(pa.array([self._PROBE]))[0].to_pylist())
        )
        self._is_separable = [per_word_ids] == self._encode([self._PROBE])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        ids = self._encode(words.to_numpy(zero_copy_only=False).tolist())
        return pa.record_batch({"word": words, "ids": pa.array(ids, pa.binary())})

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache is an Arrow table, a fifth the size of a ``dict``."""
        positions = pc.index_in(self._known["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        recent_entries = [
            self._known.filter(positions.is_valid()),
            self._entries(words.take(miss_idx)),
        ]
        cache = pa.concat_batches(
            [*recent_entries, self._known.filter(positions.is_null())]
        )
        sizes = pc.add(*map(pc.binary_length, cache.columns)).to_numpy()
        self._known = cache[: np.cumsum(sizes).searchsorted(MAX_KNOWN_BYTES)]
        return cache["ids"].take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the text offsets."""
        if self._is_separable:
            words, text_offsets = _pretokenize(texts)
            dict_array = words.dictionary_encode()
            encoded = self._encode_distinct(dict_array.dictionary)
            data, word_offsets = flatten_bytes(encoded.take(dict_array.indices))
            offsets = word_offsets[text_offsets]
        else:
            data, offsets = flatten_bytes(pa.array(self._encode(texts.to_pylist())))
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return _CachingEncoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = concat_ranges(0 * sizes, n_pieces)
    lengths = np.minimum(sizes[doc_idx] - piece_idx * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": to_binary_array(
                ids, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ),
        }
    )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split sequences longer than ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids``, where ``start`` is the token offset within the
    document and ``ids`` is packed as ``TOKEN_DTYPE``. ``tokenizer_path`` points to a ``tokenizers``
    file on the driver; its contents are broadcast to the executors.

    A null or empty text produces one piece containing only ``end_id``. Duplicate input rows produce
    duplicate pieces.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slice_by_bytes(batch["text"]):
                ids, offsets = _get_encoder(definition.value)(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    doc_ids[: len(texts)],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                doc_ids = doc_ids[len(texts) :]

    return select_texts_with_id(docs).mapInArrow(tokenize, _PIECE_SCHEMA)
