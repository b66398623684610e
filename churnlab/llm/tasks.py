"""Utilities for processing Arrow batches and NumPy arrays inside Spark's Python tasks."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import churnlab
from churnlab.sources.files import Folder
from churnlab.workspace import get_shared_root

# Vectorized code uses tens of bytes per byte of text, so process batches in slices of this size.
SLICE_BYTES = 4 * 2**20

_contexts_with_library = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    context = spark.sparkContext
    package = Path(churnlab.__file__).parent
    # A package imported from an archive was already distributed with ``--py-files``.
    if context in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_shared_root(spark))
    name = f"churnlab-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(context)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def slice_by_bytes(
    rows: pa.Array | pa.RecordBatch, sizes: np.ndarray | None = None
) -> Iterator:
    """Yield consecutive slices of up to ``SLICE_BYTES``. An oversized row gets its own slice.

    ``sizes`` gives the size of each row in bytes. If it is omitted, rows must be non-null texts.
    """
    end_offsets = np.cumsum(
        pc.binary_length(rows) if sizes is None else sizes, dtype=np.int64
    )
    start = 0
    while start < len(rows):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + SLICE_BYTES, side="right")),
        )
        yield rows[start:stop]
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        start = stop


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = to_contiguous_array(texts.cast(pa.large_binary()))
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the words of non-null texts as a flat array, with ``len(texts) + 1`` text offsets."""
    word_lists = pc.ascii_split_whitespace(to_contiguous_array(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with the SplitMix64 finalizer."""
    state = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))
