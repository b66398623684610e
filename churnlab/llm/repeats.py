"""Corpus-wide substring deduplication: remove text windows that occur in an earlier document.

An index for finding duplicates needs all its text in one task. This module co-locates passages that
could match in shards of bounded size, and delegates the matching to a ``Matcher``:

1. Documents are hash-partitioned into blocks. The matcher selects *anchors* such that any two
   identical windows share one, and ``anchors`` assigns a shard key to those in multiple documents.
2. A *hot* anchor, with too many occurrences for one shard key, is replaced by the full windows that
   contain it. These hot windows are shuffled as short content-defined chunks. The number of
   distinct chunks is bounded, and only one copy of each is needed.
3. The windows around shared anchors are extracted as passages and matched in their assigned shards.
4. The duplicate spans are shuffled back to their blocks and removed from the documents.

Hashes only select candidates for comparison; matching uses the text itself. The corpus is shuffled
once, and all steps reuse that shuffle output.
"""

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from churnlab.llm import anchors
from churnlab.llm.corpus import select_texts_with_id
from churnlab.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    distribute_library,
    to_contiguous_array,
)
from churnlab.llm.units import Units, merge_ranges

# Average and maximum number of windows per chunk when splitting runs of hot windows.
PIECE_WINDOWS = 64
MAX_PIECE_WINDOWS = 256

# Offsets are relative to the start of the block. A passage with null content is a known duplicate.
_PASSAGE_SCHEMA = (
    "shard long, block long, doc_id long, start long, end long, content binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


class Matcher(Protocol):
    """A strategy for finding duplicate windows of ``window`` units."""

    units: type[Units]
    window: int
    anchor_length: int

    def anchors(self, units: Units) -> np.ndarray:
        """Return sorted anchor starts such that identical windows have one at the same offset."""

    def repeats(self, units: Units, doc_ids: np.ndarray) -> np.ndarray:
        """Return sorted starts of the windows that also occur in a text with a lower ``doc_id``."""


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which never affect the result.

    A shard key receives about ``region_bytes`` from each of up to ``crowd`` occurrences.
    """

    block_bytes: int = 4 * 2**20
    region_bytes: int = 2048
    crowd: int = 1000


class _Block:
    """A block's documents, sorted so that their order is deterministic across steps and retries."""

    def __init__(self, docs: pa.Table, matcher: Matcher):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py() if len(docs) else 0
        self.doc_ids = docs["doc_id"].to_numpy()
        self.n_bytes = pc.sum(pc.binary_length(docs["text"]), min_count=0).as_py()
        self.units = matcher.units(docs["text"])


def _spans_to_passages(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert spans to passages with null content, sharded by block id to spread the load."""
    columns = {
        "shard": blocks,
        "block": blocks,
        "doc_id": 0 * blocks,
        "start": starts,
        "end": ends,
    }
    return pa.table(columns | {"content": pa.nulls(len(blocks), pa.binary())})


def _merge_spans(units: Units, spans: pa.Table) -> tuple[np.ndarray, ...]:
    """Merge a block's spans into contiguous ranges; return their starts, ends and text indices."""
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy()
    return merge_ranges(starts, spans["end"].to_numpy(), units.text_of(starts))


def _deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split passages into those from the earliest document with that content, and duplicates."""
    content = to_contiguous_array(passages["content"])
    doc_ids = passages["doc_id"].to_numpy()
    content_ids = content.dictionary_encode(null_encoding="encode").indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_first = pc.and_(
        pa.array(doc_ids == min_doc_ids[content_ids]), content.is_valid()
    )
    duplicates = passages.filter(pc.invert(is_first))
    spans = (duplicates[name].to_numpy() for name in ("block", "start", "end"))
    return passages.filter(is_first), _spans_to_passages(*spans)


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps, each of which processes one block or one shard."""

    matcher: Matcher
    layout: PartitionConfig
    n_blocks: int

    @property
    def n_shards(self) -> int:
        """The number of anchor shards. Hot windows use an equal number, numbered after these."""
        return 2 * self.n_blocks

    def _anchors(self, units: Units) -> np.ndarray:
        return units.within_one_text(
            self.matcher.anchors(units), self.matcher.anchor_length
        )

    def _report(self, block: _Block, starts: np.ndarray, length: int) -> pa.Table:
        units = block.units
        region_units = max(
            1, self.layout.region_bytes * len(units) // max(1, block.n_bytes)
        )
        hashes = units.hashes(starts, length)
        text_ids = units.text_of(starts)
        return anchors.build_anchor_report(
            block.number, hashes, text_ids, starts // region_units, self.n_blocks
        )

    def _homes(
        self, units: Units, starts: np.ndarray, assignments: pa.Table
    ) -> np.ndarray:
        hashes = units.hashes(starts, self.matcher.anchor_length)
        return anchors.lookup_shards(hashes, assignments, self.n_blocks)

    def _around(self, units: Units, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the range of starts of the windows containing each anchor, and its text index."""
        window = self.matcher.window
        text_ids = units.text_of(starts)
        first = np.maximum(
            starts + self.matcher.anchor_length - window, units.bounds[text_ids]
        )
        last = np.minimum(starts, units.bounds[text_ids + 1] - window)
        return first, np.maximum(first, last + 1), text_ids

    def _windows_around(self, units: Units, starts: np.ndarray) -> np.ndarray:
        first, end, _ = merge_ranges(*self._around(units, starts))
        return concat_ranges(first, end - first)

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        block = _Block(docs, self.matcher)
        return self._report(
            block, self._anchors(block.units), self.matcher.anchor_length
        )

    def report_crowded_windows(self, docs: pa.Table, assignments: pa.Table) -> pa.Table:
        block = _Block(docs if len(assignments) else docs[:0], self.matcher)
        starts = self._anchors(block.units)
        shard_keys = self._homes(block.units, starts, assignments)
        hot_windows = self._windows_around(
            block.units, starts[shard_keys == anchors.HOT_HASH]
        )
        return self._report(block, hot_windows, self.matcher.window)

    def _anchor_routes(
        self, units: Units, starts: np.ndarray, shard_keys: np.ndarray
    ) -> tuple:
        """Return ranges of window starts around shared anchors, with text indices and shards."""
        first, end, text_ids = self._around(units, starts)
        # Offset each shard into a disjoint interval so that ranges only merge within a shard.
        shards = shard_keys % self.n_shards
        stride = len(units) + 1
        shifted = (shards * stride + first, shards * stride + end, text_ids, shards)
        order = np.argsort(shifted[0])
        order = order[first[order] < end[order]]
        first, end, text_ids, shards = merge_ranges(
            *(column[order] for column in shifted)
        )
        return first % stride, end % stride, text_ids, shards

    def _window_routes(
        self, units: Units, windows: np.ndarray, assignments: pa.Table
    ) -> tuple:
        """Return chunked ranges of shared hot window starts, with text indices and shards."""
        hashes = units.hashes(windows, self.matcher.window)
        shard_keys = anchors.lookup_shards(hashes, assignments, self.n_blocks)
        chunk_ids = np.cumsum(hashes % PIECE_WINDOWS == 0)[shard_keys >= 0]
        windows = windows[shard_keys >= 0]
        shards = self.n_shards + shard_keys[shard_keys >= 0] % self.n_shards
        group_keys = (units.text_of(windows), shards, chunk_ids)
        first, end, text_ids, shards, _ = merge_ranges(
            windows, windows + 1, *group_keys
        )
        n_parts = -((first - end) // MAX_PIECE_WINDOWS)
        chunk_idx = np.repeat(np.arange(len(first)), n_parts)
        first = first[chunk_idx] + MAX_PIECE_WINDOWS * concat_ranges(
            0 * n_parts, n_parts
        )
        return (
            first,
            np.minimum(first + MAX_PIECE_WINDOWS, end[chunk_idx]),
            text_ids[chunk_idx],
            shards[chunk_idx],
        )

    def cut_passages(self, docs: pa.Table, assignments: pa.Table) -> pa.Table:
        block = _Block(docs if len(assignments) else docs[:0], self.matcher)
        units = block.units
        is_window = pc.field("of_windows")
        starts = self._anchors(units)
        shard_keys = self._homes(units, starts, assignments.filter(~is_window))
        hot_windows = self._windows_around(
            units, starts[shard_keys == anchors.HOT_HASH]
        )
        anchor_routes = self._anchor_routes(
            units, starts[shard_keys >= 0], shard_keys[shard_keys >= 0]
        )
        window_routes = self._window_routes(
            units, hot_windows, assignments.filter(is_window)
        )
        starts, end, text_ids, shards = map(
            np.concatenate, zip(anchor_routes, window_routes, strict=True)
        )
        lengths = end - starts + self.matcher.window - 1
        passages = {
            "shard": shards,
            "block": np.full(len(starts), block.number),
            "doc_id": block.doc_ids[text_ids],
            "start": starts,
            "end": starts + lengths,
            "content": units.assemble(
                concat_ranges(starts, lengths), lengths_to_offsets(lengths)
            ),
        }
        distinct, duplicates = _deduplicate_passages(pa.table(passages))
        starts, ends, _ = _merge_spans(units, duplicates)
        return pa.concat_tables(
            [distinct, _spans_to_passages(0 * starts + block.number, starts, ends)]
        )

    def first_stop(self, passages: pa.Table) -> pa.Table:
        """Run the first stage: match an anchor shard, or pre-deduplicate hot-window passages."""
        if passages["stop"][0].as_py() < 0:
            return pa.concat_tables(
                _deduplicate_passages(passages.drop_columns("stop"))
            )
        return self.match_shard(passages.drop_columns("stop"))

    def match_shard(self, passages: pa.Table) -> pa.Table:
        distinct, duplicates = _deduplicate_passages(passages)
        units = self.matcher.units(distinct["content"])
        matches = self.matcher.repeats(units, distinct["doc_id"].to_numpy())
        starts, ends, passage_idx = merge_ranges(
            matches, matches + self.matcher.window, units.text_of(matches)
        )
        blocks, passage_starts = (
            distinct[name].to_numpy()[passage_idx] for name in ("block", "start")
        )
        shift = passage_starts - units.bounds[passage_idx]
        return pa.concat_tables(
            [duplicates, _spans_to_passages(blocks, starts + shift, ends + shift)]
        )

    def remove_spans(self, docs: pa.Table, spans: pa.Table) -> pa.Table:
        block = _Block(docs, self.matcher)
        units = block.units
        starts, ends, text_ids = _merge_spans(units, spans)
        span_offsets = np.searchsorted(text_ids, np.arange(len(docs) + 1))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(units)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        relative_spans = [
            starts - units.bounds[text_ids],
            ends - units.bounds[text_ids],
        ]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_units": np.diff(units.bounds),
                "n_removed": np.diff(cumulative_removed),
                "spans": pa.ListArray.from_arrays(
                    span_offsets,
                    pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
                ),
                "kept": units.assemble(keep_mask, units.bounds - cumulative_removed),
            }
        )


def _find_repeats(passages: DataFrame, steps: _DedupSteps) -> DataFrame:
    """Find the duplicate spans in all passages.

    Every block may emit the same hot-window passage. To limit skew, these are first deduplicated
    within groups of blocks, so no group or shard gets more than about ``sqrt(n_blocks)`` copies.
    """
    salted_key = xxhash64("content", col("block") % math.isqrt(steps.n_blocks))
    pre_dedup_key = when(
        col("shard") >= steps.n_shards, -1 - pmod(salted_key, steps.n_shards)
    )
    grouped = passages.withColumn("stop", coalesce(pre_dedup_key, "shard")).groupBy(
        "stop"
    )
    partial_results = grouped.applyInArrow(
        lambda rows: steps.first_stop(rows), _PASSAGE_SCHEMA
    )
    spans = partial_results.groupBy("shard").applyInArrow(
        lambda rows: steps.match_shard(rows), _PASSAGE_SCHEMA
    )
    return spans.select("block", "start", "end")


def remove_repeats(
    docs: DataFrame, matcher: Matcher, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every window that also occurs in an earlier document.

    Returns ``doc_id, n_units, n_removed``, the maximal removed ``spans``, and the remaining text as
    ``kept`` for each row.
    """
    distribute_library(docs.sparkSession)
    texts = select_texts_with_id(docs)
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / config.block_bytes))
    steps = _DedupSteps(matcher, config, n_blocks)
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), n_blocks)).groupBy(
        "block"
    )

    def apply_per_block(step, other_df: DataFrame, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(lambda docs, rows: step(docs, rows), schema)

    anchor_reports = blocks.applyInArrow(
        lambda docs: steps.report_anchors(docs), anchors.REPORT_SCHEMA
    )
    hot_anchors = anchors.assign_shards(anchor_reports, config.crowd, only_crowded=True)
    window_reports = apply_per_block(
        steps.report_crowded_windows, hot_anchors, anchors.REPORT_SCHEMA
    )
    anchor_assignments = anchors.assign_shards(anchor_reports, config.crowd).withColumn(
        "of_windows", lit(False)
    )
    window_assignments = anchors.assign_shards(window_reports).withColumn(
        "of_windows", lit(True)
    )
    passages = apply_per_block(
        steps.cut_passages,
        anchor_assignments.union(window_assignments),
        _PASSAGE_SCHEMA,
    )
    return apply_per_block(
        steps.remove_spans, _find_repeats(passages, steps), _RESULT_SCHEMA
    )
