"""Find anchors (hashed text spans) that occur in multiple documents and assign them to shards.

Each block of documents reports every distinct hash once, partitioned into buckets by hash. Each
bucket assigns a shard (the ``homes`` column) only to hashes shared by multiple documents. The shard
id is derived from the text region of one occurrence, so adjacent anchors in a repeated passage
usually get the same shard and the passage can be shuffled as a single span.

Reports and assignments are packed into one row per block and bucket, at eight bytes per hash.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlab.llm.tasks import to_binary_array, flatten_bytes, is_run_start, splitmix64

# Sentinel assignments. Real shard ids are never negative.
UNIQUE = -1
HOT_HASH = -2

REPORT_SCHEMA = "block long, bucket long, checks binary, regions binary, counts binary"
ASSIGNMENT_SCHEMA = "block long, bucket long, checks binary, homes binary"

_PACKED_DTYPES = {"checks": "<u4", "regions": "<u2", "counts": "<i2", "homes": "<i4"}
_REGIONS_PER_BLOCK = 2**16
_MAX_COUNT = 2**15 - 1


def _truncate_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce hashes to a bucket and a 32-bit checksum. Collisions add work but lose no matches."""
    buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _region_priority(blocks: np.ndarray | int, regions: np.ndarray) -> np.ndarray:
    """Return pseudorandom corpus-wide region priorities. A hash's lowest one sets its shard."""
    return splitmix64(blocks * _REGIONS_PER_BLOCK + regions.astype(np.int64))


def _pack(blocks: np.ndarray, keys: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one row."""
    starts = np.flatnonzero(is_run_start(blocks, keys >> 32))
    columns = {"block": blocks[starts], "bucket": keys[starts] >> 32}
    for name, values in {"checks": keys, **fields}.items():
        values = values.astype(_PACKED_DTYPES[name])
        columns[name] = to_binary_array(
            values, np.append(starts, len(keys)) * values.itemsize
        )
    return pa.table(columns)


def _unpack(table: pa.Table, *fields: str) -> tuple[np.ndarray, ...]:
    """Unpack rows into flat arrays of blocks, keys and the requested fields."""
    checksums, offsets = flatten_bytes(table["checks"])
    blocks, buckets = (
        np.repeat(table[name].to_numpy(), np.diff(offsets) // 4)
        for name in ("block", "bucket")
    )
    values = (
        flatten_bytes(table[name])[0].view(_PACKED_DTYPES[name]) for name in fields
    )
    return blocks, buckets << 32 | checksums.view(_PACKED_DTYPES["checks"]), *values


def build_anchor_report(
    block: int,
    hashes: np.ndarray,
    text_ids: np.ndarray,
    regions: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Build a block's ``REPORT_SCHEMA`` rows from the hash, text id and region of each anchor.

    A hash's count is negative if all its occurrences in the block are in the same text.
    """
    keys = _truncate_hashes(hashes, n_buckets)
    order = np.argsort(keys)
    keys = keys[order]
    text_ids = text_ids[order]
    regions = regions[order] % _REGIONS_PER_BLOCK
    is_start = is_run_start(keys)
    starts = np.flatnonzero(is_start)
    duplicates = np.flatnonzero(~is_start)
    duplicate_runs = duplicates - np.arange(1, len(duplicates) + 1)

    counts = -np.minimum(np.diff(starts, append=len(keys)), _MAX_COUNT)
    multi_text_runs = duplicate_runs[text_ids[duplicates] != text_ids[duplicates - 1]]
    counts[multi_text_runs] = np.abs(counts[multi_text_runs])

    ranked_regions = np.argsort(
        _region_priority(block, np.arange(regions.max(initial=0) + 1))
    )
    region_rank = np.argsort(ranked_regions)
    min_rank = region_rank[regions[starts]]
    np.minimum.at(min_rank, duplicate_runs, region_rank[regions[duplicates]])
    blocks = np.full(len(starts), block)
    return _pack(blocks, keys[starts], regions=ranked_regions[min_rank], counts=counts)


def assign_shards(
    reports: DataFrame, hot_threshold: float = np.inf, only_crowded: bool = False
) -> DataFrame:
    """Assign each shared hash a shard, or ``HOT_HASH`` if its count exceeds ``hot_threshold``.

    Returns ``ASSIGNMENT_SCHEMA`` rows, restricted to hot hashes if ``only_crowded`` is set.
    """

    def assign_bucket_shards(table: pa.Table) -> pa.Table:
        blocks, keys, regions, counts = _unpack(table, "regions", "counts")
        # Sorting packed (checksum, index) values is faster than argsort.
        indexed_keys = np.sort(keys << 32 | np.arange(len(keys)))
        indices = indexed_keys & 0xFFFFFFFF
        is_start = is_run_start(indexed_keys >> 32)
        is_shared = ~(is_start & np.roll(is_start, -1)) | (counts[indices] > 0)
        indices = indices[is_shared]
        is_start = is_start[is_shared]

        starts = np.flatnonzero(is_start)
        total_counts = np.add.reduceat(np.abs(counts[indices], dtype=np.int64), starts)
        min_priority = np.minimum.reduceat(
            _region_priority(blocks[indices], regions[indices]), starts
        )
        shards = np.where(
            total_counts > hot_threshold,
            HOT_HASH,
            min_priority.astype(np.int64) & 0x7FFFFFFF,
        )
        shards = shards[np.cumsum(is_start) - 1]
        # Sort by shard within each block so the packed rows compress well.
        order = np.argsort(blocks[indices] << 32 | shards - HOT_HASH)
        if only_crowded:
            order = order[shards[order] == HOT_HASH]
        return _pack(blocks[indices[order]], keys[indices[order]], homes=shards[order])

    return reports.groupBy("bucket").applyInArrow(
        assign_bucket_shards, ASSIGNMENT_SCHEMA
    )


def lookup_shards(
    hashes: np.ndarray, assignments: pa.Table, n_buckets: int
) -> np.ndarray:
    """Look up each hash in a block's ``assignments``, returning ``UNIQUE`` if it is absent."""
    _, assigned_keys, shards = _unpack(assignments, "homes")
    order = np.argsort(assigned_keys)
    keys = _truncate_hashes(hashes, n_buckets)
    assigned_keys = np.append(assigned_keys[order], -1)
    shards = np.append(shards[order], UNIQUE)
    # Most hashes are unique, so prefilter on the low bits to skip their binary search.
    prefilter = np.zeros(2**20, bool)
    prefilter[assigned_keys % len(prefilter)] = True
    candidates = np.flatnonzero(prefilter[keys & len(prefilter) - 1])
    positions = np.searchsorted(assigned_keys[:-1], keys[candidates])
    result = np.full(len(keys), UNIQUE)
    result[candidates] = np.where(
        assigned_keys[positions] == keys[candidates], shards[positions], UNIQUE
    )
    return result
