"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

A single tree over the whole corpus would visit a fixed fraction of its nodes on every probe.
Instead, the bits are split into more blocks than the radius. Two fingerprints within the radius
differ in at most ``radius`` blocks, so they share a small tree keyed by the remaining blocks.
The search has no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from churnlab.llm.bk_trees import (
    FINGERPRINT_BITS,
    NODE_DTYPE,
    build_forest,
    search_forest,
)
from churnlab.llm.components import union_sets, with_components
from churnlab.llm.corpus import (
    nest_rows,
    select_texts_with_id,
    lower_ascii,
    pick_deterministic_row,
    text_or_empty,
    words,
)
from churnlab.llm.tasks import distribute_library, slice_by_bytes
from churnlab.operators.frames import fits_broadcast, skew_join, join_lookup
from churnlab.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Keys use enough bits to reach roughly this tree size, subject to the limit on key masks.
NODES_PER_TREE = 512
MAX_KEY_MASKS = 128

# Target size when packing trees into shards. Shards over twice this size are split into parts.
NODES_PER_SHARD = 2048

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return, for each row, the bits that are set in more than half of its hashes."""
    counts = hashes.value_lengths().to_numpy()
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(hashes)) * 256, counts)
    result = np.empty((len(hashes), 8), np.uint8)
    for byte in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte], minlength=len(hashes) * 256
        )
        is_set = 2 * (histogram.reshape(-1, 256) @ _BITS_OF_BYTE) > counts[:, None]
        result[:, byte] = np.packbits(is_set, axis=1, bitorder="little")[:, 0]
    return result.view(np.int64)[:, 0]


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(
            batch, 8 * batch["hashes"].value_lengths().to_numpy().astype(np.int64)
        ):
            bits = _majority_bits(rows["hashes"])
            yield pa.record_batch({"doc_id": rows["doc_id"], "bits": bits})


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``bits``, the SimHash of ``text`` as a signed 64-bit integer.

    Shingles are ASCII-lowercased word n-grams, joined by spaces and hashed with XXH64 (seed 42).
    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words
    has fingerprint 0. Tied bits resolve to 0.
    """
    distribute_library(docs.sparkSession)
    tokenized = select_texts_with_id(docs).withColumn(
        "words", words(lower_ascii(col("text")))
    )
    n_words = size("words")
    hashes = transform(
        sequence(lit(1), greatest(n_words - shingle_words + 1, lit(1))),
        lambda start: xxhash64(concat_ws(" ", F.slice("words", start, shingle_words))),
    )
    hashed = tokenized.withColumn(
        "hashes", when(n_words > 0, hashes).otherwise(array())
    )
    return hashed.drop("text", "words").mapInArrow(
        _fingerprint_batches, "doc_id long, bits long"
    )


def key_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``radius`` match under at least one."""
    target_key_bits = math.log2(max(1, n_fingerprints / NODES_PER_TREE))
    n_blocks = radius + 1
    while (
        FINGERPRINT_BITS * (1 - radius / n_blocks) < target_key_bits
        and math.comb(n_blocks + 1, radius) <= MAX_KEY_MASKS
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    forest = build_forest(
        members["tree"].to_numpy(), members["node"].to_numpy().view(np.uint64)
    )
    return pa.table({"shard": [key[0]], "part": [key[1]], "forest": [forest.tobytes()]})


def _build_shard_forests(
    nodes: DataFrame, radius: int, nodes_per_shard: int
) -> DataFrame:
    """Build BK-trees of the distinct fingerprints as size-bounded ``(shard, part, forest)`` rows."""
    n_nodes = nodes.count()
    masks = key_masks(n_nodes, radius)
    tree_keys = (xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    n_shards = max(1, math.ceil(n_nodes * len(masks) / nodes_per_shard))
    members = nodes.select("node", explode(array(*tree_keys)).alias("tree"))
    members = members.withColumn("shard", pmod("tree", n_shards))

    n_parts = ceil(count("*") / (2 * nodes_per_shard)).alias("n_parts")
    skewed_shards = materialize(
        members.groupBy("shard").agg(n_parts).filter(col("n_parts") > 1)
    )
    salt = zeroifnull(pmod(xxhash64("node"), "n_parts"))
    salted = join_lookup(members, skewed_shards, ["shard"], "left").withColumn(
        "part", salt
    )
    by_part = salted.drop("n_parts").groupBy("shard", "part")
    return materialize(
        by_part.applyInArrow(_build_shard, "shard long, part long, forest binary")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that preserve the connectivity of all matches, at most one per fingerprint."""
    for batch in batches:
        for pair in zip(batch["forest"], batch["probes"], strict=True):
            forest, probes = (
                np.frombuffer(blob.as_buffer(), NODE_DTYPE) for blob in pair
            )
            bits = np.concatenate([forest["fingerprint"], probes["fingerprint"]])
            roots = np.arange(len(bits))
            for probe, node in search_forest(
                forest, probes["tree"], bits[len(forest) :], radius
            ):
                roots = union_sets(roots, probe + len(forest), node)
            first = bits.view(np.int64)
            second = bits[roots].view(np.int64)
            is_edge = first != second
            yield pa.record_batch({"first": first[is_edge], "second": second[is_edge]})


def _find_links(forests: DataFrame, radius: int) -> DataFrame:
    """Probe each part's trees with its own fingerprints and those of the shard's later parts."""
    probed_part = explode(sequence(lit(0), "part")).alias("part")
    probes = forests.select("shard", probed_part, col("forest").alias("probes"))
    if fits_broadcast(forests):
        joined = probes.repartition("shard", "part").join(
            broadcast(forests), ["shard", "part"]
        )
    else:
        joined = skew_join(probes, forests, ["shard", "part"])
    return joined.mapInArrow(
        partial(_search_shards, radius=radius), "first long, second long"
    )


def hamming_components(
    fingerprints: DataFrame, radius: int, nodes_per_shard: int = NODES_PER_SHARD
) -> DataFrame:
    """Add ``component_id`` to a materialized ``doc_id, bits`` table.

    Fingerprints within Hamming distance ``radius`` share an edge. Each connected component is
    identified by its minimum ``doc_id``.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the bit distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distribute_library(fingerprints.sparkSession)
    keyed = fingerprints.withColumn("node", col("bits"))
    nodes = materialize(keyed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges = _find_links(_build_shard_forests(nodes, radius, nodes_per_shard), radius)
    components = with_components(nodes, edges).select("node", "component_id")
    return skew_join(keyed, components, ["node"]).drop("node")


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row. ``fingerprint`` is 16 hex digits,
    and ``component_id`` is the minimum id in the connected component. Null, empty and blank texts
    have fingerprint 0 and are clustered like any other text. Duplicate input rows are preserved.
    """
    clusters = hamming_components(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
    hex_digits = lower(lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0"))
    return clusters.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def _select_representative_rows(
    rows: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Deduplicate ``nest_rows`` output by id, keeping a row that matches ``representatives``.

    Rows are matched on ``doc_id, bits``.
    """
    keyed = rows.withColumn("text_id", xxhash64(text_or_empty("row.text")))
    texts = keyed.select(col("text_id").alias("doc_id"), "row.text")
    fingerprints = (
        compute_fingerprints(texts, shingle_words).toDF("text_id", "bits").distinct()
    )
    with_fingerprints = skew_join(keyed, fingerprints, ["text_id"])
    candidates = skew_join(
        with_fingerprints, representatives.distinct(), ["doc_id", "bits"]
    )
    return candidates.groupBy("doc_id").agg(pick_deterministic_row())


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each SimHash cluster, preserving all columns.

    Ties within a cluster are broken deterministically. A row that shares the id but belongs to a
    cluster with a smaller minimum id is always dropped.
    """
    clusters = hamming_components(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
    is_representative = col("doc_id") == col("component_id")
    should_keep = bool_or(is_representative).alias("stays")
    id_stats = clusters.groupBy("doc_id").agg(should_keep, count("*").alias("n"))
    affected_ids = materialize(
        id_stats.filter(~col("stays") | (col("n") > 1)).drop("n")
    )
    flagged = join_lookup(nest_rows(docs), affected_ids, ["doc_id"], "left")
    unaffected = flagged.filter(col("stays").isNull()).select("row.*")
    if affected_ids.filter("stays").isEmpty():
        return unaffected
    representatives = clusters.filter(is_representative).select("doc_id", "bits")
    deduplicated = _select_representative_rows(
        flagged.filter("stays"), representatives, shingle_words
    )
    return unaffected.union(deduplicated.select("row.*"))
