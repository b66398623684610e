"""Exact deduplication with an extendible hash index on shared storage, using the DataFrame API.

A text's *key* is the leading bits of its SHA-256. The index consists of two Parquet tables:

``directory``
    Maps each *slot*, a value of the key's first ``depth`` bits, to a bucket. A bucket is a range
    of keys, and its id is a leading 1 bit followed by their common prefix.
``buckets``
    One entry per distinct text, sorted by bucket and key. Texts with colliding keys are chained
    and distinguished by their bytes. A key that occurs in only one row needs no comparison, so its
    entry has no bytes and that text is never stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    conv,
    count,
    explode,
    lit,
    row_number,
    sha2,
    shiftright,
    size,
    substring,
    when,
)

from churnlab.llm.corpus import (
    nest_rows,
    select_texts_with_id,
    lower_ascii,
    pick_deterministic_row,
    text_or_empty,
)
from churnlab.operators.frames import skew_join, join_lookup
from churnlab.sources.tables import materialize, store
from churnlab.workspace import new_shared_path

# Fifteen hexadecimal digits, the most that always fit in a signed 64-bit integer.
KEY_BITS = 60
KEYS_PER_BUCKET = 2048


@dataclass(frozen=True)
class Directory:
    """Hash directory of ``2 ** depth`` ``(slot, bucket)`` rows for ``key_bits``-bit keys."""

    slots: DataFrame
    depth: int
    key_bits: int

    def slot_of_key(self) -> Column:
        """Return the directory slot for the ``key`` column."""
        return shiftright("key", self.key_bits - self.depth).alias("slot")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        return join_lookup(
            df.select("*", self.slot_of_key()), self.slots, ["slot"]
        ).drop("slot")

    def doubled(self, overfull_slots: DataFrame) -> "Directory":
        """Return a directory with twice the slots, splitting only the overfull slots' buckets."""
        split_flags = overfull_slots.withColumn("split", lit(True))
        flagged_slots = join_lookup(self.slots, split_flags, ["slot"], "left")
        child_slots = flagged_slots.withColumn("bit", explode(array(lit(0), lit(1))))
        slot = col("slot")
        bucket = col("bucket")
        bit = col("bit")
        slots = child_slots.select(
            (2 * slot + bit).alias("slot"),
            when(col("split"), 2 * bucket + bit).otherwise(bucket).alias("bucket"),
        )
        return Directory(slots, self.depth + 1, self.key_bits)


def build_hash_directory(
    keys: DataFrame, path: str, keys_per_bucket: int, key_bits: int
) -> Directory:
    """Build and store a directory, doubling it until no bucket exceeds ``keys_per_bucket``.

    Starts with the fewest slots that could hold the distinct ``keys``. Duplicate texts share a
    key, so they cannot overflow a bucket.
    """
    depth = (max(keys.count() - 1, 0) // keys_per_bucket).bit_length()
    slots = keys.sparkSession.range(2**depth).toDF("slot")
    directory = Directory(
        slots.withColumn("bucket", col("slot") + 2**depth), depth, key_bits
    )
    while True:
        key_counts = keys.groupBy(directory.slot_of_key()).count()
        overfull_slots = materialize(
            key_counts.filter(col("count") > keys_per_bucket).select("slot")
        )
        if overfull_slots.isEmpty():
            return Directory(store(directory.slots, path), directory.depth, key_bits)
        directory = directory.doubled(overfull_slots)


def _hash_texts(texts: DataFrame, key_bits: int) -> DataFrame:
    """Replace ``text`` with its normalised ``bytes``, their ``text_sha256`` and their ``key``."""
    hash_prefix = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    return (
        texts.withColumn("bytes", lower_ascii(col("text")).cast("binary"))
        .withColumn("text_sha256", sha2("bytes", 256))
        .withColumn("key", shiftright(hash_prefix, KEY_BITS - key_bits))
        .drop("text")
    )


def _build_probes(
    texts: DataFrame, hashed: DataFrame, keys: DataFrame, key_bits: int
) -> DataFrame:
    """Return every row with its key, including its bytes only if other rows share that key."""
    singletons = keys.filter(col("n_rows") == 1).drop("n_rows")
    candidates = skew_join(
        hashed, keys.filter(col("n_rows") > 1).select("key"), ["key"]
    )
    candidate_keys = materialize(
        candidates.groupBy("doc_id").agg(collect_set("key").alias("wanted"))
    )
    rehashed = _hash_texts(join_lookup(texts, candidate_keys, ["doc_id"]), key_bits)
    with_bytes = rehashed.filter(array_contains("wanted", col("key"))).drop("wanted")
    return with_bytes.unionByName(singletons, allowMissingColumns=True)


def _build_chained_entries(probes: DataFrame) -> DataFrame:
    """Build one index entry per distinct text, range-partitioned by bucket."""
    # Aggregate before repartitioning, so a duplicate group of any size reaches its task as one row.
    entries = probes.groupBy("bucket", "key", "bytes").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("bytes")
    chained = entries.repartitionByRange("bucket").withColumn(
        "link", row_number().over(chain_window)
    )
    return chained.withColumnRenamed("bytes", "entry_bytes")


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    keys_per_bucket: int = KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lowercasing.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, where ``keep_id`` is
    the largest id in the group. Texts are compared byte for byte, so the result does not depend on
    ``key_bits``. The index is written to ``index_path``, which must be a new folder, or to the
    shared folder by default.

    Null and empty texts form one group. A repeated row counts as a duplicate and is reported once
    per occurrence.
    """
    if keys_per_bucket < 1 or not 0 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"buckets must hold a key, and keys have up to {KEY_BITS} bits"
        )
    path = index_path or new_shared_path(docs.sparkSession, "hash-index")
    texts = select_texts_with_id(docs)
    hashed = materialize(_hash_texts(texts, key_bits).drop("bytes"))
    max_exprs = [F.max(name).alias(name) for name in ("doc_id", "text_sha256")]
    keys = materialize(
        hashed.groupBy("key").agg(count("*").alias("n_rows"), *max_exprs)
    )

    directory = build_hash_directory(
        keys, f"{path}/directory", keys_per_bucket, key_bits
    )
    probes = materialize(
        directory.with_bucket(_build_probes(texts, hashed, keys, key_bits))
    )
    buckets = store(_build_chained_entries(probes), f"{path}/buckets")

    candidates = skew_join(probes, buckets, ["bucket", "key"])
    matches = candidates.filter(col("bytes").eqNullSafe(col("entry_bytes")))
    is_kept = col("doc_id") == col("keep_id")
    return matches.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, keeping the full row with each group's largest id.

    If several rows in a group share that id, the tie is broken deterministically.
    """
    duplicates = find_exact_duplicates(docs).filter(col("group_size") > 1)
    kept_digests = collect_set(when(col("kept"), col("text_sha256"))).alias("stays_for")
    kept_digests_by_id = materialize(duplicates.groupBy("doc_id").agg(kept_digests))
    annotated = join_lookup(nest_rows(docs), kept_digests_by_id, ["doc_id"], "left")

    digest = sha2(lower_ascii(text_or_empty("row.text")), 256)
    survivors = annotated.filter(
        (size("stays_for") > 0) & array_contains("stays_for", digest)
    )
    deduplicated = survivors.groupBy(digest).agg(pick_deterministic_row())
    return (
        annotated.filter(col("stays_for").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
