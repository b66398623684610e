"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Only the length histogram is collected to the driver. The packing plan built from it maps rank
ranges of each length to slots, so a piece's position follows from its length and its rank among
pieces of that length.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnlab.llm.configurations import plan_sequences
from churnlab.operators.frames import count_by
from churnlab.operators.ordering import BAND, with_running_totals
from churnlab.sources.tables import create_local_df, materialize

_SLOT_SCHEMA = "seat_length long, first_rank long, end_rank long, copies long, sequence long, at long"


def _count_by_length(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length from 0 to ``capacity``."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = count_by(pieces.select(valid_length.alias("length")), "length")
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array([counts[length] for length in range(capacity + 1)])


def _generate_slots(plan: Counter) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that assign a rank range to each length in each configuration."""
    assigned_counts, sequence_id = Counter(), 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, copies in configuration:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ], copies, sequence_id, offset
            offset += copies * length
        sequence_id += n_sequences


def _rank_within_length(pieces: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and zero-based ``rank`` per length.

    The ``n`` pieces of each length are salted into about ``sqrt(n)`` bands to avoid hot keys.
    """
    n_bands = [
        (length, math.isqrt(n)) for length, n in enumerate(length_counts.tolist()) if n
    ]
    bands = create_local_df(pieces.sparkSession, n_bands, "length long, n_bands long")
    banded = (
        pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
        .join(broadcast(bands), "length")
        .withColumns(
            {BAND: pmod(xxhash64("doc_id", "piece"), "n_bands"), "rows": lit(1)}
        )
    )
    ranked = with_running_totals(banded, ["length"], ["doc_id", "piece"], ["rows"])
    return ranked.select("row", "length", (col("running_rows") - 1).alias("rank"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each ``doc_id, piece, length`` row.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity``
    tokens. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    Pieces of equal length are assigned by a hash of their ids, and duplicate rows each get their
    own slot. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    length_counts = _count_by_length(materialized, capacity)
    # The plan stays small: a few configurations per length, regardless of the number of pieces.
    slots = create_local_df(
        materialized.sparkSession,
        _generate_slots(plan_sequences(length_counts)),
        _SLOT_SCHEMA,
    )
    rank, length = col("rank"), col("length")
    join_condition = [
        length == slots.seat_length,
        rank >= slots.first_rank,
        rank < slots.end_rank,
    ]
    return (
        _rank_within_length(materialized, length_counts)
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "sequence + (rank - first_rank) div copies AS sequence_id",
            "at + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces, which must still have their ``ids``, into one row per sequence.

    Returns ``sequence_id``, the concatenated ``ids``, and ``pieces``, an ordered array of
    ``offset, length, doc_id, piece`` structs from which attention masks can be derived.
    """
    placement = struct("offset", "length", "doc_id", "piece").alias("place")
    sorted_pieces = sort_array(collect_list(struct(placement, "ids"))).alias("seated")
    ids = aggregate("seated.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("seated.place").alias("pieces")
    )
