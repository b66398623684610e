"""Mix sources to target weights by systematic sampling, using the DataFrame API.

Within a source, each document gets a consecutive interval whose length is its expected number of
copies. All intervals are shifted by one random offset, and a document is emitted once for every
integer in its interval. Sorting by size spreads the sample evenly over short and long documents,
so a source misses its target by at most the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    spark_partition_id,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from churnlab.domain import SEED
from churnlab.llm.corpus import nest_rows, select_rows_with_id, text_or_empty, words
from churnlab.operators.frames import skew_join, join_lookup
from churnlab.operators.ordering import BAND, with_row_numbers, with_running_totals
from churnlab.sources.tables import materialize

# Interval positions are decimals so that their sums do not depend on summation order.
_POSITION_SCALE = 12
_POSITION_TYPE = f"decimal(30, {_POSITION_SCALE})"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is
    cycled over the sources in code point order, with the null source last. The target word count
    is ``volume`` times that of the corpus, and no source is used more than ``max_epochs`` times.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        weight_values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weight_values or min(*weight_values, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _source_key(source: Column) -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _assign_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source_keys = array(*(_source_key(lit(name)) for name in config.weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(w) for w in config.weights.values()])
        )
        weight = zeroifnull(try_element_at(weight_map, col("source_key")))
    else:
        sources = with_row_numbers(sources, [], [col("source_key")])
        weight_index = (col("place") - 1) % len(config.weights)
        weight = get(lit([float(w) for w in config.weights]), weight_index.cast("int"))
    return sources.select("source_key", "source_size", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight.cast(_POSITION_TYPE))).cast("double"),
        ).first()
        next_words_per_weight = (
            (config.volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = least(cap.cast("double"), words_per_weight * weight)
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    source_key = _source_key(col("source")).alias("source_key")
    row_sizes = select_rows_with_id(
        docs, "doc_id", source_key, size(words(text_or_empty())).alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("source_key", "doc_id").agg(F.sum("size").alias("size"))
    )
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(materialize(_assign_weights(sources, config)), config)

    # Range-partition to spread a skewed source over several bands. The range boundaries are
    # sampled, so materialize the partition ids before use to keep them stable.
    sort_columns = ["size", "doc_id"]
    partitioned = doc_sizes.repartitionByRange("source_key", *sort_columns)
    banded = materialize(partitioned.withColumn(BAND, spark_partition_id()))
    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(
        _POSITION_TYPE
    )
    with_expected = join_lookup(banded, targets, ["source_key"]).withColumn(
        "expected", expected_copies
    )
    cumulative = with_running_totals(
        with_expected, ["source_key"], sort_columns, ["expected"]
    )

    offset = (
        pmod(xxhash64(lit(config.seed), "source_key"), 10**_POSITION_SCALE)
        / 10**_POSITION_SCALE
    )
    end = col("running_expected").cast(_POSITION_TYPE) + offset.cast(_POSITION_TYPE)
    start = end - col("expected").cast(_POSITION_TYPE)
    return cumulative.withColumn("copies", (floor(end) - floor(start)).cast("int"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document is sampled, based on its ``text`` and ``source``.

    Returns ``doc_id, size, source_size, target, taken, copies``. All measures except ``copies``
    are word counts. The result is deterministic for the same rows and config.

    A null source is treated as a separate source. Null and empty texts have size 0, and a source
    with no words contributes nothing. Documents of equal size are ordered by id. Rows with the same
    id within a source are sampled together, as one document of their combined size.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _sample_documents(docs, config).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the full rows of ``docs``, each repeated by its ``copies`` count from ``plan_mix``."""
    copy_counts = (
        _sample_documents(docs, config)
        .filter(col("copies") > 0)
        .select("doc_id", "source_key", "copies")
    )
    nested_docs = nest_rows(docs, _source_key(col("source")).alias("source_key"))
    sampled_docs = skew_join(nested_docs, copy_counts, ["doc_id", "source_key"])
    return sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
