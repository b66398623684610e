"""Approximate nearest-neighbour graph using NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration groups every node's forward
and reverse neighbours into a *bucket* (the ``circle`` column), compares its members pairwise, and
merges the best candidates into the neighbour lists. New random projections supply additional
buckets, which initialize the lists and later help escape local optima.

A node belongs to a dozen or more buckets, so vectors are quantized to one byte per component to
reduce shuffle size. The quantization error is bounded, and only pairs within that error of the
threshold are rechecked at full precision.

A *link* is a pair whose cosine similarity meets the threshold. A node is *saturated* when its list
is at maximum size and contains only links. It is dropped from the search and reported so that its
links can be computed exactly. All other members of a bucket are compared, regardless of its size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from churnlab.domain import SEED
from churnlab.llm.components import union_sets
from churnlab.llm.tasks import is_run_start, distribute_library, to_contiguous_array
from churnlab.llm.vectors import (
    group_by_dimension,
    quantize_vector,
    quantization_errors,
    cosine_margin,
    assign_projection_cells,
)
from churnlab.operators.frames import count_by, skew_join, join_lookup, union_all
from churnlab.sources.tables import materialize

log = logging.getLogger(__name__)

# A comparison emits two kinds of rows in one schema: candidate neighbours and nodes to recheck.
_CANDIDATE_COLUMNS = ("node", "neighbour", "cosine", "copies")
_RECHECK_COLUMNS = ("node", "circle", "bar")
_COMPARISON_SCHEMA = pa.schema(
    {
        name: pa.float64() if name in ("cosine", "bar") else pa.int64()
        for name in _CANDIDATE_COLUMNS + _RECHECK_COLUMNS
    }
)

# Cosines are rounded to whole steps from the threshold, so they compress well and never cross it.
_COSINE_STEP = 2**-16
_COSINE_BATCH_SIZE = 2**19
_AUDIT_BATCH_SIZE = 256
_SMALL_TABLE_ITERATIONS = 12


@dataclass(frozen=True)
class DescentConfig:
    """Tuning parameters for NN-descent.

    A neighbour list holds ``neighbours`` entries and doubles, up to ``max_neighbours``, while all
    are links. Buckets larger than ``circle_size`` are split into parts, compared two at a time.
    The search stops once an iteration adds less than a ``min_gain`` fraction of the links and a
    brute-force audit of at most ``audit_size`` nodes reaches ``target_recall``. Otherwise it stops
    after ``max_iterations``, by default once it has shuffled as many vectors as an all-pairs
    comparison would.
    """

    neighbours: int = 6
    max_neighbours: int = 48
    projections: int = 6
    circle_size: int = 768
    min_gain: float = 0.002
    audit_size: int = 1024
    target_recall: float = 0.99
    max_iterations: int | None = None
    seed: int = SEED


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of an NN-descent search.

    ``lists`` has ``node, neighbour, cosine``, the neighbour's ``copies``, and the list's
    ``n_linked``. Its cosines are estimates, but always on the correct side of the threshold.
    ``links`` has ``first, second`` pairs that connect all nodes found to be linked, even where a
    link did not fit in a list. ``overflowing`` has each saturated ``node``, whose links may be
    incomplete. ``recall`` is the last audit's recall of the links among unsaturated nodes.
    """

    lists: DataFrame
    links: DataFrame
    overflowing: DataFrame
    recall: float


def _projection_cells(
    nodes: DataFrame, n_nodes: int, iteration: int, effort: DescentConfig
) -> DataFrame:
    """Return ``(circle, node)`` rows that bucket nodes by their nearest random directions."""
    n_cells = math.ceil(2 * n_nodes / effort.circle_size)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in group_by_dimension(batch["vector"]):
                rng = np.random.default_rng([effort.seed, iteration, vectors.shape[1]])
                id_offsets = rng.integers(2**62, size=effort.projections)
                cells = np.column_stack(
                    [assign_projection_cells(vectors, n_cells, rng) for _ in id_offsets]
                )
                node_ids = batch["node"].take(indices.repeat(effort.projections))
                yield pa.record_batch(
                    {"circle": (id_offsets + cells).ravel(), "node": node_ids}
                )

    return nodes.select("node", "vector").mapInArrow(
        assign_buckets, "circle long, node long"
    )


def _neighbourhoods(neighbour_lists: DataFrame, effort: DescentConfig) -> DataFrame:
    """Return ``(circle, node)`` rows that bucket each node with its forward and reverse neighbours.

    A saturated node lies in a dense cluster, so its nearest few neighbours are enough to reach that
    cluster. Buckets with no new members have already been compared and are skipped.
    """
    is_unsaturated = F.col("n_linked") < effort.max_neighbours
    neighbour_lists = neighbour_lists.where(
        is_unsaturated | (F.col("place") <= effort.neighbours)
    )
    pairs = [("node", "node"), ("node", "neighbour"), ("neighbour", "node")]
    members = (
        struct(F.col(a).alias("centre"), F.col(b).alias("node")) for a, b in pairs
    )
    changed_centres = neighbour_lists.where("is_new").select(
        explode(array("node", "neighbour")).alias("centre")
    )
    buckets = neighbour_lists.select(inline(array(*members))).distinct()
    changed_buckets = skew_join(buckets, changed_centres.distinct(), ["centre"])
    return changed_buckets.select(xxhash64("centre").alias("circle"), "node")


def _saturated_nodes(neighbour_lists: DataFrame, effort: DescentConfig) -> DataFrame:
    """Return each ``node`` whose neighbour list has reached ``max_neighbours`` links."""
    is_saturated = F.col("n_linked") >= effort.max_neighbours
    return neighbour_lists.where(is_saturated & (F.col("place") == 1)).select("node")


def _drop_saturated_nodes(
    df: DataFrame, neighbour_lists: DataFrame, effort: DescentConfig
) -> DataFrame:
    """Drop rows whose ``node`` is saturated."""
    return join_lookup(
        df, _saturated_nodes(neighbour_lists, effort), ["node"], "left_anti"
    )


def _with_cosine_cutoffs(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    threshold: float,
    effort: DescentConfig,
) -> DataFrame:
    """Add ``bar``, the minimum cosine a candidate needs to enter the node's neighbour list."""
    is_full = count("*") >= effort.neighbours
    cutoff = when(is_full, least(F.min("cosine"), lit(threshold)))
    with_cutoffs = nodes.join(
        neighbour_lists.groupBy("node").agg(cutoff.alias("bar")), "node", "left"
    )
    return with_cutoffs.fillna(-math.inf, "bar")


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``circle`` so that no bucket spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(is_run_start(rows["circle"].to_numpy()))[-1]
        yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def _stack_buckets(bucket_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield matrices of indices into sorted ``bucket_ids``, one row per bucket of two or more."""
    starts = np.flatnonzero(is_run_start(bucket_ids))
    sizes = np.diff(starts, append=len(bucket_ids))
    for size in np.unique(sizes[sizes > 1]):
        members = starts[sizes == size, None] + np.arange(size)
        buckets_per_batch = max(1, _COSINE_BATCH_SIZE // size**2)
        yield from np.split(
            members, range(buckets_per_batch, len(members), buckets_per_batch)
        )


def _estimate_cosines(
    vectors: np.ndarray, errors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise cosines within each bucket and the members that need a recheck.

    ``vectors`` holds unit vectors with shape ``(bucket, member, dimension)``, and ``errors`` bounds
    their angular error. Members are indexed consecutively across buckets. Pairs within the error
    margin are set just below the threshold, so they do not count as links.
    """
    size = vectors.shape[1]
    cosines = (vectors @ vectors.mT).reshape(-1, size)
    indices = np.arange(len(cosines))
    cosines[indices, indices % size] = -np.inf
    margins = cosine_margin(2 * errors.max(axis=1), threshold).repeat(size)
    row, col = np.nonzero(cosines >= threshold - margins[:, None])
    is_uncertain = cosines[row, col] < threshold + margins[row]
    cosines[row[is_uncertain], col[is_uncertain]] = threshold - _COSINE_STEP
    return cosines, np.unique(row[is_uncertain])


def _select_best_pairs(
    cosines: np.ndarray, cutoffs: np.ndarray, threshold: float, effort: DescentConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return member pairs and cosines: top neighbours, then connectivity links with NaN cosines."""
    size = cosines.shape[1]
    indices = np.arange(len(cutoffs))
    bucket_starts = indices - indices % size
    link_rows, link_cols = np.nonzero(cosines >= threshold)
    max_degree = np.bincount(link_rows, minlength=1).max()
    base_k = min(effort.neighbours, size - 1)
    k = max(base_k, min(max_degree, effort.max_neighbours))

    top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
    top_cosines = cosines[indices[:, None], top_k]
    is_candidate = top_cosines >= np.minimum(
        np.sort(top_cosines, axis=1)[:, -base_k, None], threshold
    )
    row, slot = np.nonzero(is_candidate & (top_cosines >= cutoffs[:, None]))
    steps = np.floor((top_cosines[row, slot] - threshold) / _COSINE_STEP)
    roots = union_sets(indices, link_rows, bucket_starts[link_rows] + link_cols)
    non_roots = np.flatnonzero(roots != indices)
    return (
        np.append(row, non_roots),
        np.append(bucket_starts[row] + top_k[row, slot], roots[non_roots]),
        np.append(threshold + steps * _COSINE_STEP, np.full(len(non_roots), np.nan)),
    )


def _build_comparison_batch(**columns: np.ndarray) -> pa.RecordBatch:
    """Build a ``_COMPARISON_SCHEMA`` batch, using null for NaN values and missing columns."""
    nulls = pa.nulls(len(columns["node"]))
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    return pa.record_batch(
        dict.fromkeys(_COMPARISON_SCHEMA.names, nulls) | arrays
    ).cast(_COMPARISON_SCHEMA)


def _compare_buckets(
    batches: Iterator[pa.RecordBatch],
    is_coded: bool,
    threshold: float,
    effort: DescentConfig,
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket and yield ``_COMPARISON_SCHEMA`` batches.

    Most buckets are tiny, so buckets of the same size are processed together.
    """
    for batch in _align_batches_to_buckets(batches):
        for indices, vectors in group_by_dimension(batch["vector"]):
            bucket_ids, ids, copies, cutoffs = (
                batch[name].to_numpy()[indices]
                for name in ("circle", "node", "copies", "bar")
            )
            errors = (
                quantization_errors(batch["vector"].take(indices))
                if is_coded
                else np.zeros(len(ids))
            )
            for stack in _stack_buckets(bucket_ids):
                positions = stack.ravel()
                cosines, uncertain = _estimate_cosines(
                    vectors[stack], errors[stack], threshold
                )
                first, second, values = _select_best_pairs(
                    cosines, cutoffs[positions], threshold, effort
                )
                src = positions[first]
                dst = positions[second]
                recheck = positions[uncertain]
                yield _build_comparison_batch(
                    node=ids[src], neighbour=ids[dst], cosine=values, copies=copies[dst]
                )
                if len(recheck):
                    link_cutoffs = np.maximum(cutoffs[recheck], threshold)
                    yield _build_comparison_batch(
                        node=ids[recheck], circle=bucket_ids[recheck], bar=link_cutoffs
                    )


def _split_buckets(members: DataFrame, part_size: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, salting each bucket into parts of up to about ``part_size``."""
    members = materialize(members)
    n_parts = ceil(count("*") / part_size).alias("n_parts")
    large_buckets = materialize(
        members.groupBy("circle").agg(n_parts).where(F.col("n_parts") > 1)
    )
    with_part_counts = join_lookup(members, large_buckets, ["circle"], "left").fillna(
        1, "n_parts"
    )
    return with_part_counts.withColumn(
        "part", pmod(xxhash64("circle", "node"), "n_parts")
    )


def _single_part_buckets(parts: DataFrame) -> DataFrame:
    """Return ``(circle, node)`` rows with one bucket per part."""
    return parts.select(xxhash64("circle", "part").alias("circle"), "node")


def _paired_part_buckets(parts: DataFrame) -> DataFrame:
    """Return ``(circle, node)`` rows with one bucket per pair of parts, or per unsplit bucket."""
    paired = parts.withColumn(
        "partner", explode(sequence(lit(0), F.col("n_parts") - 1))
    )
    pair_key = xxhash64("circle", least("part", "partner"), greatest("part", "partner"))
    return paired.where("part != partner OR n_parts = 1").select(
        pair_key.alias("circle"), "node"
    )


def _find_candidates(
    buckets: DataFrame,
    quantized_nodes: DataFrame,
    nodes: DataFrame,
    threshold: float,
    effort: DescentConfig,
) -> DataFrame:
    """Compare quantized vectors in each bucket, then recheck uncertain nodes at full precision."""

    def run_comparison(members: DataFrame, is_coded: bool) -> DataFrame:
        compare = partial(
            _compare_buckets, is_coded=is_coded, threshold=threshold, effort=effort
        )
        sorted_members = members.repartition("circle").sortWithinPartitions(
            "circle", "node"
        )
        return materialize(
            sorted_members.mapInArrow(compare, from_arrow_schema(_COMPARISON_SCHEMA))
        )

    results = run_comparison(
        skew_join(buckets, quantized_nodes, ["node"]), is_coded=True
    )
    rechecks = results.dropna(subset="circle").select(*_RECHECK_COLUMNS)
    if not rechecks.isEmpty():
        results = results.union(
            run_comparison(join_lookup(nodes, rechecks, ["node"]), is_coded=False)
        )
    return results.dropna(subset="neighbour").select(*_CANDIDATE_COLUMNS)


def _update_neighbour_lists(
    candidates: DataFrame,
    neighbour_lists: DataFrame,
    threshold: float,
    effort: DescentConfig,
) -> DataFrame:
    """Merge candidates into each node's top-k list, doubling k while all entries are links."""
    existing = neighbour_lists.select(*candidates.columns, lit(False).alias("is_new"))
    node_window = Window.partitionBy("node")
    doublings = floor(log2(greatest(2 * F.col("n_linked") / effort.neighbours, lit(1))))
    return (
        existing.union(candidates.withColumn("is_new", lit(True)))
        .groupBy("node", "neighbour", "copies")
        .agg(F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new"))
        .withColumn(
            "place", row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
        )
        .where(F.col("place") <= effort.max_neighbours)
        .withColumn(
            "n_linked", count_if(F.col("cosine") >= threshold).over(node_window)
        )
        .where(F.col("place") <= effort.neighbours * F.pow(lit(2), doublings))
    )


def _sample_exact_link_counts(
    nodes: DataFrame, n_nodes: int, threshold: float, effort: DescentConfig
) -> dict:
    """Return exact link counts for a bounded sample of nodes, using a batched brute-force search."""
    sample_key = pmod(xxhash64("node", lit(effort.seed)), 2**53) / 2**53
    prefiltered = nodes.where(sample_key * n_nodes < 2 * effort.audit_size)
    sample = prefiltered.orderBy(sample_key, "node").limit(effort.audit_size).toArrow()
    queries = nodes.sparkSession.sparkContext.broadcast(
        {
            vectors.shape[1]: (sample["node"].to_numpy()[indices], vectors)
            for indices, vectors in group_by_dimension(
                to_contiguous_array(sample["vector"])
            )
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in group_by_dimension(batch["vector"]):
                query_ids, query_vectors = queries.value.get(vectors.shape[1], ((), ()))
                for start in range(0, len(query_ids), _AUDIT_BATCH_SIZE):
                    block = slice(start, start + _AUDIT_BATCH_SIZE)
                    is_not_self = (
                        query_ids[block, None] != batch["node"].to_numpy()[indices]
                    )
                    n_links = (
                        (query_vectors[block] @ vectors.T >= threshold) & is_not_self
                    ).sum(axis=1)
                    yield pa.record_batch(
                        {"node": query_ids[block], "n": n_links}
                    ).filter(n_links > 0)

    counts = nodes.select("node", "vector").mapInArrow(count_links, "node long, n long")
    return dict(counts.groupBy("node").sum("n").collect())


def _count_links_and_nodes(
    neighbour_lists: DataFrame, effort: DescentConfig
) -> tuple[int, int]:
    """Count links and linked nodes, excluding the lists of saturated nodes."""
    first_entries = neighbour_lists.where("place = 1").where(
        F.col("n_linked").between(1, effort.max_neighbours - 1)
    )
    return tuple(first_entries.agg(zeroifnull(F.sum("n_linked")), count("*")).first())


def _estimate_recall(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    threshold: float,
    effort: DescentConfig,
) -> float:
    """Estimate mean recall on a sample, excluding saturated nodes as they would mask misses."""
    unsaturated = _drop_saturated_nodes(nodes, neighbour_lists, effort)
    true_counts = _sample_exact_link_counts(
        unsaturated, unsaturated.count(), threshold, effort
    )
    if not true_counts:
        return 1.0
    edges = neighbour_lists.where(
        F.col("node").isin(list(true_counts)) & (F.col("cosine") >= threshold)
    )
    endpoints = edges.selectExpr("node AS audited", "neighbour AS node")
    found_counts = count_by(
        _drop_saturated_nodes(endpoints, neighbour_lists, effort), "audited"
    )
    return fmean(found_counts[node] / n_links for node, n_links in true_counts.items())


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, effort: DescentConfig = DescentConfig()
) -> NeighbourGraph:
    """Build an approximate graph of node pairs with cosine similarity of at least ``threshold``.

    ``nodes`` should be a materialized table of ``node, copies, vector``.
    """
    distribute_library(nodes.sparkSession)
    n_nodes = nodes.count()
    break_even = n_nodes // (2 * effort.circle_size * effort.projections)
    n_iterations = effort.max_iterations or max(break_even, _SMALL_TABLE_ITERATIONS)
    quantized_nodes = materialize(nodes.withColumn("vector", quantize_vector("vector")))
    empty_df = nodes.sparkSession.createDataFrame(
        _COMPARISON_SCHEMA.empty_table()
    ).select(*_CANDIDATE_COLUMNS)
    neighbour_lists = _update_neighbour_lists(empty_df, empty_df, threshold, effort)
    links, previous_totals = [], (-1, -1)

    def refine_lists(neighbour_lists: DataFrame, buckets: DataFrame) -> DataFrame:
        with_cutoffs = _with_cosine_cutoffs(
            quantized_nodes, neighbour_lists, threshold, effort
        )
        candidates = _find_candidates(buckets, with_cutoffs, nodes, threshold, effort)
        links.append(candidates.where(isnull("cosine")).select("node", "neighbour"))
        return materialize(
            _update_neighbour_lists(
                candidates.dropna(subset="cosine"), neighbour_lists, threshold, effort
            )
        )

    for iteration in range(n_iterations):
        cells = _projection_cells(quantized_nodes, n_nodes, iteration, effort)
        members = cells.union(_neighbourhoods(neighbour_lists, effort))
        parts = _split_buckets(
            _drop_saturated_nodes(members, neighbour_lists, effort), effort.circle_size
        )
        neighbour_lists = refine_lists(neighbour_lists, _single_part_buckets(parts))
        # Dense clusters saturate within single parts, so they are dropped before parts are paired.
        split_members = parts.where(F.col("n_parts") > 1).select("circle", "node")
        if not split_members.isEmpty():
            parts = _split_buckets(
                _drop_saturated_nodes(split_members, neighbour_lists, effort),
                effort.circle_size,
            )
            neighbour_lists = refine_lists(neighbour_lists, _paired_part_buckets(parts))

        totals = _count_links_and_nodes(neighbour_lists, effort)
        log.info("iteration %d: %d links of %d nodes", iteration, *totals)
        has_converged = np.allclose(previous_totals, totals, rtol=effort.min_gain)
        if has_converged or iteration == n_iterations - 1:
            recall = _estimate_recall(nodes, neighbour_lists, threshold, effort)
            if recall >= effort.target_recall:
                break
        previous_totals = totals
    else:
        log.warning("neighbour search gave up, at an audited recall of %.4f", recall)
    pairs = union_all(links).toDF("first", "second")
    return NeighbourGraph(
        neighbour_lists, pairs, _saturated_nodes(neighbour_lists, effort), recall
    )
