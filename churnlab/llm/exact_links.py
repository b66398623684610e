"""Exact link counts and connectivity for selected groups of vectors, without a full edge list.

By the triangle inequality, all vectors in a group's *core*, the region near its centroid, are
linked, so a tight cluster of any size takes a single pass. The same inequality prunes vectors far
from the centroid. All other pairs are compared in double precision, one pair of tiles at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from churnlab.llm.components import union_sets
from churnlab.llm.tasks import to_contiguous_array
from churnlab.llm.vectors import group_by_dimension, scale_by_max_abs, l2_normalise
from churnlab.operators.frames import (
    FIELD_BYTES,
    MAX_BROADCAST_BYTES,
    join_lookup,
    union_all,
)
from churnlab.sources.tables import materialize

# Cosine margin that stops rounding errors from admitting a vector just outside the core.
_CORE_MARGIN = 1e-9

# Angular margin that stops rounding errors from pruning a vector just within range of a group.
_REACH_MARGIN = 1e-5

_CENTROID_BATCH_SIZE = 256


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return ``(group, centre)`` centroids, using an arbitrary direction if the mean is zero."""
    is_nonzero = exists("mean", lambda value: value != 0)
    centroid = when(is_nonzero, scale_by_max_abs("mean"))
    return (
        members.select(
            "group", posexplode(scale_by_max_abs("vector")).alias("axis", "value")
        )
        .groupBy("group", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("mean"))
        .withColumn("centre", centroid.otherwise(array_repeat(lit(1.0), size("mean"))))
        .drop("mean")
    )


def _with_centroid_similarity(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``closeness``, the cosine similarity to the group's centroid."""
    joined = join_lookup(
        members.withColumn("scaled", scale_by_max_abs("vector")), centroids, ["group"]
    )
    norms = sqrt(_dot("scaled", "scaled") * _dot("centre", "centre"))
    return joined.select(
        *members.columns, (_dot("scaled", "centre") / norms).alias("closeness")
    )


def _match_candidate_groups(
    batches: Iterator[pa.RecordBatch], groups: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per group it may link to, with that group's id in ``reached``."""
    group_ids, min_closeness = (
        groups.value[name].to_numpy() for name in ("group", "closeness")
    )
    max_angle = (
        np.arccos(min_closeness.clip(-1, 1))
        + math.acos(min(threshold, 1))
        + _REACH_MARGIN
    )
    min_cosine = np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)
    centroids_by_dimension = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in group_by_dimension(
            to_contiguous_array(groups.value["centre"])
        )
    }
    for batch in batches:
        for row_indices, vectors in group_by_dimension(batch["vector"]):
            group_indices, centroids = centroids_by_dimension.get(
                vectors.shape[1], ((), ())
            )
            for start in range(0, len(group_indices), _CENTROID_BATCH_SIZE):
                block = slice(start, start + _CENTROID_BATCH_SIZE)
                pairs = np.argwhere(
                    vectors @ centroids[block].T >= min_cosine[group_indices[block]]
                )
                for offset in range(0, len(pairs), len(batch)):
                    row_pos, group_pos = pairs[offset : offset + len(batch)].T
                    matched_group_ids = pa.array(
                        group_ids[group_indices[block][group_pos]]
                    )
                    yield batch.take(row_indices[row_pos]).append_column(
                        "reached", matched_group_ids
                    )


def _cross_group_candidates(
    nodes: DataFrame, members: DataFrame, centroids: DataFrame, threshold: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of nodes that may link to another group, with ``group`` set to that group.

    The centroids are split into shards small enough to broadcast, and each shard is matched
    against all nodes.
    """
    group_bounds = members.groupBy("group").agg(F.min("closeness").alias("closeness"))
    groups = materialize(centroids.join(group_bounds, "group"))
    n_fields = groups.agg(zeroifnull(F.sum(size("centre") + 2))).first()[0]
    n_shards = math.ceil(n_fields * FIELD_BYTES / MAX_BROADCAST_BYTES)
    schema = nodes.withColumn("reached", col("group")).schema
    # Each endpoint of a cross-group link matches the other's group, so one direction is enough.
    is_needed = isnull("group") | (col("group") > col("reached"))
    for shard_id in range(n_shards):
        shard = groups.filter(pmod(xxhash64("group"), n_shards) == shard_id).toArrow()
        broadcast_shard = nodes.sparkSession.sparkContext.broadcast(shard)
        matches = nodes.mapInArrow(
            partial(
                _match_candidate_groups, groups=broadcast_shard, threshold=threshold
            ),
            schema,
        )
        candidates = (
            matches.filter(is_needed)
            .drop("group")
            .withColumnRenamed("reached", "group")
        )
        yield materialize(candidates)
        broadcast_shard.unpersist()


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return ``(node, n, root)`` for the links between the ``low`` and ``high`` tiles."""
    low, high = (
        tile_pair.filter(pc.field("tile") == pc.field(side)) for side in ("low", "high")
    )
    adjacency = np.zeros((len(low), len(high)), bool)
    if adjacency.size:
        adjacency = (
            l2_normalise(low["vector"]) @ l2_normalise(high["vector"]).T >= threshold
        )
    if tile_pair["low"][0] == tile_pair["high"][0]:
        adjacency = np.triu(adjacency, 1)
    counts = np.append(
        adjacency @ high["copies"].to_numpy(), low["copies"].to_numpy() @ adjacency
    )
    node_ids = np.append(low["node"].to_numpy(), high["node"].to_numpy())
    low_indices, high_indices = np.nonzero(adjacency)
    roots = union_sets(np.arange(len(node_ids)), low_indices, len(low) + high_indices)
    return pa.table({"node": node_ids, "n": counts, "root": node_ids[roots]}).filter(
        counts > 0
    )


def find_exact_links(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Find all links among ``node, copies, vector, group`` rows with an endpoint in a group.

    ``group`` may be null, and all vectors in a group must have the same dimension. Returns
    ``node, n, root`` rows. Summing ``n`` per node gives the number of other nodes' vectors it links
    to, and the ``(node, root)`` edges form the same connected components as the links.
    """
    grouped = nodes.dropna(subset="group")
    centroids = materialize(_compute_centroids(grouped))
    members = materialize(_with_centroid_similarity(grouped, centroids))
    is_near_centroid = col("closeness") >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    zoned_members = members.withColumn(
        "zone", when(is_near_centroid, "core").otherwise("outer")
    )
    candidate_dfs = _cross_group_candidates(nodes, members, centroids, threshold)
    zoned_nodes = union_all(
        [
            zoned_members.drop("closeness"),
            *(df.withColumn("zone", lit("visitor")) for df in candidate_dfs),
        ]
    )

    is_core, is_outer, is_visitor = (
        col("zone") == zone for zone in ("core", "outer", "visitor")
    )
    group_stats = zoned_nodes.groupBy("group").agg(
        F.sum(when(is_core, col("copies"))).alias("core_vectors"),
        F.min(when(is_core, col("node"))).alias("root"),
        ceil(count_if(is_core) / tile_size).alias("core_tiles"),
        ceil(count_if(is_outer) / tile_size).alias("outer_tiles"),
        ceil(count_if(is_visitor) / tile_size).alias("visitor_tiles"),
    )
    with_stats = join_lookup(zoned_nodes, materialize(group_stats), ["group"])
    core_links = with_stats.filter(is_core).select(
        "node", col("core_vectors") - col("copies"), "root"
    )

    # Tile ids are negative for visitors (cross-group candidates), followed by outer and core tiles.
    # Only outer tiles are compared within their own zone.
    core_tiles = col("core_tiles")
    outer_tiles = col("outer_tiles")
    visitor_tiles = col("visitor_tiles")
    node_hash = xxhash64("node")
    tile = (
        when(is_core, outer_tiles + pmod(node_hash, core_tiles))
        .when(is_outer, pmod(node_hash, outer_tiles))
        .otherwise(pmod(node_hash, visitor_tiles) - visitor_tiles)
    )
    partner_tiles = sequence(
        when(is_visitor, 0).otherwise(-visitor_tiles),
        when(is_core, outer_tiles).otherwise(outer_tiles + core_tiles) - 1,
    )
    tile_pairs = (
        with_stats.filter(outer_tiles + visitor_tiles > 0)
        .select(
            *nodes.columns, tile.alias("tile"), explode(partner_tiles).alias("partner")
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy("group", "low", "high")
    )
    return tile_pairs.applyInArrow(
        lambda tile_pair: _compare_tiles(tile_pair, threshold),
        "node long, n long, root long",
    ).union(core_links)
