"""Connected components of an edge list of any size, using recursive local contraction.

Each task contracts a bounded partition of the edges into stars. Stars that share a node are then
connected, producing a smaller graph for the next level. Centres are chosen by hash, so long chains
shrink by a constant factor per level, regardless of how their nodes are numbered.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from churnlab.llm.tasks import splitmix64, distribute_library
from churnlab.operators.frames import skew_join, join_lookup
from churnlab.sources.tables import materialize

LINKS_PER_TASK = 500_000


def union_sets(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``(src, dst)`` pair and return every element's root, its set's smallest index."""
    root = root.copy()
    while True:
        src, dst = root[src], root[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return root
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def _label_components(
    edges: DataFrame, links_per_task: int, level: int = 0
) -> DataFrame:
    """Return ``(node, label)`` for every non-isolated node, with one label per component."""

    def contract(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["first"].to_numpy(), partition["second"].to_numpy()]
        )
        _, first_idx, node_idx = np.unique(
            splitmix64(endpoints ^ level), return_index=True, return_inverse=True
        )
        root = union_sets(np.arange(len(first_idx)), *np.split(node_idx, 2))
        return pa.table(
            {"node": endpoints[first_idx], "label": endpoints[first_idx[root]]}
        )

    edges = materialize(edges.filter(col("first") != col("second")).distinct())
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    partitioned = edges.withColumn(
        "share", pmod(xxhash64("first", "second"), n_partitions)
    )
    stars = partitioned.groupBy("share").applyInArrow(contract, "node long, label long")
    if n_partitions == 1:
        return stars

    # A node is in at most one star per partition, so windows stay small even for high-degree nodes.
    chosen_label = min_by("label", xxhash64("label", lit(level))).over(
        Window.partitionBy("node")
    )
    stars = materialize(stars.withColumn("chosen", chosen_label))
    contracted_edges = stars.select(
        col("label").alias("first"), col("chosen").alias("second")
    )
    parent_labels = _label_components(contracted_edges, links_per_task, level + 1).toDF(
        "chosen", "label"
    )
    resolved = skew_join(
        stars.select("node", "chosen").distinct(), parent_labels, ["chosen"], "left"
    )
    return materialize(
        resolved.select("node", coalesce("label", "chosen").alias("label"))
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component.

    ``edges`` holds undirected node pairs in ``first`` and ``second``, and may contain duplicates.
    """
    distribute_library(nodes.sparkSession)
    labels = materialize(
        _label_components(edges.select("first", "second"), links_per_task)
    )
    labelled_nodes = join_lookup(nodes.select("node", "first_id"), labels, ["node"])
    component_ids = materialize(
        labelled_nodes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    node_components = materialize(
        join_lookup(labels, component_ids, ["label"]).drop("label")
    )
    joined = join_lookup(nodes, node_components, ["node"], "left")
    return joined.withColumn("component_id", coalesce("component_id", "first_id"))
