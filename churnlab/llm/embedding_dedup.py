"""Near-duplicate detection on embeddings, by thresholding the edges of an NN-descent graph.

Identical vectors are collapsed into one node. A component is *dense* if even a maximum-length
neighbour list contains only links. All of its links, internal and external, are then found by exact
search and counted without building an edge list. If the approximate search misses its target
recall, all remaining links are handled the same way.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    sha2,
    size,
    unhex,
    when,
    zeroifnull,
)

from churnlab.llm.components import with_components
from churnlab.llm.corpus import select_rows_with_id
from churnlab.llm.exact_links import find_exact_links
from churnlab.llm.neighbour_descent import (
    DescentConfig,
    NeighbourGraph,
    build_neighbour_graph,
)
from churnlab.operators.frames import skew_join, join_lookup, union_all
from churnlab.sources.tables import materialize

MIN_COSINE = 0.9


def _complete_components(
    nodes: DataFrame, graph: NeighbourGraph, threshold: float, effort: DescentConfig
) -> tuple[DataFrame, float]:
    """Assign components and count links, using exact search for dense components or low recall.

    Returns the nodes with ``component_id`` and ``n`` (the number of links to other nodes'
    vectors), and the resulting recall.
    """
    vertices = nodes.drop("vector").withColumn("first_id", col("node"))
    labelled_nodes = materialize(with_components(vertices, graph.links))
    overflowing = join_lookup(labelled_nodes, graph.overflowing, ["node"])
    dense_components = materialize(overflowing.select("component_id").distinct())
    graph_counts = graph.lists.filter(col("cosine") >= threshold).selectExpr(
        "node", "copies AS n"
    )
    search_nodes = nodes.drop("digest")
    tile_size = 2 * effort.circle_size
    exact_results = []
    if not dense_components.isEmpty():
        members = join_lookup(labelled_nodes, dense_components, ["component_id"])
        dense_nodes = materialize(members.selectExpr("node", "component_id AS group"))
        grouped = join_lookup(search_nodes, dense_nodes, ["node"], "left")
        exact_results.append(find_exact_links(grouped, threshold, tile_size))
        # Graph links never cross components, so the remaining ones are not double-counted.
        graph_counts = join_lookup(graph_counts, dense_nodes, ["node"], "left_anti")
        search_nodes = grouped.filter(isnull("group"))
    link_counts, recall = [graph_counts], graph.recall
    if recall < effort.target_recall:
        by_dimension = search_nodes.withColumn("group", size("vector").cast("long"))
        exact_results.append(find_exact_links(by_dimension, threshold, tile_size))
        link_counts, recall = [], 1.0
    if exact_results:
        exact_links = materialize(union_all(exact_results))
        link_counts.append(exact_links.drop("root"))
        labelled_nodes = materialize(
            with_components(vertices, graph.links.union(exact_links.drop("n")))
        )
    totals = union_all(link_counts).groupBy("node").agg(F.sum("n").alias("n"))
    return skew_join(labelled_nodes, totals, ["node"], "left"), recall


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is non-zero and all its elements are finite, otherwise null."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    effort: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose cosine similarity is at least ``min_cosine``.

    Returns ``vec_id, n_links, component_id, kept, audited_recall`` for every id. ``component_id``
    is the smallest id in the connected component, and that row is kept. Similarity is computed in
    double precision. The search may miss links, as estimated by the audited recall, but it reports
    no false positives and never caps a count. The recall is at least ``effort.target_recall``: if
    the approximate search falls short, all pairs are compared.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with duplicate ids are reduced to the
    lexicographically greatest valid vector.
    """
    validated = select_rows_with_id(
        embeddings, "vec_id", _valid_vector_or_null(col("embedding")).alias("vector")
    )
    deduplicated = validated.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    # Use a digest as the key to join duplicates back to their node without shuffling the vectors.
    digest = unhex(sha2(col("vector").cast("string"), 256))
    vectors = materialize(deduplicated.withColumn("digest", digest))
    by_vector = vectors.dropna(subset="digest").groupBy("digest", "vector")
    nodes = materialize(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    graph = build_neighbour_graph(nodes.drop("digest"), min_cosine, effort)
    node_stats, recall = _complete_components(nodes, graph, min_cosine, effort)
    component_id = coalesce("component_id", "vec_id")
    return skew_join(vectors, node_stats, ["digest"], "left").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("n")).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
