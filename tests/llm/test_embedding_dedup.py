"""Tests for embedding deduplication, checked against the full cosine similarity matrix."""

import math
from dataclasses import replace

import numpy as np
import pytest

from churnlab.llm.embedding_dedup import find_embedding_duplicates
from churnlab.llm.neighbour_descent import DescentConfig, build_neighbour_graph
from churnlab.llm.tasks import to_contiguous_array
from churnlab.llm.vectors import (
    quantize_vector,
    quantization_errors,
    assign_projection_cells,
    l2_normalise,
)
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    sort_rows,
    min_reachable_ids,
    collect_sorted_rows,
    with_conflicting_columns,
)

SMALL_DESCENT_CONFIG = DescentConfig(neighbours=3, max_neighbours=12, circle_size=32)
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def make_clusters(*sizes_and_spreads: tuple[int, float]) -> np.ndarray:
    rng = np.random.default_rng(5)
    return np.concatenate(
        [
            rng.choice([-1.0, 1.0], 24) + spread * rng.standard_normal((size, 24))
            for size, spread in sizes_and_spreads
        ]
    )


def adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def find_mismatched_rows(groups, vectors: np.ndarray) -> list[tuple]:
    adjacency = adjacency_matrix(vectors)
    component_ids = min_reachable_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    pairs = zip(collect_sorted_rows(groups, *COLUMNS), sort_rows(expected), strict=True)
    return [
        actual_row for actual_row, expected_row in pairs if actual_row != expected_row
    ]


def make_dense_cluster_with_border_points(
    n_members: int, n_border: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return near-duplicate vectors at a fixed angle from an axis, plus border points.

    Each border point is just above the similarity threshold with one cluster member.
    """
    directions = np.random.default_rng(11).standard_normal((n_members, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    cluster, border = (
        np.insert(math.sin(angle) * directions, 0, math.cos(angle), axis=1)
        for angle in (0.15, 0.15 + math.acos(0.901))
    )
    return cluster, border[:n_border]


def test_pairs_exact_duplicates_and_oversized_clusters_match_brute_force(spark):
    tight = (150, 0.02)
    loose = (160, 0.24)
    identical = (40, 0.0)
    vectors = make_clusters(
        tight, loose, identical, (9, 0.1), *[(2, 0.15)] * 30, *[(1, 0.0)] * 100
    )
    vectors = (
        np.concatenate([vectors, vectors[140:160]]).astype(np.float32).astype(float)
    )
    adjacency = adjacency_matrix(vectors)
    component_ids = min_reachable_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    df = table(spark, list(enumerate(vectors.tolist())), "float")
    assert collect_sorted_rows(
        find_embedding_duplicates(df, effort=SMALL_DESCENT_CONFIG), *COLUMNS
    ) == sort_rows(expected)


def test_border_points_and_clusters_merge_into_dense_cluster(spark):
    cluster, border = make_dense_cluster_with_border_points(1500, 30)
    border_cluster = border[0] + 1e-5 * np.random.default_rng(1).standard_normal(
        (20, 64)
    )
    vectors = np.concatenate([border, cluster, border_cluster, border[:3], cluster[:5]])
    df = table(spark, list(enumerate(vectors.tolist())))
    groups_df = find_embedding_duplicates(
        df, effort=replace(SMALL_DESCENT_CONFIG, max_iterations=2)
    )
    assert len(find_mismatched_rows(groups_df, vectors)) == 0


def test_compares_all_pairs_in_oversized_cell(spark):
    # These vectors are close enough to share cells, but only parallel pairs meet the threshold.
    offsets = 1e-4 * np.random.default_rng(2).standard_normal((150, 24))
    vectors = np.concatenate([1 + offsets, 2 + 2 * offsets])
    rows = [(node, 1, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = create_local_df(
        spark, rows, "node long, copies long, vector array<double>"
    )
    threshold = 1 - 1e-12
    graph = build_neighbour_graph(
        nodes_df, threshold, replace(SMALL_DESCENT_CONFIG, max_iterations=1)
    )
    edges = collect_sorted_rows(
        graph.lists.filter(graph.lists.cosine >= threshold), "node", "neighbour"
    )
    assert len(edges) == 300 and all(
        abs(node - neighbour) == 150 for node, neighbour in edges
    )


def test_recovers_missed_pairs_when_dense_cluster_dominates(spark):
    vectors = make_clusters((3000, 0.02), *[(2, 0.25)] * 20)
    df = table(spark, list(enumerate(vectors.tolist())))
    groups_df = find_embedding_duplicates(
        df, effort=replace(SMALL_DESCENT_CONFIG, projections=1, max_iterations=1)
    )
    assert len(find_mismatched_rows(groups_df, vectors)) == 0
    assert groups_df.first().audited_recall == 1


def test_nn_descent_improves_recall_and_grows_neighbour_lists(spark):
    vectors = make_clusters(*[(10, 0.25)] * 60)
    rows = [(node, 1, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = create_local_df(
        spark, rows, "node long, copies long, vector array<double>"
    )
    config = replace(SMALL_DESCENT_CONFIG, projections=2, min_gain=0.05)
    adjacency = adjacency_matrix(vectors)

    initial_graph = build_neighbour_graph(
        nodes_df, 0.9, replace(config, max_iterations=1)
    )
    graph = build_neighbour_graph(nodes_df, 0.9, config)
    edges = collect_sorted_rows(
        graph.lists.filter("cosine >= 0.9"), "node", "neighbour"
    )
    assert initial_graph.recall < 0.9 < 0.99 <= graph.recall
    assert (
        all(adjacency[edge] for edge in edges) and len(edges) >= 0.99 * adjacency.sum()
    )
    assert len(edges) > config.neighbours * len(vectors)


@pytest.mark.parametrize("n_planes", [7, 18])
def test_projection_cells_beat_eight_hyperplane_lsh_tables_on_borderline_recall(
    n_planes,
):
    rng = np.random.default_rng(7)
    vectors, orthogonal = np.linalg.qr(rng.standard_normal((5000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    neighbours = 0.9 * vectors + math.sqrt(0.19) * orthogonal
    cells, neighbour_cells = np.split(
        assign_projection_cells(
            np.concatenate([vectors, neighbours]), 2**n_planes, rng
        ),
        2,
    )
    lsh_collision_prob = (1 - math.acos(0.9) / math.pi) ** n_planes
    assert (
        np.mean(cells != neighbour_cells) ** DescentConfig().projections
        < (1 - lsh_collision_prob) ** 8
    )
    assert np.mean(cells == np.roll(neighbour_cells, 1)) < 2 / 2**n_planes + 0.001


@pytest.mark.parametrize("n_axes", [2, 24, 768])
def test_quantized_vectors_stay_within_error_bound(spark, n_axes):
    rng = np.random.default_rng(n_axes)
    vectors = rng.standard_cauchy((200, n_axes)) * 10.0 ** rng.integers(
        -200, 200, (200, 1)
    )
    df = table(spark, list(enumerate(vectors.tolist())))
    original, quantized = (
        df.select("embedding", quantize_vector("embedding")).toArrow().columns
    )
    cosines = (l2_normalise(original) * l2_normalise(quantized)).sum(axis=1)
    assert (
        np.arccos(np.minimum(cosines, 1))
        <= quantization_errors(to_contiguous_array(quantized))
    ).all()


def test_borderline_pairs_are_rescored_at_full_precision(spark):
    rng = np.random.default_rng(3)
    base_vectors, orthogonal = np.linalg.qr(
        rng.standard_normal((100, 32, 2))
    ).Q.transpose(2, 0, 1)
    cosines = 0.9 + np.resize([1e-9, -1e-9], (100, 1))
    vectors = np.concatenate(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    groups_df = find_embedding_duplicates(
        table(spark, list(enumerate(vectors.tolist())))
    )
    assert collect_sorted_rows(groups_df, "vec_id", "n_links") == sort_rows(
        [(n, 1 - n % 2) for n in range(200)]
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (30, [1.0, 0.0, 0.0, 0.0]),
        (31, [0.9000001, math.sqrt(0.19), 0.0, 0.0]),
        (32, [0.8999999, 0.0, math.sqrt(0.19), 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24, 32]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert collect_sorted_rows(
        find_embedding_duplicates(table(spark, rows)), *COLUMNS
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [])).isEmpty()
