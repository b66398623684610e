"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time.

A node has at most one child per Hamming distance. By the triangle inequality, a probe at distance
``d`` from a node can only match in subtrees whose edge distance is between ``d - radius`` and
``d + radius``. A *forest* stores the nodes of several trees in a flat array, sorted by tree id.
"""

from collections.abc import Iterator

import numpy as np

from churnlab.llm.tasks import lengths_to_offsets, concat_ranges

FINGERPRINT_BITS = 64
PROBE_BATCH_SIZE = 512

# A root is the first node of its tree and its own parent.
NODE_DTYPE = np.dtype(
    [("tree", "<i8"), ("fingerprint", "<u8"), ("parent", "<i4"), ("distance", "u1")]
)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).astype(np.int64)


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent.astype(np.int64) * (FINGERPRINT_BITS + 1) + distance


def build_forest(tree_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build a forest by inserting each fingerprint into the tree with the corresponding id."""
    order = np.argsort(tree_ids, kind="stable")
    forest = np.zeros(len(order), NODE_DTYPE)
    forest["tree"], forest["fingerprint"] = tree_ids[order], fingerprints[order]
    node_values = forest["fingerprint"]
    parent = forest["parent"]
    parent[:] = np.searchsorted(tree_ids[order], tree_ids[order])
    pending = np.flatnonzero(parent != np.arange(len(forest)))
    while len(pending):
        distance = _hamming_distance(node_values[pending], node_values[parent[pending]])
        forest["distance"][pending] = distance
        # The first node on each unused edge becomes the child; the rest descend into its subtree.
        edges = _edge_key(parent[pending], distance)
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child = pending[first_idx][edge_idx]
        pending, child = pending[pending != child], child[pending != child]
        parent[pending] = child
    return forest


def search_forest(
    forest: np.ndarray, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(probe, node)`` index batches for all nodes within ``radius`` in a probe's tree."""
    node_values, node_tree_ids = (
        np.ascontiguousarray(forest[name]) for name in ("fingerprint", "tree")
    )
    children = np.flatnonzero(forest["parent"] != np.arange(len(forest)))
    edges = _edge_key(forest["parent"][children], forest["distance"][children])
    children = children[np.argsort(edges)]
    child_offsets = lengths_to_offsets(
        np.bincount(edges, minlength=len(forest) * (FINGERPRINT_BITS + 1))
    )

    roots = np.minimum(np.searchsorted(node_tree_ids, tree_ids), len(forest) - 1)
    valid_probes = np.flatnonzero(node_tree_ids[roots] == tree_ids)
    for start in range(0, len(valid_probes), PROBE_BATCH_SIZE):
        probe = valid_probes[start : start + PROBE_BATCH_SIZE]
        node = roots[probe]
        while len(probe):
            distance = _hamming_distance(fingerprints[probe], node_values[node])
            yield probe[distance <= radius], node[distance <= radius]
            low = child_offsets[_edge_key(node, np.maximum(distance - radius, 0))]
            high = child_offsets[
                _edge_key(node, np.minimum(distance + radius, FINGERPRINT_BITS)) + 1
            ]
            probe = np.repeat(probe, high - low)
            node = children[concat_ranges(low, high - low)]
