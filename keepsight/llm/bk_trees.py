"""Vectorised BK-trees over 64-bit fingerprints, stored in flat arrays (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance
from the node. If a query is at distance `d` from a node, the triangle inequality limits its matches to
the subtrees under edges `d - radius` to `d + radius`, so the search prunes all other edges.

A forest is stored as an array of `nodes` and an array of parent indices. A root is its own parent.
"""

from collections.abc import Iterator

import numpy as np

_DISTANCE_COUNT = 65
_MAX_VISITS_AT_ONCE = 1 << 13


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two fingerprint arrays."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each node under its root and return the parent indices. Nodes must be distinct within a tree."""
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(nodes)))
    while len(pending):
        edge_keys = parents[pending] * _DISTANCE_COUNT + hamming(
            nodes[pending], nodes[parents[pending]]
        )
        # The first node for each (parent, distance) edge becomes the child; the rest descend into its subtree.
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents


def search(
    nodes: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree for all matches within `radius`, yielding bounded batches of (query, node) indices."""
    children, child_offsets, edge_masks = _build_child_index(nodes, parents)
    below_range_masks = _edge_masks_up_to(np.arange(_DISTANCE_COUNT) - radius - 1)
    in_range_masks = (
        _edge_masks_up_to(np.arange(_DISTANCE_COUNT) + radius) & ~below_range_masks
    )
    stack = [(np.arange(len(queries)), roots.astype(np.int64))]
    while stack:
        query_indices, node_indices = stack.pop()
        if len(query_indices) > _MAX_VISITS_AT_ONCE:
            stack.append(
                (
                    query_indices[_MAX_VISITS_AT_ONCE:],
                    node_indices[_MAX_VISITS_AT_ONCE:],
                )
            )
            query_indices = query_indices[:_MAX_VISITS_AT_ONCE]
            node_indices = node_indices[:_MAX_VISITS_AT_ONCE]
        distances = hamming(queries[query_indices], nodes[node_indices])
        matches = np.flatnonzero(distances <= radius)
        yield query_indices[matches], node_indices[matches]

        fanout = np.bitwise_count(edge_masks[node_indices] & in_range_masks[distances])
        active = np.flatnonzero(fanout > 0)
        if len(active):
            query_indices = query_indices[active]
            node_indices = node_indices[active]
            fanout = fanout[active].astype(np.int64)
            end_offsets = (
                child_offsets[node_indices]
                + np.bitwise_count(
                    edge_masks[node_indices] & below_range_masks[distances[active]]
                )
                + fanout
            )
            child_positions = np.repeat(
                end_offsets - np.cumsum(fanout), fanout
            ) + np.arange(fanout.sum())
            stack.append((np.repeat(query_indices, fanout), children[child_positions]))


def _build_child_index(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return children sorted by (parent, distance), and per-node offsets and edge masks (bit `d - 1` for distance `d`)."""
    distances = hamming(nodes, nodes[parents])
    children = np.argsort(parents * _DISTANCE_COUNT + distances)
    children = children[distances[children] > 0]
    edge_masks = np.zeros(len(nodes), np.uint64)
    np.bitwise_or.at(
        edge_masks,
        parents[children],
        np.uint64(1) << (distances[children] - 1).astype(np.uint64),
    )
    child_counts = np.bitwise_count(edge_masks).astype(np.int64)
    return children, np.cumsum(child_counts) - child_counts, edge_masks


def _edge_masks_up_to(distances: np.ndarray) -> np.ndarray:
    return np.array(
        [
            (1 << distance) - 1
            for distance in distances.clip(0, _DISTANCE_COUNT - 1).tolist()
        ],
        np.uint64,
    )
