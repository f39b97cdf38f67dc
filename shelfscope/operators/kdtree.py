"""A k-d tree (Bentley, 1975) that partitions space into cells with similar point counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LEAF_MARKER = -1
_POINTS_PER_LEAF = 128


class KdTree:
    """A partition of all space into leaves of at most ``leaf_size`` points, unless identical."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        nodes, queue = [], [points]
        for node_id, node_points in enumerate(queue):
            queue[node_id] = None
            extent = (
                np.ptp(node_points, axis=0)
                if len(node_points) > leaf_size
                else np.zeros(1)
            )
            if not extent.any():
                nodes.append((_LEAF_MARKER, 0.0, 0))
                continue
            axis = int(extent.argmax())
            split_value = _median_split_value(node_points[:, axis])
            lower_mask = node_points[:, axis] < split_value
            nodes.append((axis, split_value, len(queue)))
            queue += [node_points[lower_mask], node_points[~lower_mask]]
        self.axis, self.cut, self.lower_child = map(np.array, zip(*nodes))

    def leaves_within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs within each point's radius ``reach``, sorted by point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            is_leaf = self.axis[nodes] == _LEAF_MARKER
            matches.append((rows[is_leaf], nodes[is_leaf]))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            split_offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            lower_mask = split_offset < reach[rows]
            upper_mask = split_offset >= -reach[rows]
            children = self.lower_child[nodes]
            rows = np.concatenate([rows[lower_mask], rows[upper_mask]])
            nodes = np.concatenate([children[lower_mask], children[upper_mask] + 1])
        rows, nodes = map(np.concatenate, zip(*matches))
        order = rows.argsort(kind="stable")
        return rows[order], nodes[order]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point."""
        return self.leaves_within(points, np.zeros(len(points)))[1]


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``n`` nearest points to each query, unsorted."""
    n = min(n, len(points))
    tree = KdTree(points, _POINTS_PER_LEAF)
    indices_by_leaf = dict(_group_by_leaf(np.arange(len(points)), tree.leaf_of(points)))
    best_indices = np.zeros((len(queries), n), dtype=np.int64)
    best_sq_dists = np.full((len(queries), n), np.inf)

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, query_ids in _group_by_leaf(rows, leaves):
            point_ids = indices_by_leaf[leaf]
            axes = zip(queries[query_ids].T, points[point_ids].T)
            sq_dists = np.hstack(
                [best_sq_dists[query_ids], sum((q[:, None] - p) ** 2 for q, p in axes)]
            )
            indices = np.hstack(
                [
                    best_indices[query_ids],
                    np.broadcast_to(point_ids, (len(query_ids), len(point_ids))),
                ]
            )
            top_n = sq_dists.argpartition(n - 1, axis=1)[:, :n]
            best_sq_dists[query_ids] = np.take_along_axis(sq_dists, top_n, axis=1)
            best_indices[query_ids] = np.take_along_axis(indices, top_n, axis=1)

    query_leaves = tree.leaf_of(queries)
    search_leaves(np.arange(len(queries)), query_leaves)
    rows, leaves = tree.leaves_within(queries, np.sqrt(best_sq_dists.max(axis=1)))
    unvisited = leaves != query_leaves[rows]
    search_leaves(rows[unvisited], leaves[unvisited])
    return best_indices, np.sqrt(best_sq_dists)


def _median_split_value(values: np.ndarray) -> float:
    """Return a threshold between two distinct values, as close to the median as ties allow."""
    sorted_values = np.sort(values)
    boundaries = np.flatnonzero(np.diff(sorted_values)) + 1
    split_index = boundaries[np.abs(boundaries - len(values) / 2).argmin()]
    below = sorted_values[split_index - 1]
    above = sorted_values[split_index]
    return max((below + above) / 2, np.nextafter(below, above))


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = leaves.argsort(kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves, np.split(rows[order], starts[1:]))
