"""A two-level kd-tree: a spatial partitioner routes points to tasks, each with its own local tree.

The local tree supports incremental nearest-neighbour search (Hjaltason and Samet 1999).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from railreach.llm.arrays import concat_ranges

# A batch's original vectors should fit in one core's cache during verification.
_MAX_BATCH_SIZE = 1024


class SpacePartitioner:
    """Partitions space into cells by recursively splitting at sample medians, `depth` levels deep.

    The depth is reduced if the sample is too small. Node i has children 2i and 2i + 1, and each
    cell is identified by its node index.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth = min(depth, max(len(sample), 1).bit_length() - 1)
        self.count = 1 << self.depth
        self.axes, self.cuts = np.zeros(self.count, np.int64), np.zeros(self.count)
        points_by_node = {1: sample}
        for node in range(1, self.count):
            points = points_by_node.pop(node)
            axis = np.argmax(points.var(axis=0))
            mid = len(points) // 2
            points = points[np.argpartition(points[:, axis], mid)]
            self.axes[node], self.cuts[node] = axis, points[mid, axis]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[:mid],
                points[mid:],
            )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes

    def around(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and the cells within each point's radius, excluding its own cell."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets
            crosses = _squared_norms(far_offsets) <= squared_radii[rows]
            near_nodes = 2 * nodes + (split_offsets >= 0)
            rows = np.concatenate([rows, rows[crosses]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses]])
        return rows[len(points) :], nodes[len(points) :]


class KdTree:
    """A kd-tree that splits on the widest axis until each leaf has at most `leaf_size` points.

    The tree is complete: node i has children 2i and 2i + 1, and the last half of the nodes are leaves.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        self.leaves = 1 << max(0, (len(points) - 1) // leaf_size).bit_length()
        self.order = np.arange(len(points))
        self.spans = np.zeros((2 * self.leaves, 2), np.int64)
        self.spans[1] = 0, len(points)
        self.low, self.high = np.zeros((2, 2 * self.leaves, points.shape[1]))
        for node in range(1, 2 * self.leaves):
            start, end = self.spans[node]
            node_points = points[self.order[start:end]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.leaves:
                axis = np.argmax(self.high[node] - self.low[node])
                mid = len(node_points) // 2
                self.order[start:end] = self.order[start:end][
                    np.argpartition(node_points[:, axis], mid)
                ]
                self.spans[2 * node : 2 * node + 2] = (start, start + mid), (
                    start + mid,
                    end,
                )
        self.points = points[self.order]

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the indices of all points, nearest first, in batches of increasing size.

        Each batch comes with a lower bound on the squared distance of all later points. A node is
        expanded only when the search approaches its bounding box, so a caller that stops early
        leaves most of the tree unvisited.
        """
        frontier = np.array([1])
        lower_bounds = np.zeros(1)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        nodes_per_step, batch_size = 2, 64
        while len(frontier) or len(candidates):
            is_ready = distances <= lower_bounds.min(initial=np.inf)
            if np.count_nonzero(is_ready) >= batch_size or not len(frontier):
                ready = np.flatnonzero(is_ready)
                ready = ready[np.argsort(distances[ready])]
                while len(ready):
                    yield self.order[candidates[ready[:batch_size]]], distances[
                        ready[:batch_size][-1]
                    ]
                    ready = ready[batch_size:]
                    batch_size = min(2 * batch_size, _MAX_BATCH_SIZE)
                candidates = candidates[~is_ready]
                distances = distances[~is_ready]
                continue

            nearest, remaining = np.split(np.argsort(lower_bounds), [nodes_per_step])
            expanded = frontier[nearest]
            internal_nodes = expanded[expanded < self.leaves]
            leaves = expanded[expanded >= self.leaves]
            children = np.concatenate([2 * internal_nodes, 2 * internal_nodes + 1])
            closest_points = np.clip(query, self.low[children], self.high[children])
            frontier = np.concatenate([frontier[remaining], children])
            lower_bounds = np.concatenate(
                [lower_bounds[remaining], _squared_norms(closest_points - query)]
            )
            starts, ends = self.spans[leaves].T
            new_candidates = concat_ranges(starts, ends - starts)
            candidates = np.concatenate([candidates, new_candidates])
            offsets = self.points.take(new_candidates, axis=0)
            offsets -= query
            distances = np.concatenate([distances, _squared_norms(offsets)])
            nodes_per_step *= 2


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
