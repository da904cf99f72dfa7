"""A vantage-point tree over integer points, with exact best-first nearest-neighbour search.

Each internal node has a vantage point and splits its remaining points at the median distance into two children,
storing the distance range of each. By the triangle inequality, these ranges give a lower bound on the distance from
a query vector to any point in a child. The bounds only guide traversal; neighbours are chosen by exact integer
squared distances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 4
_LEAF = -1
# Square roots are inexact, so distance ranges and search radii are widened by far more than any rounding error.
_TOLERANCE = 1e-9
# Query vectors are searched in blocks whose components and queues take at most this many array elements.
_BLOCK_CELLS = 1 << 19


def to_overflow_safe_arrays(*arrays: np.ndarray) -> list[np.ndarray]:
    """Return the arrays unchanged if their squared distances fit in int64, otherwise cast to Python integers."""
    max_abs = max(
        max(-int(array.min(initial=0)), int(array.max(initial=0))) for array in arrays
    )
    fits_int64 = arrays[0].shape[1] * (2 * max_abs) ** 2 < 2**63
    return [array if fits_int64 else array.astype(object) for array in arrays]


def _squared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    diff = one - other
    return (diff * diff).sum(axis=-1)


def _root(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(np.float64))


class VantageTree(NamedTuple):
    """An array-backed vantage-point tree rooted at node 0.

    For a leaf, `members` holds its sorted point indices, repeated to fill the row. For an internal node, it holds
    the index of the vantage point.
    """

    points: np.ndarray
    members: np.ndarray
    children: np.ndarray
    # Minimum and maximum distance from the vantage point to a child's points, indexed by node and child.
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> VantageTree:
        """Build a tree from one or more rows of 64-bit integers. Duplicate points are allowed."""
        (safe_points,) = to_overflow_safe_arrays(points)
        nodes, pending = [], [np.arange(len(points))]
        for indices in pending:
            if len(indices) <= _LEAF_SIZE:
                nodes.append(
                    (
                        np.resize(np.sort(indices), _LEAF_SIZE),
                        [_LEAF] * 2,
                        [0.0] * 2,
                        [0.0] * 2,
                    )
                )
                continue
            # Use the point farthest from the parent's vantage point: near the boundary, distances vary the most.
            vantage, others = indices[-1], indices[:-1]
            distances = _root(_squared(safe_points[others], safe_points[vantage]))
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            inner = [distances[half[0]] * (1 - _TOLERANCE) for half in halves]
            outer = [distances[half[-1]] * (1 + _TOLERANCE) for half in halves]
            nodes.append(
                ([vantage] * _LEAF_SIZE, [len(pending), len(pending) + 1], inner, outer)
            )
            pending += [others[half] for half in halves]
        return cls(points, *map(np.array, zip(*nodes)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each vector's nearest point. Ties go to the lowest index."""
        block_size = max(
            1, _BLOCK_CELLS // (_LEAF_SIZE * self.points.shape[1] + len(self.members))
        )
        results = [
            self._search(vectors[i : i + block_size])
            for i in range(0, max(1, len(vectors)), block_size)
        ]
        indices, distances = map(np.concatenate, zip(*results))
        return indices, distances

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first search. Each vector's priority queue is one row of `nodes` and `bounds`."""
        vectors, points = to_overflow_safe_arrays(vectors, self.points)
        best_index = np.zeros(len(vectors), np.int32)
        best_squared = _squared(vectors, points[0])

        def update_best(
            rows: np.ndarray, indices: np.ndarray, squared: np.ndarray
        ) -> None:
            improved = (squared < best_squared[rows]) | (
                (squared == best_squared[rows]) & (indices < best_index[rows])
            )
            best_index[rows[improved]], best_squared[rows[improved]] = (
                indices[improved],
                squared[improved],
            )

        active = np.arange(len(vectors))
        nodes = np.zeros((len(active), 1), np.int64)
        bounds = np.zeros((len(active), 1))
        while len(active):
            slot = np.arange(len(active)), bounds.argmin(axis=1)
            node, bound = nodes[slot], bounds[slot]
            at_leaf = self.children[node, 0] == _LEAF

            rows, members = active[at_leaf], self.members[node[at_leaf]]
            squared = _squared(vectors[rows, None], points[members])
            closest = np.arange(len(rows)), squared.argmin(axis=1)
            update_best(rows, members[closest], squared[closest])

            rows, parent = active[~at_leaf], node[~at_leaf]
            squared = _squared(vectors[rows], points[self.members[parent, 0]])
            update_best(rows, self.members[parent, 0], squared)
            distance = _root(squared)[:, None]
            child_bounds = np.full((len(active), 2), np.inf)
            child_bounds[~at_leaf] = np.maximum(
                self.inner[parent] - distance, distance - self.outer[parent]
            )
            child_bounds = np.maximum(child_bounds, bound[:, None])

            # The first child reuses its parent's queue slot and the second is appended.
            nodes[slot], bounds[slot] = self.children[node, 0], child_bounds[:, 0]
            nodes = np.column_stack([nodes, self.children[node, 1]])
            bounds = np.column_stack([bounds, child_bounds[:, 1]])
            # The radius is inclusive because an equidistant point may have a lower index.
            searching = bounds.min(axis=1) <= _root(best_squared[active]) * (
                1 + _TOLERANCE
            )
            active = active[searching]
            nodes = nodes[searching]
            bounds = bounds[searching]
        return best_index, best_squared
