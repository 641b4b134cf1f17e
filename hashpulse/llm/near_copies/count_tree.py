"""An R-tree of count vectors, based on Zhang et al. (2017).

Shingles are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The same sum against a bounding
box's upper corner bounds the overlap with every set inside, so a search can prune whole subtrees.
"""

from collections.abc import Iterator

import numpy as np

from hashpulse.llm.texts import Lists

LEAF_SIZE = 16
FAN_OUT = 4
# The bound is only selective when groups hold few shingles, so the group count scales with set size.
SHINGLES_PER_GROUP = 2
MIN_GROUPS = 16


def build_count_vectors(sets: Lists) -> np.ndarray:
    """Return a matrix of shingle counts with one row per set and one column per group."""
    n_groups = max(len(sets.values) // (SHINGLES_PER_GROUP * len(sets)), MIN_GROUPS)
    counts = np.bincount(
        sets.rows() * n_groups + sets.values % n_groups, minlength=len(sets) * n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(len(sets), n_groups)


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (summed_sizes - overlap)


class CountTree:
    """An R-tree node over ``rows`` of ``points``, bulk-loaded by splitting the widest dimension.

    Set size is treated as an extra dimension, since sets of very different sizes are never similar.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self._points = points
        self._sizes = sizes
        self._rows = rows
        node_points = points[rows]
        self._corner = node_points.max(axis=0)
        self._least = sizes[rows].min()
        self._most = sizes[rows].max()
        self._children = []
        if len(rows) > LEAF_SIZE:
            extents = self._corner - node_points.min(axis=0)
            by_size = self._most - self._least > max(extents.max(), self._least // 8)
            ordered = rows[
                np.argsort(sizes[rows] if by_size else node_points[:, extents.argmax()])
            ]
            parts = np.array_split(ordered, min(FAN_OUT, -(-len(rows) // LEAF_SIZE)))
            self._children = [CountTree(points, sizes, part) for part in parts]

    def search(self, probes: np.ndarray, percent: int) -> Iterator[np.ndarray]:
        """Yield ``(probe, row)`` candidate arrays covering all pairs at least ``percent`` similar."""
        bound = np.minimum(self._points[probes], self._corner).sum(
            axis=1, dtype=np.int64
        )
        bound = np.minimum(bound, self._most)
        summed_sizes = self._sizes[probes] + np.maximum(bound, self._least)
        probes = probes[is_similar(bound, summed_sizes, percent)]
        if not len(probes):
            return
        for child in self._children:
            yield from child.search(probes, percent)
        if not self._children:
            minima = np.minimum(self._points[probes, None], self._points[self._rows])
            summed_sizes = self._sizes[probes, None] + self._sizes[self._rows]
            is_candidate = is_similar(
                minima.sum(axis=2, dtype=np.int64), summed_sizes, percent
            )
            probe, row = np.nonzero(is_candidate)
            yield np.column_stack([probes[probe], self._rows[row]])
