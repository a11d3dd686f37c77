"""A vantage-point tree over 64-bit fingerprints under Hamming distance.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces",
SODA 1993.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 3


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between int64 fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int16)


@dataclass(frozen=True)
class _SplitNode:
    """An internal node. Points within ``radius`` of ``vantage`` belong to the ``inside`` subtree.

    An integer child is a leaf ID.
    """

    vantage: int
    radius: int
    inside: _SplitNode | int
    outside: _SplitNode | int


class VantageTree:
    """Partitions the entire fingerprint space into numbered leaves."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        """Recursively split the distinct ``points`` until each leaf has at most ``leaf_size``."""
        self.leaves = 0
        self._root = self._grow(np.unique(points), leaf_size, np.random.default_rng(0))

    def route(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of ``points`` that may be within ``reach`` of it.

        By the triangle inequality, flipping ``reach`` bits changes the distance to a vantage point
        by at most ``reach``, which prunes one subtree at most splits. When ``reach`` is zero, each
        point is routed only to the leaf that contains it.
        """
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if not isinstance(node, _SplitNode):
                yield node, indices
                continue
            distance = hamming_distance(points[indices], node.vantage)
            stack.append((node.inside, indices[distance <= node.radius + reach]))
            stack.append((node.outside, indices[distance > node.radius - reach]))

    def _grow(
        self, points: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> _SplitNode | int:
        if len(points) <= leaf_size:
            self.leaves += 1
            return self.leaves - 1
        candidates = points[
            rng.integers(len(points), size=_NUM_VANTAGE_CANDIDATES)
        ].tolist()
        _, radius, vantage = min(
            (*_find_balanced_split(points, vantage), vantage) for vantage in candidates
        )
        is_inside = hamming_distance(points, vantage) <= radius
        children = (
            self._grow(subset, leaf_size, rng)
            for subset in (points[is_inside], points[~is_inside])
        )
        return _SplitNode(vantage, radius, *children)


def _find_balanced_split(points: np.ndarray, vantage: int) -> tuple[int, int]:
    """Return ``(imbalance, radius)`` for the most balanced split with both sides non-empty."""
    cumulative_counts = np.bincount(hamming_distance(points, vantage)).cumsum()[:-1]
    imbalance = np.abs(2 * cumulative_counts - len(points))
    return int(imbalance.min()), int(imbalance.argmin())
