"""Array-backed Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

A node has at most one child per Hamming distance, and that child's entire subtree is at this
distance from the node. A query at distance `d` therefore only needs to follow edges from
`d - radius` to `d + radius`. Construction and search are vectorized across trees, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of (query, node) pairs per search batch, to bound memory usage.
STEPS_AT_ONCE = 1 << 16

_ROOT = -1
# Edge keys are `parent * _STRIDE + distance`, leaving room for any radius on either side.
_STRIDE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit values, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest:
    """A forest with one BK-tree per distinct value of `fingerprint & mask`."""

    def __init__(self, fingerprints: np.ndarray, parents: np.ndarray, mask: int):
        self.fingerprints = fingerprints
        self.parents = parents
        self.mask = mask

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: int) -> BKForest:
        """Build a forest equivalent to inserting the fingerprints in input order."""
        parents = np.full(len(fingerprints), _ROOT)
        pending = np.arange(len(fingerprints))
        edge_keys = fingerprints & mask
        while len(pending):
            # The first node per edge key becomes the child; the rest descend into its subtree.
            _, first_idx, group_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child_idx = pending[first_idx][group_idx]
            pending, parent_idx = (
                pending[pending != child_idx],
                child_idx[pending != child_idx],
            )
            parents[pending] = parent_idx
            edge_keys = parent_idx * _STRIDE + hamming_distance(
                fingerprints[pending], fingerprints[parent_idx]
            )
        return cls(fingerprints, parents, mask)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, node index) with equal masked bits, within `radius`."""
        edge_keys, children = self._edges()
        stack = [self._roots_for(queries)]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > STEPS_AT_ONCE:
                stack.append((query_idx[STEPS_AT_ONCE:], node_idx[STEPS_AT_ONCE:]))
                query_idx = query_idx[:STEPS_AT_ONCE]
                node_idx = node_idx[:STEPS_AT_ONCE]
            distance = hamming_distance(queries[query_idx], self.fingerprints[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]

            center_keys = node_idx * _STRIDE + distance
            starts = np.searchsorted(edge_keys, center_keys - radius)
            counts = np.searchsorted(edge_keys, center_keys + radius, "right") - starts
            if total := counts.sum():
                edge_idx = np.repeat(
                    starts - (counts.cumsum() - counts), counts
                ) + np.arange(total)
                stack.append((np.repeat(query_idx, counts), children[edge_idx]))

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        children = np.flatnonzero(self.parents != _ROOT)
        parent_idx = self.parents[children].astype(np.int64)
        edge_keys = parent_idx * _STRIDE + hamming_distance(
            self.fingerprints[children], self.fingerprints[parent_idx]
        )
        order = np.argsort(edge_keys)
        return edge_keys[order], children[order]

    def _roots_for(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        roots = np.flatnonzero(self.parents == _ROOT)
        roots = roots[np.argsort(self.fingerprints[roots] & self.mask)]
        root_keys = self.fingerprints[roots] & self.mask
        matched_idx = np.flatnonzero(
            np.isin(queries & self.mask, root_keys, kind="sort")
        )
        return (
            matched_idx,
            roots[np.searchsorted(root_keys, queries[matched_idx] & self.mask)],
        )
