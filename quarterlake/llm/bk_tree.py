"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, for a query at distance
``d`` from a node, any descendant within ``radius`` of the query is under edges ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarterlake.llm.batches import lengths_to_offsets, concat_ranges

BITS = 64
# Entry d is a bitmask with one bit set for each distance from 1 to d.
EDGE_MASKS_BY_MAX_DISTANCE = np.array(
    [(1 << distance) - 1 for distance in range(BITS + 1)], np.uint64
).view(np.int64)


def bit_count(values: np.ndarray) -> np.ndarray:
    """Count the set bits (popcount) in each 64-bit value."""
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """BK-trees stored contiguously, each in breadth-first order with siblings sorted by distance.

    Bit ``d - 1`` of a node's ``edges`` mask is set if it has a child at distance ``d``. Any child can
    therefore be located by popcount, so no pointers are needed.
    """

    nodes: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> BKForest:
        """Build one tree per sequence of ``fingerprints``, level by level. Each must be non-empty and duplicate-free."""
        tree_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        edges = np.zeros(len(fingerprints), np.int64)
        levels = [offsets[:-1]]
        pending = np.delete(np.arange(len(fingerprints)), levels[0])
        parent_positions = tree_ids[pending]
        while len(pending):
            parents = levels[-1][parent_positions]
            distances = bit_count(fingerprints[pending] ^ fingerprints[parents])
            _, child_positions, parent_positions = np.unique(
                parent_positions * (BITS + 1) + distances,
                return_index=True,
                return_inverse=True,
            )
            np.bitwise_or.at(
                edges, parents[child_positions], 1 << (distances[child_positions] - 1)
            )
            levels.append(pending[child_positions])
            pending = np.delete(pending, child_positions)
            parent_positions = np.delete(parent_positions, child_positions)
        order = np.concatenate(levels)
        order = order[np.argsort(tree_ids[order], kind="stable")]
        return cls(fingerprints[order], edges[order], offsets)

    def search(
        self, queries: np.ndarray, offsets: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within ``radius``. Sequence ``i`` of ``queries`` is looked up in tree ``i``."""
        cumulative_root_counts = np.repeat(
            np.arange(1, len(self.bounds)), np.diff(self.bounds)
        )
        first_child = (
            lengths_to_offsets(bit_count(self.edges))[:-1] + cumulative_root_counts
        )
        node_indices = np.repeat(self.bounds[:-1], np.diff(offsets))
        matches = [np.empty((2, 0), np.int64)]
        while len(node_indices):
            nodes = self.nodes[node_indices]
            edges = self.edges[node_indices]
            distances = bit_count(queries ^ nodes)
            is_match = distances <= radius
            matches.append(np.stack([queries[is_match], nodes[is_match]]))
            num_skipped = bit_count(
                edges
                & EDGE_MASKS_BY_MAX_DISTANCE.take(distances - radius - 1, mode="clip")
            )
            num_to_visit = (
                bit_count(
                    edges
                    & EDGE_MASKS_BY_MAX_DISTANCE.take(distances + radius, mode="clip")
                )
                - num_skipped
            )
            queries = np.repeat(queries, num_to_visit)
            node_indices = concat_ranges(
                first_child[node_indices] + num_skipped, num_to_visit
            )
        return tuple(np.concatenate(matches, axis=1))
