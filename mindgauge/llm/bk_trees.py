"""BK-trees (Burkhard and Keller 1973) over 64-bit values, built and searched level by level."""

from dataclasses import dataclass

import numpy as np

from mindgauge.llm.arrays import lengths_to_offsets, ragged_indices
from mindgauge.llm.components import contract_to_stars

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Forest:
    """A forest of BK-trees, with child nodes keyed by Hamming distance to their parent.

    Node `i` stores `values[i]` and has parent `parents[i]`; a root is its own parent.
    """

    values: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, roots: np.ndarray) -> "Forest":
        """Build a forest by inserting each `values[i]` into the tree rooted at node `roots[i]`."""
        parents = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(values)))
        while len(pending):
            parent_ids = parents[pending]
            edges = parent_ids * _NUM_DISTANCES + hamming_distance(
                values[pending], values[parent_ids]
            )
            _, first_idx, inverse_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_idx][inverse_idx]
            pending, children = (
                pending[pending != children],
                children[pending != children],
            )
            parents[pending] = children
        return cls(values, parents)

    def links(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return value pairs that connect each query to all values within `radius` in its tree.

        At a node at distance d, the triangle inequality limits the search to edges from d - radius
        to d + radius. Matches are contracted to star graphs after each batch, so there are fewer
        pairs than values even when all values match each other.
        """
        children = np.flatnonzero(self.parents != np.arange(len(self.values)))
        parent_ids = self.parents[children]
        edges = parent_ids * _NUM_DISTANCES + hamming_distance(
            self.values[children], self.values[parent_ids]
        )
        children = children[np.argsort(edges)]
        edge_offsets = lengths_to_offsets(
            np.bincount(edges, minlength=len(self.values) * _NUM_DISTANCES)
        )

        src = dst = np.zeros(0, self.values.dtype)
        batch_size = max(1, _VISITS_PER_BATCH // len(self.values))
        for start in range(0, len(queries), batch_size):
            active_queries = queries[start : start + batch_size]
            nodes = roots[start : start + batch_size]
            matches = [(src, dst)]
            while len(nodes):
                distances = hamming_distance(active_queries, self.values[nodes])
                is_match = distances <= radius
                matches.append((active_queries[is_match], self.values[nodes[is_match]]))
                distance_start = np.maximum(distances - radius, 0)
                distance_stop = np.minimum(distances + radius + 1, _NUM_DISTANCES)
                edge_starts = edge_offsets[nodes * _NUM_DISTANCES + distance_start]
                visit_idx, positions = ragged_indices(
                    edge_offsets[nodes * _NUM_DISTANCES + distance_stop] - edge_starts
                )
                active_queries = active_queries[visit_idx]
                nodes = children[edge_starts[visit_idx] + positions]
            src, dst = contract_to_stars(*map(np.concatenate, zip(*matches)))
        return src, dst


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
