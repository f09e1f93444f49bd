"""Scan one inverted list with adaptive dimension sampling (based on Gao and Long 2023).

After a random rotation, the fraction of the squared distance between two vectors that lies in the
first d of D dimensions follows a Beta(d/2, (D - d)/2) distribution. The scan reads one block of
dimensions at a time and prunes a candidate as soon as its partial distance makes it unlikely to
enter the top k. Candidates that pass every test are scored exactly.
"""

from dataclasses import dataclass

import numpy as np

_VALUES_PER_BATCH = 2**22
_CANDIDATE_BLOCK_ROWS = 128
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """Original vectors, their norms, and their rotated unit vectors as `blocks[block][row]`."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        originals: np.ndarray,
        rotation: np.ndarray,
        block_width: int,
    ) -> "Vectors":
        """Normalize and rotate vectors, storing each block of dimensions contiguously."""
        norms = np.linalg.norm(originals, axis=1)
        rotated = ((originals / norms[:, None]) @ rotation).astype(np.float32)
        blocks = np.stack(np.hsplit(rotated, len(rotation) // block_width))
        return cls(ids, originals, norms, blocks)

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows], self.originals[rows], self.norms[rows], self.blocks[:, rows]
        )


def scan(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    n_sigmas: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` inner products at or above its minimum score, and their ids.

    Rows with fewer than `k` results are padded with -inf scores. Candidates must be sorted by
    ascending id, so ties go to the smaller id. A query's own id is excluded. A candidate is pruned
    when its partial distance is more than `n_sigmas` standard deviations above the expected value.
    """
    scores = np.full((len(min_scores), k), -np.inf)
    ids = np.zeros((len(min_scores), k), np.int64)
    batch_size = max(
        1, _VALUES_PER_BATCH // (_CANDIDATE_BLOCK_ROWS * candidates.originals.shape[1])
    )
    for query_start in range(0, len(min_scores), batch_size):
        rows = slice(query_start, query_start + batch_size)
        for candidate_start in range(0, len(candidates.ids), _CANDIDATE_BLOCK_ROWS):
            candidate_batch = candidates[
                candidate_start : candidate_start + _CANDIDATE_BLOCK_ROWS
            ]
            thresholds = np.maximum(min_scores[rows], scores[rows, -1])
            batch_scores = _prune_and_score(
                queries[rows], thresholds, candidate_batch, n_sigmas
            )
            scores[rows], ids[rows] = merge_top_k(
                scores[rows], ids[rows], batch_scores, candidate_batch.ids
            )
    return scores, ids


def prune_candidates(
    queries: Vectors, thresholds: np.ndarray, candidates: Vectors, n_sigmas: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that may still reach the query's threshold."""
    n_blocks, _, block_width = candidates.blocks.shape
    dim_fractions = np.arange(1, n_blocks + 1) / n_blocks
    max_fractions = np.minimum(
        dim_fractions
        + n_sigmas
        * np.sqrt(
            dim_fractions * (1 - dim_fractions) / (n_blocks * block_width / 2 + 1)
        ),
        1,
    )
    # An inner product reaches the threshold if the unit vectors are within this squared distance.
    max_dist = (
        2
        - 2 * thresholds[:, None] / np.outer(queries.norms, candidates.norms)
        + _ROUNDING_TOLERANCE
    )
    query_block = queries.blocks[0]
    candidate_block = candidates.blocks[0]
    partial_dist = (
        (query_block**2).sum(axis=1)[:, None]
        + (candidate_block**2).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    keep_mask = (partial_dist <= max_dist * max_fractions[0]) & (
        queries.ids[:, None] != candidates.ids
    )
    (query_idx, candidate_idx), partial_dist, max_dist = (
        np.nonzero(keep_mask),
        partial_dist[keep_mask],
        max_dist[keep_mask],
    )
    for block in range(1, n_blocks):
        diffs = queries.blocks[block].take(query_idx, 0) - candidates.blocks[
            block
        ].take(candidate_idx, 0)
        partial_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = partial_dist <= max_dist * max_fractions[block]
        query_idx, candidate_idx, partial_dist, max_dist = (
            a[keep_mask] for a in (query_idx, candidate_idx, partial_dist, max_dist)
        )
    return query_idx, candidate_idx


def merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each row's running top k, keeping the earlier entry on ties."""
    all_scores = np.hstack([scores, new_scores])
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    top_idx = np.argsort(-all_scores, axis=1, stable=True)[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, top_idx, 1), np.take_along_axis(
        all_ids, top_idx, 1
    )


def _prune_and_score(
    queries: Vectors, thresholds: np.ndarray, candidates: Vectors, n_sigmas: float
) -> np.ndarray:
    query_idx, candidate_idx = prune_candidates(
        queries, thresholds, candidates, n_sigmas
    )
    exact_scores = (
        queries.originals[query_idx] * candidates.originals[candidate_idx]
    ).sum(axis=1)
    scores = np.full((len(thresholds), len(candidates.ids)), -np.inf)
    scores[query_idx, candidate_idx] = np.where(
        exact_scores >= thresholds[query_idx], exact_scores, -np.inf
    )
    return scores
