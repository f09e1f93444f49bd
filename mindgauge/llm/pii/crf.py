"""A skip-chain conditional random field (Sutton and McCallum 2004) with loopy belief propagation.

Chain edges connect adjacent tokens. Skip edges connect mentions of the same token and share one
table of potentials. They form a binary tree instead of a clique, so the edge count is linear, and
evidence at one mention still propagates to all others within a few sweeps.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np

CHAIN, SKIP = 0, 1
# Potential table for each edge type: to the next token, and to a mention's first and second child.
EDGE_TABLES = (CHAIN, SKIP, SKIP)
NO_FEATURE = 0

_TOLERANCE = 0.01
_UNDAMPED_SWEEPS = 50


@dataclass(frozen=True)
class Graph:
    """Nodes with their text index, `features[template, node]` and up to two edges of each type.

    `neighbours[2 * edge_type, node]` is the node's predecessor along edges of that type, and
    `neighbours[2 * edge_type + 1, node]` is its successor; -1 means there is none.
    """

    texts: np.ndarray
    features: np.ndarray
    neighbours: np.ndarray

    def edges(self, edge_type: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and destination nodes of all edges of the given type."""
        src = np.flatnonzero(self.neighbours[2 * edge_type + 1] >= 0)
        return src, self.neighbours[2 * edge_type + 1, src]


@dataclass(frozen=True)
class CrfModel:
    """CRF log potentials: `unary[feature, label]` and `pairwise[table, src label, dst label]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    def decode(self, graph: Graph) -> np.ndarray:
        """Return the most probable labels, using max-product belief propagation.

        No edge favors another label over label 0, so message passing is skipped for texts in which
        every node already favors label 0.
        """
        evidence = self._evidence(graph)
        is_active = np.isin(graph.texts, graph.texts[evidence.argmax(axis=1) > 0])
        pruned_graph = replace(
            graph, neighbours=np.where(is_active, graph.neighbours, -1)
        )
        return self._propagate(pruned_graph, evidence, _max_product)[0].argmax(axis=1)

    def marginals(
        self, graph: Graph, max_sweeps: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal label probabilities and the sum-product messages."""
        return self._propagate(graph, self._evidence(graph), np.matmul, max_sweeps)

    def _evidence(self, graph: Graph) -> np.ndarray:
        return _normalize_rows(
            np.exp(sum(self.unary.take(row, 0) for row in graph.features))
        )

    def _propagate(
        self,
        graph: Graph,
        beliefs: np.ndarray,
        product_fn: Callable,
        max_sweeps: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return the beliefs and `messages[direction, node, label]`.

        Stops at convergence or after `max_sweeps`. Only nodes whose incoming messages changed send
        again. Damping increases in later sweeps, so that even a frustrated cycle converges.
        """
        directions = range(len(graph.neighbours))
        potentials = np.exp(self.pairwise[list(EDGE_TABLES)])
        messages = np.ones((len(directions), *beliefs.shape))
        is_pending, sweep = graph.neighbours >= 0, 0
        while is_pending.any() and sweep < max_sweeps:
            sweep += 1
            for direction in directions:
                senders = np.flatnonzero(is_pending[direction])
                receivers = graph.neighbours[direction, senders]
                reverse = direction ^ 1
                table = (
                    potentials[direction // 2]
                    if direction % 2
                    else potentials[direction // 2].T
                )
                cavity_beliefs = beliefs.take(senders, 0) / messages[direction].take(
                    senders, 0
                )
                new_messages = _normalize_rows(product_fn(cavity_beliefs, table))
                update_ratio = new_messages / messages[reverse].take(receivers, 0)
                if sweep > _UNDAMPED_SWEEPS:
                    update_ratio **= _UNDAMPED_SWEEPS / sweep
                messages[reverse, receivers] *= update_ratio
                beliefs[receivers] *= update_ratio
                changed = receivers[_row_totals(np.abs(update_ratio - 1)) > _TOLERANCE]
                is_pending[direction] = False
                for outgoing in set(directions) - {reverse}:
                    is_pending[outgoing, changed] = (
                        graph.neighbours[outgoing, changed] >= 0
                    )
        return _normalize_rows(beliefs), messages

    def _gradients(self, graph: Graph, targets: np.ndarray) -> list[np.ndarray]:
        """Return observed minus expected counts for each feature and each label pair."""
        beliefs, messages = self.marginals(graph, max_sweeps=5)
        features = graph.features.ravel()
        errors = np.tile((targets - beliefs).T, len(graph.features))
        unary = np.column_stack(
            [np.bincount(features, row, len(self.unary)) for row in errors]
        )
        pairwise = np.zeros_like(self.pairwise)
        for edge_type, table_idx in enumerate(EDGE_TABLES):
            (src, dst), table = graph.edges(edge_type), np.exp(self.pairwise[table_idx])
            src_cavity = beliefs[src] / messages[2 * edge_type + 1, src]
            dst_cavity = beliefs[dst] / messages[2 * edge_type, dst]
            expected = table * (
                src_cavity.T / _row_totals(src_cavity @ table * dst_cavity) @ dst_cavity
            )
            pairwise[table_idx] += targets[src].T @ targets[dst] - expected
        off_diagonal = 1 - np.eye(targets.shape[1])
        pairwise[SKIP] = off_diagonal * np.sum(off_diagonal * pairwise[SKIP])
        return [unary, pairwise]


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 60,
    l2_penalty: float = 0.02,
) -> CrfModel:
    """Maximize the L2-regularized conditional likelihood using Adam with linear learning rate decay.

    Skip edges share a single weight, the penalty for mismatched labels. Label 0 is the background,
    and no label pair scores higher than (0, 0). Edges therefore propagate evidence but never create
    it, however often a text repeats a line.
    """
    model = CrfModel(
        np.zeros((n_features, n_labels)), np.zeros((2, n_labels, n_labels))
    )
    targets = np.eye(n_labels)[labels]
    params = (model.unary, model.pairwise)
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(steps):
        for param, (mean, mean_sq), grad in zip(
            params, moments, model._gradients(graph, targets)
        ):
            grad = grad - l2_penalty * param
            mean += 0.3 * (grad - mean)
            mean_sq += 0.2 * (grad**2 - mean_sq)
            param += 0.6 * (1 - step / steps) * mean / np.sqrt(mean_sq + 1e-4)
        model.unary[NO_FEATURE] = 0
        model.pairwise[:] = np.minimum(model.pairwise - model.pairwise[:, :1, :1], 0)
    return model


def _max_product(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    return reduce(np.maximum, map(np.multiply.outer, rows.T, table))


def _row_totals(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[1])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / _row_totals(rows)[:, None]
