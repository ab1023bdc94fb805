"""A tree-structured conditional random field, with exact marginals computed by sum-product message passing.

Each node has a potential per state based on its features, and each edge a potential per state pair based on its kind.
Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tocsin.llm.adam import Adam
from tocsin.llm.ragged import lengths_to_bounds, row_indices


class Forest:
    """A batch of trees with nodes in topological order (parents first). A root is its own parent.

    Every node must have at least one feature. Feature 0 can serve as padding, since its weight is never trained.
    """

    def __init__(
        self,
        parents: Sequence[int],
        kinds: Sequence[int],
        features: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        depths = [0] * len(parents)
        for node, parent in enumerate(parents):
            depths[node] = depths[parent] + (parent != node)
        self.parents = np.array(parents)
        self.kinds = np.array(kinds)
        self.features = features
        self.bounds = bounds
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"),
            lengths_to_bounds(np.bincount(depths))[1:-1],
        )


@dataclass(frozen=True)
class TreeCRF:
    """Log potentials: ``node_weights[feature, state]`` and ``edge_weights[kind, parent_state, child_state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise (parent state, node state) marginals."""
        beliefs = np.add.reduceat(
            self.node_weights.take(forest.features, axis=0), forest.bounds[:-1]
        )
        pair_probs = np.zeros((len(beliefs), *self.edge_weights.shape[1:]))
        for nodes in reversed(forest.levels):
            joint = self.edge_weights[forest.kinds[nodes]] + beliefs[nodes, None, :]
            upward_messages = np.logaddexp.reduce(joint, axis=2)
            np.add.at(beliefs, forest.parents[nodes], upward_messages)
            pair_probs[nodes] = np.exp(joint - upward_messages[:, :, None])
        node_probs = np.zeros_like(beliefs)
        root_beliefs = beliefs[forest.roots]
        node_probs[forest.roots] = np.exp(
            root_beliefs - np.logaddexp.reduce(root_beliefs, axis=1, keepdims=True)
        )
        # Downward message = parent's marginal / child's upward message. The division was already applied above.
        for nodes in forest.levels:
            pair_probs[nodes] *= node_probs[forest.parents[nodes], :, None]
            node_probs[nodes] = pair_probs[nodes].sum(axis=1)
        return node_probs, pair_probs


def fit_crf(
    initial_crf: TreeCRF,
    forest: Forest,
    labels: np.ndarray,
    fixed_edges: np.ndarray,
    normalized_kinds: Sequence[int],
    steps: int = 80,
    l2_penalty: float = 0.1,
) -> TreeCRF:
    """Maximize the log-likelihood of the node ``labels``, whose gradient is observed minus expected feature counts.

    Edge weights marked in ``fixed_edges`` are frozen. The potentials of ``normalized_kinds`` are constrained to sum
    to one for each parent state, so a child with no evidence does not affect its parent's marginal.
    """
    observed = np.eye(initial_crf.node_weights.shape[1])[labels]
    observed_pairs = observed[forest.parents, :, None] * observed[:, None, :]
    observed_pairs[forest.roots] = 0
    feature_nodes = row_indices(forest.bounds)
    kind_one_hot = np.eye(len(initial_crf.edge_weights))[:, forest.kinds]
    is_normalized = np.isin(np.arange(len(initial_crf.edge_weights)), normalized_kinds)[
        :, None, None
    ]
    node_opt = Adam(initial_crf.node_weights, rate=0.2)
    edge_opt = Adam(initial_crf.edge_weights, rate=0.5)

    def build_crf() -> TreeCRF:
        log_normalizers = np.logaddexp.reduce(edge_opt.weights, axis=2, keepdims=True)
        return TreeCRF(
            node_opt.weights, edge_opt.weights - is_normalized * log_normalizers
        )

    for _ in range(steps):
        crf = build_crf()
        node_probs, pair_probs = crf.marginals(forest)
        errors = (node_probs - observed)[feature_nodes]
        node_grad = np.transpose(
            [
                np.bincount(forest.features, error, len(node_opt.weights))
                for error in errors.T
            ]
        )
        node_grad[0] = 0
        edge_grad = np.tensordot(kind_one_hot, pair_probs - observed_pairs, 1)
        edge_grad -= (
            is_normalized
            * np.exp(crf.edge_weights)
            * edge_grad.sum(axis=2, keepdims=True)
        )
        node_opt.step(node_grad + l2_penalty * node_opt.weights)
        edge_opt.step(~fixed_edges * (edge_grad + l2_penalty * edge_opt.weights))
    return build_crf()
