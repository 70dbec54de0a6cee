"""A tree-structured conditional random field that labels nodes as content (1) or not (0)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from stillwatch.llm.arrays import groups, sizes_to_offsets, sigmoid
from stillwatch.llm.training import Adam

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Forest:
    """A collection of trees, stored as flat arrays indexed by node.

    Attributes:
        parents: The index of each node's parent; ignored for roots.
        depths: The depth of each node, with roots at 0.
        kinds: The type of the edge from each node to its parent, which selects a potential table.
        features: The feature matrix, with one row per node.
    """

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def join(cls, forests: Sequence[Self]) -> Self:
        """Concatenate one or more forests, preserving order."""
        offsets = sizes_to_offsets([len(forest.parents) for forest in forests])
        columns = [
            (f.parents + offset, f.depths, f.kinds, f.features)
            for f, offset in zip(forests, offsets)
        ]
        return cls(*map(np.concatenate, zip(*columns)))

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root node indices, grouped by increasing depth."""
        return [nodes for depth, nodes in groups(self.depths) if depth]


@dataclass(frozen=True)
class TreeModel:
    """A CRF that scores a labelling as its content nodes' weighted features plus edge potentials.

    Attributes:
        weights: One weight per feature.
        potentials: Log potentials indexed by edge type, parent label and child label.
    """

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the exact marginal probability that each node is content."""
        return self._sum_product(forest)[0]

    def fit(self, forest: Forest, labels: np.ndarray, precision: float) -> Self:
        """Return the MAP estimate for ``labels``, under a Gaussian prior centred on this model."""
        model = type(self)(self.weights.copy(), self.potentials.copy())
        optimizer = Adam([model.weights, model.potentials], _LEARNING_RATE)
        children = np.flatnonzero(forest.depths)
        parents = forest.parents[children]
        kinds_one_hot = np.eye(len(self.potentials))[forest.kinds[children]]
        observed = np.eye(4)[2 * labels[parents] + labels[children]].reshape(-1, 2, 2)
        for _ in range(_TRAINING_STEPS):
            marginals, conditionals = model._sum_product(forest)
            parent_probs = np.stack(
                [1 - marginals[parents], marginals[parents]], axis=1
            )
            child_probs = np.stack(
                [1 - conditionals[children], conditionals[children]], axis=2
            )
            edge_errors = np.tensordot(
                kinds_one_hot, parent_probs[:, :, None] * child_probs - observed, (0, 0)
            )
            gradients = [
                (marginals - labels) @ forest.features
                + precision * (model.weights - self.weights),
                edge_errors + precision * (model.potentials - self.potentials),
            ]
            optimizer.step(gradients)
        return model

    def _sum_product(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal and its content probability given each parent label.

        Message passing is vectorized over one level of all trees at a time. The upward pass
        accumulates the log-odds from each node's subtree in ``subtree_logits``; the downward pass
        combines them with the parent's marginal.
        """
        subtree_logits = forest.features @ self.weights
        edge_potentials = self.potentials[forest.kinds]
        for nodes in reversed(forest.levels):
            message = np.logaddexp(
                edge_potentials[nodes, :, 0],
                edge_potentials[nodes, :, 1] + subtree_logits[nodes, None],
            )
            np.add.at(
                subtree_logits, forest.parents[nodes], message[:, 1] - message[:, 0]
            )
        conditionals = sigmoid(
            subtree_logits[:, None]
            + edge_potentials[:, :, 1]
            - edge_potentials[:, :, 0]
        )
        marginals = sigmoid(subtree_logits)
        for nodes in forest.levels:
            parent_probs = marginals[forest.parents[nodes]]
            marginals[nodes] = (1 - parent_probs) * conditionals[
                nodes, 0
            ] + parent_probs * conditionals[nodes, 1]
        return marginals, conditionals
