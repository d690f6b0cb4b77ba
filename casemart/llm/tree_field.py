"""A tree-structured conditional random field (CRF) with binary node states.

Each node has one potential over its parent's state and its own, log-linear in the node's features.
Roots have a virtual parent in state 1. Sum-product message passing, with an upward and a downward
pass, gives exact marginals. All trees in a batch are processed together, level by level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Adam decay rates for the first and second moment estimates (Kingma and Ba, ICLR 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class TreeStructure:
    """A forest defined by ``parent`` indices, with non-roots grouped by depth into ``levels``."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depth))[:-1]
        )

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of all its descendants."""
        values = values.copy()
        for nodes in reversed(self.levels):
            combine.at(values, self.parent[nodes], values[nodes])
        return values

    def downward(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate each node's value with those of all its ancestors."""
        values = values.copy()
        for nodes in self.levels:
            values[nodes] = combine(values[nodes], values[self.parent[nodes]])
        return values


@dataclass(frozen=True)
class TrainingBatch:
    """A batch of trees with the ground-truth state of every node."""

    shape: TreeStructure
    features: np.ndarray
    states: np.ndarray


def compute_edge_marginals(
    trees: TreeStructure, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return marginals where ``[node, a, b]`` is P(parent state = a, node state = b)."""
    log_potentials = (features @ weights).reshape(-1, 2, 2).astype(np.float64)
    child_messages = np.zeros((len(log_potentials), 2))
    conditionals = np.empty_like(log_potentials)
    for nodes in [*reversed(trees.levels), trees.roots]:
        log_joint = log_potentials[nodes] + child_messages[nodes, None, :]
        message = np.logaddexp(log_joint[:, :, 0], log_joint[:, :, 1])
        conditionals[nodes] = np.exp(log_joint - message[:, :, None])
        if nodes is not trees.roots:
            np.add.at(child_messages, trees.parent[nodes], message)

    marginals = conditionals
    marginals[trees.roots, 0] = 0
    for nodes in trees.levels:
        marginals[nodes] *= marginals[trees.parent[nodes]].sum(axis=1)[:, :, None]
    return marginals


def fit_weights(
    batches: Sequence[TrainingBatch],
    steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> np.ndarray:
    """Use Adam to maximize the log-likelihood minus ``l2_penalty`` times the squared weights.

    The log-likelihood gradient is the observed minus the expected feature total per state pair.
    """
    weights, moment1, moment2 = np.zeros(
        (3, batches[0].features.shape[1], 4), np.float32
    )
    for step in range(1, steps + 1):
        batch = batches[step % len(batches)]
        parent_states = np.append(batch.states, 1)[batch.shape.parent]
        residuals = -compute_edge_marginals(batch.shape, batch.features, weights)
        residuals[np.arange(len(residuals)), parent_states, batch.states] += 1
        gradient = (
            batch.features.T
            @ residuals.reshape(-1, 4).astype(np.float32)
            / len(residuals)
        )
        gradient -= 2 * l2_penalty * weights

        moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
        moment2 += (1 - _SQUARE_DECAY) * (gradient**2 - moment2)
        rms = np.sqrt(moment2 / (1 - _SQUARE_DECAY**step)) + 1e-8
        weights += (
            learning_rate * (1 - step / steps) * moment1 / (1 - _MEAN_DECAY**step) / rms
        )
    return weights
