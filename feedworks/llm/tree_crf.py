"""A conditional random field on trees, with exact inference by sum-product message passing.

Each node has a unary potential per state (the sum of its feature weights), and each edge has a
pairwise potential per parent-child state pair. Trees in a batch are processed together, by level.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class TreeModel(NamedTuple):
    """Log potentials: ``weights`` by feature and state, ``edges`` by parent and child state."""

    weights: np.ndarray
    edges: np.ndarray


class Beliefs(NamedTuple):
    """Node marginals, expected counts of each edge type, and the log partition function."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


def sum_product(
    potentials: np.ndarray,
    edges: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
) -> Beliefs:
    """Pass messages from the leaves up to the roots, then propagate beliefs back down."""
    log_inside = potentials.copy()
    transitions = np.exp(edges)
    upward_messages = []
    for level in levels[:0:-1]:
        scaled, log_scale = _stable_exp(log_inside[level])
        message = scaled @ transitions.T
        np.add.at(log_inside, parent[level], np.log(message) + log_scale)
        upward_messages.append((scaled, message))

    node_marginals = np.empty_like(log_inside)
    edge_counts = np.zeros_like(transitions)
    scaled, log_scale = _stable_exp(log_inside[levels[0]])
    totals = scaled.sum(axis=1, keepdims=True)
    node_marginals[levels[0]] = scaled / totals
    for level, (scaled, message) in zip(levels[1:], reversed(upward_messages)):
        downward_message = node_marginals[parent[level]] / message
        node_marginals[level] = scaled * (downward_message @ transitions)
        edge_counts += transitions * (downward_message.T @ scaled)
    return Beliefs(
        node_marginals, edge_counts, float((np.log(totals) + log_scale).sum())
    )


def marginals(
    model: TreeModel,
    features: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
) -> np.ndarray:
    """Return each node's marginal state probabilities, given its feature indices."""
    return sum_product(
        model.weights[features].sum(axis=1), model.edges, parent, levels
    ).nodes


def fit(
    features: np.ndarray,
    states: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
    shape: tuple[int, int],
    penalty: float = 1.0,
    iterations: int = 80,
) -> TreeModel:
    """Fit the model by L2-regularised maximum likelihood. ``shape`` is (feature count, state count)."""
    feature_count, state_count = shape
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)

    def compute_sufficient_stats(
        node_marginals: np.ndarray, edge_counts: np.ndarray
    ) -> np.ndarray:
        by_pattern = (np.bincount(pattern_ids, column) for column in node_marginals.T)
        by_feature = [
            np.bincount(
                patterns.ravel(), np.repeat(column, patterns.shape[1]), feature_count
            )
            for column in by_pattern
        ]
        return np.concatenate([np.stack(by_feature, axis=1), edge_counts])

    one_hot = np.eye(state_count)[states]
    is_child = parent != np.arange(len(parent))
    observed = compute_sufficient_stats(
        one_hot, one_hot[parent[is_child]].T @ one_hot[is_child]
    )
    # Diagonal preconditioning: use a smaller scale for frequent features to even out the curvature.
    scale = (observed.sum(axis=1, keepdims=True) + 100) ** -0.25

    def loss(scaled_theta: np.ndarray) -> tuple[float, np.ndarray]:
        theta = scaled_theta * scale
        potentials = theta[patterns].sum(axis=1)[pattern_ids]
        beliefs = sum_product(potentials, theta[feature_count:], parent, levels)
        value = beliefs.log_partition + np.vdot(theta, penalty / 2 * theta - observed)
        return (
            value,
            (
                compute_sufficient_stats(beliefs.nodes, beliefs.edges)
                - observed
                + penalty * theta
            )
            * scale,
        )

    theta = _minimise_lbfgs(loss, np.zeros_like(observed), iterations) * scale
    return TreeModel(theta[:feature_count], theta[feature_count:])


def _stable_exp(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each row's maximum to avoid overflow, and return the exponentials and the maxima."""
    row_max = log_values.max(axis=1, keepdims=True)
    return np.exp(log_values - row_max), row_max


def _minimise_lbfgs(loss: Callable, x: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    value, gradient = loss(x)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-5:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(np.vdot(delta_x, step) / np.vdot(delta_x, delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.abs(gradient).max(), gradient)
        )
        step = step * np.vdot(delta_x, delta_grad) / np.vdot(delta_grad, delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - np.vdot(delta_grad, step) / np.vdot(delta_x, delta_grad))
                * delta_x
            )
        while not (trial := loss(x + step))[0] <= value + 1e-4 * np.vdot(
            gradient, step
        ):
            step = step / 2
        if trial[0] == value:
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x
