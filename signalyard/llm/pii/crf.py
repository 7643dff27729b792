"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect distant similar tokens. All edges of one type share
a potential table. Together the two edge types form cycles, so marginals are estimated by iterative message
passing, vectorized over all tokens in a batch of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PROPAGATION_ITERATIONS = 12
_STEP_SIZE = 1.0


@dataclass(frozen=True)
class Graph:
    """`features[token]` holds row indices into the weight table. `edges` holds the chain edges, then the skip
    edges, as arrays of (earlier, later) tokens. Within an array, a token appears at most once on each side.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Weights:
    """Log potentials: `unary[feature, label]` and `pairwise[edge type, earlier label, later label]`."""

    unary: np.ndarray
    pairwise: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label for each token."""
    return _propagate_beliefs(graph, weights)[0]


def compute_unary_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the probability of each label for each token, using only that token's features."""
    scores = sum(weights.unary[column] for column in graph.features.T)
    return _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    steps: int,
    penalty: float,
) -> Weights:
    """Maximize the L2-regularized conditional likelihood with AdaGrad, using beliefs as approximate marginals."""
    weights = Weights(
        np.zeros((n_features, n_labels)),
        np.zeros((len(graph.edges), n_labels, n_labels)),
    )
    params = weights.unary, weights.pairwise
    accumulators = [np.ones_like(param) for param in params]
    one_hot_labels = np.eye(n_labels)[labels]
    for _ in range(steps):
        for param, accumulator, gradient in zip(
            params,
            accumulators,
            _compute_gradient(graph, weights, one_hot_labels),
            strict=True,
        ):
            gradient -= penalty * param
            accumulator += gradient**2
            param += _STEP_SIZE * gradient / np.sqrt(accumulator)
    return weights


def _propagate_beliefs(
    graph: Graph, weights: Weights
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run loopy belief propagation, returning the beliefs and each edge type's backward and forward messages."""
    beliefs = compute_unary_marginals(graph, weights)
    messages = [np.ones((2, edges.shape[1], beliefs.shape[1])) for edges in graph.edges]
    for _ in range(_PROPAGATION_ITERATIONS):
        for edges, potentials, (backward, forward) in zip(
            graph.edges, np.exp(weights.pairwise), messages, strict=True
        ):
            _update_messages(beliefs, edges, potentials, heard=backward, said=forward)
            _update_messages(
                beliefs, edges[::-1], potentials.T, heard=forward, said=backward
            )
    return _normalize_rows(beliefs), messages


def _update_messages(
    beliefs: np.ndarray,
    edges: np.ndarray,
    potentials: np.ndarray,
    heard: np.ndarray,
    said: np.ndarray,
) -> None:
    """Update outgoing messages (`said`) and beliefs in place, dividing out each edge's incoming message (`heard`)."""
    senders, receivers = edges
    new_messages = _normalize_rows((beliefs[senders] / heard) @ potentials)
    beliefs[receivers] *= new_messages / said
    said[:] = new_messages


def _compute_gradient(
    graph: Graph, weights: Weights, one_hot_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected counts for every feature-label pair and every pair of labels."""
    beliefs, messages = _propagate_beliefs(graph, weights)
    unary_grad = np.zeros_like(weights.unary)
    for label, residual in enumerate((one_hot_labels - beliefs).T):
        unary_grad[:, label] = np.bincount(
            graph.features.ravel(),
            residual.repeat(graph.features.shape[1]),
            len(unary_grad),
        )
    pairwise_grads = []
    for (earlier, later), potentials, (backward, forward) in zip(
        graph.edges, np.exp(weights.pairwise), messages, strict=True
    ):
        left = beliefs[earlier] / backward
        right = beliefs[later] / forward
        left /= ((left @ potentials) * right).sum(axis=1, keepdims=True)
        pairwise_grads.append(
            one_hot_labels[earlier].T @ one_hot_labels[later]
            - potentials * (left.T @ right)
        )
    return unary_grad, np.stack(pairwise_grads)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
