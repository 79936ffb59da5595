"""Sum-product message passing, vectorized over a batch of trees."""

from typing import NamedTuple

import numpy as np


class TreePosterior(NamedTuple):
    marginals: np.ndarray
    expected_pairs: np.ndarray
    log_partition: float


def sum_product(
    scores: np.ndarray, pair_scores: np.ndarray, parents: np.ndarray, depths: np.ndarray
) -> TreePosterior:
    """Compute exact marginals from unary and pairwise log potentials (parent states in rows, child states in columns).

    Messages are batched by depth: an upward pass to the roots, followed by a downward pass.
    """
    roots, *levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
    subtree_scores = scores.astype(np.float64)
    conditionals = []
    for nodes in reversed(levels):
        message, conditional = _normalise(pair_scores + subtree_scores[nodes, None, :])
        np.add.at(subtree_scores, parents[nodes], message)
        conditionals.append(conditional)

    marginals = np.empty(scores.shape)
    expected_pairs = np.zeros(pair_scores.shape)
    log_partitions, marginals[roots] = _normalise(subtree_scores[roots])
    for nodes in levels:
        joint = marginals[parents[nodes], :, None] * conditionals.pop()
        marginals[nodes] = joint.sum(axis=1)
        expected_pairs += joint.sum(axis=0)
    return TreePosterior(marginals, expected_pairs, float(log_partitions.sum()))


def _normalise(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of `scores` along the last axis."""
    max_scores = scores.max(axis=-1, keepdims=True)
    weights = np.exp(scores - max_scores)
    totals = weights.sum(axis=-1, keepdims=True)
    return (max_scores + np.log(totals))[..., 0], weights / totals
