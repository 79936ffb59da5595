"""Batched forward-backward algorithm for linear-chain models."""

from typing import NamedTuple

import numpy as np

from lakeweir.llm.arrays import sizes_to_offsets, offsets_to_segment_ids


class ChainPosterior(NamedTuple):
    marginals: np.ndarray
    expected_transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chain_offsets: np.ndarray
) -> ChainPosterior:
    """Compute exact marginals for the chains delimited by `chain_offsets`.

    `scores` and `transitions` are the emission and transition log potentials. All chains are processed together,
    one time step at a time. They are packed longest first, so the active chains always form a contiguous prefix.
    """
    lengths = np.diff(chain_offsets)
    chain_ids = offsets_to_segment_ids(chain_offsets)
    steps = np.arange(len(scores)) - chain_offsets[chain_ids]
    step_offsets = sizes_to_offsets(np.bincount(steps))
    packed_idx = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths, kind="stable"))[chain_ids]
    )
    step_offsets = step_offsets.tolist()

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    forward = emissions.copy()
    scale_factors = np.empty((len(scores), 1))
    for step, (start, end) in enumerate(zip(step_offsets, step_offsets[1:])):
        current = forward[start:end]
        if step:
            current *= (
                forward[step_offsets[step - 1] : step_offsets[step - 1] + end - start]
                @ exp_transitions
            )
        current /= np.matmul(current, ones, out=scale_factors[start:end])

    backward = np.ones(scores.shape)
    messages = emissions / scale_factors
    for prev_start, start, end in reversed(
        list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
    ):
        messages[start:end] *= backward[start:end]
        backward[prev_start : prev_start + end - start] = (
            messages[start:end] @ exp_transitions.T
        )

    non_initial = np.flatnonzero(steps)
    expected = exp_transitions * (
        forward[packed_idx[non_initial - 1]].T @ messages[packed_idx[non_initial]]
    )
    return ChainPosterior(
        (forward * backward)[packed_idx],
        expected,
        float(np.log(scale_factors).sum() + max_scores.sum()),
    )
