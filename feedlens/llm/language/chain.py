"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np

from feedlens.llm.common.arrays import group_offsets, group_indices, concat_ranges


@dataclass(frozen=True)
class Marginals:
    """Per-position label probabilities, expected transition counts, and the log partition summed over sequences."""

    labels: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Marginals:
    """Compute exact marginals from log-space scores for concatenated sequences of the given ``lengths``.

    Sequences are packed in time-major order, longest first, so that each time step is one contiguous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    packed_idx = group_offsets(lengths)[
        longest_first[concat_ranges(0, batch_sizes)]
    ] + group_indices(batch_sizes)
    offsets = group_offsets(batch_sizes).tolist()
    sizes = batch_sizes.tolist()

    max_emissions = emissions.max(axis=1, keepdims=True)
    factors = np.exp(emissions - max_emissions).take(packed_idx, axis=0)
    transition_factors = np.exp(transitions)
    forward = factors.copy()
    scales = np.ones((len(packed_idx), 1))
    ones = np.ones((len(transition_factors), 1))
    for step, (start, size) in enumerate(zip(offsets, sizes)):
        current = forward[start : start + size]
        if step:
            current *= forward[offsets[step - 1] : offsets[step - 1] + size].dot(
                transition_factors
            )
        current /= current.dot(ones, out=scales[start : start + size])

    factors /= scales
    backward = np.ones_like(factors)
    transition_factors_t = transition_factors.T.copy()
    for step in range(len(sizes) - 1, 0, -1):
        start = offsets[step]
        prev_start = offsets[step - 1]
        size = sizes[step]
        message = factors[start : start + size]
        message *= backward[start : start + size]
        message.dot(transition_factors_t, out=backward[prev_start : prev_start + size])

    prev_idx = concat_ranges(group_offsets(batch_sizes)[:-2], batch_sizes[1:])
    expected_counts = transition_factors * (
        forward.take(prev_idx, axis=0).T @ factors[len(factors) - len(prev_idx) :]
    )
    label_probs = np.empty_like(forward)
    label_probs[packed_idx] = forward * backward
    return Marginals(
        label_probs, expected_counts, float(np.log(scales).sum() + max_emissions.sum())
    )
