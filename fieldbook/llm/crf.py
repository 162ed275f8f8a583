"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import itertools

import numpy as np

from fieldbook.llm.arrays import lengths_to_offsets, get_segment_ids
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)


def forward_backward(
    scores: np.ndarray,
    item_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts summed over all sequences.

    ``item_ids`` holds the concatenated sequences, delimited by ``offsets``. Each ID indexes a row of the emission
    ``scores``, which has one column per label. ``transitions[a, b]`` is the score for label ``b`` following ``a``.
    """
    # Pack positions in time-major order, longest sequence first, so each timestep is a contiguous slice.
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    step_ids = get_segment_ids(step_offsets)
    order = (
        offsets[np.argsort(-lengths, kind="stable")][
            np.arange(len(item_ids)) - step_offsets[step_ids]
        ]
        + step_ids
    )
    step_slices = list(
        itertools.starmap(slice, itertools.pairwise(step_offsets.tolist()))
    )
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b)
        for a, b in itertools.pairwise(step_slices)
    ]

    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        item_ids[order], axis=0
    )
    transition_weights = np.exp(transitions - transitions.max())
    ones = np.ones_like(transitions)
    forward = emissions.copy()
    for prev_step, curr_step in step_pairs:
        unnormalized = forward[prev_step].dot(transition_weights) * emissions[curr_step]
        forward[curr_step] = unnormalized / unnormalized.dot(ones)

    # Store backward messages for the current timestep only, multiplying them into the forward messages in place.
    backward = np.ones((len(lengths), len(transitions)))
    expected_counts = np.zeros_like(transitions)
    for prev_step, curr_step in reversed(step_pairs):
        alpha = forward[prev_step]
        beta = backward[: curr_step.stop - curr_step.start]
        weighted_beta = emissions[curr_step] * beta
        weighted_beta /= (alpha.dot(transition_weights) * weighted_beta).dot(ones)
        expected_counts += alpha.T.dot(weighted_beta)
        weighted_beta.dot(transition_weights.T, out=beta)
        alpha *= beta
    forward /= forward.dot(ones[:, :1])
    marginals = emissions
    marginals[order] = forward
    return marginals, expected_counts * transition_weights
