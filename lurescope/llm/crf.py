"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lurescope.llm.batches import lengths_to_offsets, offsets_to_parent_indices


class Posterior(NamedTuple):
    """Marginal label probabilities per position, and expected transition counts per label pair."""

    marginals: np.ndarray
    transition_counts: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior for the sequences concatenated in ``scores`` (positions by labels).

    Sequence ``i`` is ``offsets[i]:offsets[i + 1]``. Scores and transitions are in log space. Rows are
    reordered by time step, longest sequence first, so one matrix product advances all active sequences.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_parent_indices(offsets)
    steps = np.arange(len(scores)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    step_starts = step_offsets.tolist()
    transition_steps = range(1, len(step_starts) - 1)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current row slices for the sequences still active at ``step``."""
        prev_start, start, stop = step_starts[step - 1 : step + 2]
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    transition_weights = np.exp(transitions)
    ones = np.ones_like(transition_weights)
    forward = np.empty(scores.shape)
    forward[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    # Both messages include their own position's emission score, and are rescaled at each step to avoid underflow.
    backward = forward.copy()
    for prev_rows, curr_rows in map(get_step_slices, transition_steps):
        message = forward[prev_rows].dot(transition_weights)
        forward[curr_rows] *= message / message.dot(ones)
    for prev_rows, curr_rows in map(get_step_slices, reversed(transition_steps)):
        message = backward[curr_rows].dot(transition_weights.T)
        backward[prev_rows] *= message / message.dot(ones)

    forward = forward[packed_indices]
    backward = backward[packed_indices]
    has_next = (steps[1:] > 0)[:, None]
    marginals = forward.copy()
    marginals[:-1] *= np.where(has_next, backward[1:] @ transition_weights.T, 1)
    totals = marginals @ ones
    return Posterior(
        marginals / totals,
        transition_weights * ((forward[:-1] / totals[:-1] * has_next).T @ backward[1:]),
    )
