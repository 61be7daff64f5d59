"""Batched forward-backward algorithm for hidden Markov models (Rabiner 1989).

The state distribution is rescaled to sum to 1 after each symbol. The product of the scaling factors
is the exact sequence likelihood, so summing their logarithms avoids underflow at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from motortally.llm.batches import build_time_major_layout, slice_by_size

# Maximum symbols whose state distributions are in memory at once, unless one sequence is longer.
_SYMBOLS_PER_BATCH = 1 << 20


class HmmParams(NamedTuple):
    """Probabilities or expected counts, indexed by state, (state, next state), (symbol, state)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def compute_log10_likelihoods(
    hmm: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths."""
    layout = build_time_major_layout(offsets[:-1], np.diff(offsets))
    observations = symbols[layout.positions]
    log_likelihoods = np.zeros(len(layout.order))
    predicted = np.tile(hmm.start, (len(log_likelihoods), 1))
    ones = np.ones(len(hmm.start))
    for step in layout.steps:
        joint = hmm.emissions.take(observations[step], axis=0)
        joint *= predicted[: len(joint)]
        scale = joint @ ones
        log_likelihoods[: len(joint)] += np.log10(scale)
        predicted = joint @ hmm.transitions
        predicted /= scale[:, None]
    return log_likelihoods[np.argsort(layout.order)]


def compute_expected_counts(
    hmm: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[HmmParams, float]:
    """Run the Baum-Welch E-step on non-empty sequences and return counts and log10 likelihood."""
    counts = HmmParams(*map(np.zeros_like, hmm))
    log_likelihood = 0.0
    hmm_float32 = HmmParams(*(array.astype(np.float32) for array in hmm))
    for observations, steps in _iter_sequence_batches(symbols, offsets):
        state_probs, scales = _forward(hmm_float32, observations, steps)
        counts.transitions[:] += _backward(
            hmm_float32, observations, steps, state_probs, scales
        )
        counts.start[:] += state_probs[steps[0]].sum(axis=0, dtype=np.float64)
        for state, posteriors in enumerate(state_probs.T):
            counts.emissions[:, state] += np.bincount(
                observations, posteriors, len(hmm.emissions)
            )
        log_likelihood += np.log10(scales).sum(dtype=np.float64)
    return counts, log_likelihood


def _iter_sequence_batches(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, list[slice]]]:
    """Yield time-major batches of whole sequences, grouped by length so long ones share steps."""
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    for batch_slice in slice_by_size(lengths[by_length], _SYMBOLS_PER_BATCH):
        layout = build_time_major_layout(
            offsets[by_length[batch_slice]], lengths[by_length[batch_slice]]
        )
        yield symbols[layout.positions].astype(np.intp), layout.steps


def _forward(
    hmm: HmmParams, observations: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, ...]:
    """Return the filtered state distribution and the scaling factor for each observation."""
    state_probs = hmm.emissions.take(observations, axis=0)
    scales = np.empty((len(observations), 1), state_probs.dtype)
    ones = np.ones((len(hmm.start), 1), state_probs.dtype)
    prev_alpha = None
    for step in steps:
        alpha, scale = state_probs[step], scales[step]
        alpha *= (
            hmm.start
            if prev_alpha is None
            else prev_alpha[: len(alpha)] @ hmm.transitions
        )
        alpha /= np.matmul(alpha, ones, out=scale)
        prev_alpha = alpha
    return state_probs, scales


def _backward(
    hmm: HmmParams,
    observations: np.ndarray,
    steps: list[slice],
    state_probs: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Update ``state_probs`` in place to smoothed posteriors; return expected transition counts."""
    transition_weights = np.zeros(hmm.transitions.shape)
    transitions_t = np.ascontiguousarray(hmm.transitions.T)
    beta = np.ones_like(state_probs[steps[0]])
    for prev_step, step in zip(steps[-2::-1], steps[::-1]):
        weighted_beta = hmm.emissions.take(observations[step], axis=0)
        active_beta = beta[: len(weighted_beta)]
        weighted_beta *= active_beta
        weighted_beta /= scales[step]
        prev_alpha = state_probs[prev_step][: len(weighted_beta)]
        transition_weights += prev_alpha.T @ weighted_beta
        prev_alpha *= np.matmul(weighted_beta, transitions_t, out=active_beta)
    return transition_weights * hmm.transitions
