"""A hidden Markov model over integer symbols, vectorized across sequences at each time step.

Arrays have one row per token and one column per state, so every step works on contiguous memory.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    take_segments,
)

_TOKENS_AT_ONCE = 512 * 1024


class HmmParams(NamedTuple):
    """Initial-state, transition and emission parameters, as probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def log10_likelihoods(
    model: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence with the forward algorithm.

    State probabilities are normalized at every step to prevent underflow at any sequence length.
    """
    _, scales = _forward_pass(model, symbols, offsets, offsets[:0])
    return np.add.reduceat(np.log10(scales), offsets[:-1])


def expected_counts(
    model: HmmParams, symbols: np.ndarray, offsets: np.ndarray, segment_tokens: int
) -> tuple[HmmParams, float]:
    """Return the Baum-Welch expected counts and natural log likelihood of whole, non-empty sequences.

    An initial pass in each direction checkpoints the forward and backward vectors at segment
    boundaries. Segments can then be processed independently, so memory is bounded and
    `segment_tokens` does not affect the result.
    """
    model = HmmParams(*(param.astype(np.float32, order="F") for param in model))
    n_states = len(model.start)
    n_segments = -(-np.diff(offsets) // segment_tokens)
    segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
    segment_offsets = np.append(
        np.repeat(offsets[:-1], n_segments) + segment_tokens * segment_idx, offsets[-1]
    )
    continuations = np.flatnonzero(segment_idx > 0)
    start_priors = np.tile(model.start, (len(segment_idx), 1))
    end_backward = np.ones_like(start_priors)
    if len(continuations):
        long_symbols, long_offsets = take_segments(
            symbols, offsets, np.flatnonzero(n_segments > 1)
        )
        boundaries = (
            np.repeat(long_offsets[:-1], n_segments[n_segments > 1] - 1)
            + segment_tokens * segment_idx[continuations]
        )
        start_priors[continuations], _ = _forward_pass(
            model, long_symbols, long_offsets, boundaries
        )
        reversed_model = HmmParams(
            np.ones(n_states, np.float32), model.transition.T, model.emission
        )
        reversed_args = (
            long_symbols[::-1],
            len(long_symbols) - long_offsets[::-1],
            len(long_symbols) - boundaries,
        )
        end_backward[continuations - 1], _ = _forward_pass(
            reversed_model, *reversed_args
        )

    counts = _CountAccumulator(
        model, min(len(symbols), _TOKENS_AT_ONCE + segment_tokens)
    )
    last_forward = np.empty_like(start_priors)
    first_ratio = np.empty_like(start_priors)
    # Batch segments of similar length to minimize the number of time steps.
    by_length = np.argsort(-np.diff(segment_offsets), kind="stable")
    batch_offsets = run_offsets(
        lengths_to_offsets(np.diff(segment_offsets)[by_length])[:-1] // _TOKENS_AT_ONCE
    )
    for batch in np.split(by_length, batch_offsets[1:-1]):
        boundary_vectors = counts.add(
            *take_segments(symbols, segment_offsets, batch),
            start_priors[batch],
            end_backward[batch],
        )
        first_ratio[batch], last_forward[batch] = boundary_vectors
    transition_sums = (
        counts.moves + last_forward[continuations - 1].T @ first_ratio[continuations]
    )
    start_counts = (start_priors * first_ratio)[segment_idx == 0].sum(
        axis=0, dtype=float
    )
    return (
        HmmParams(start_counts, transition_sums * model.transition, counts.emissions.T),
        counts.likelihood,
    )


class _CountAccumulator:
    """Accumulator of expected counts over segments with known boundary vectors.

    A token's ratio is the posterior probability of each state divided by its predicted probability
    given only the preceding tokens. `moves` must still be multiplied by the transition
    probabilities to give the expected transition counts.
    """

    def __init__(self, model: HmmParams, max_tokens: int) -> None:
        self.model, self.likelihood = model, 0.0
        self.moves = np.zeros(model.transition.shape)
        self.emissions = np.zeros(model.emission.T.shape)
        self._buffers = np.empty((2, max_tokens, len(model.start)), np.float32)

    def add(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        start_priors: np.ndarray,
        end_backward: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add segments sorted longest first, and return their first ratios and last forward vectors."""
        _, index, step_offsets = _to_time_major(offsets)
        symbols, (predicted, belief) = symbols[index], self._buffers[:, : len(index)]
        transition = self.model.transition
        ones = np.ones_like(self.model.transition)
        spans = list(pairwise(step_offsets.tolist()))

        self.model.emission.T.take(symbols, axis=0, out=belief, mode="clip")
        predicted[: len(start_priors)], scales, current = (
            start_priors,
            np.empty(len(index), np.float32),
            None,
        )
        for start, end in spans:
            previous = current
            current = belief[start:end]
            prior = predicted[start:end]
            if start:
                np.dot(previous[: end - start], transition, prior)
            current *= prior
            current /= (scale := current.dot(ones))
            scales[start:end] = scale[:, 0]
        self.likelihood += np.log(scales).sum(dtype=float)

        last_idx = step_offsets[np.diff(offsets) - 1] + np.arange(len(start_priors))
        last_forward = belief[last_idx]
        belief[last_idx] = (
            last_forward * end_backward / ((last_forward * end_backward) @ ones)
        )
        ratio = start_priors[:0]
        transition_sums = np.empty((len(spans), *transition.shape), np.float32)
        for (start, end), step_sums in zip(reversed(spans), transition_sums):
            continuing = belief[start : start + len(ratio)]
            np.dot(continuing.T, ratio, step_sums)
            continuing *= ratio.dot(transition.T)
            ratio = belief[start:end] / predicted[start:end]
        self.moves += transition_sums.sum(axis=0, dtype=float)
        self._add_emissions(symbols, belief, spare=predicted)
        return ratio, last_forward

    def _add_emissions(
        self, symbols: np.ndarray, belief: np.ndarray, spare: np.ndarray
    ) -> None:
        order = np.argsort(symbols, kind="stable")
        run_starts = run_offsets(symbols[order])[:-1]
        belief.take(order, axis=0, out=spare, mode="clip")
        self.emissions[symbols[order[run_starts]]] += np.add.reduceat(spare, run_starts)


def _forward_pass(
    model: HmmParams, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return state weights at `positions` given the preceding symbols, and each token's scaling factor."""
    order, index, step_offsets = _to_time_major(offsets)
    sequence_ids = np.searchsorted(offsets, positions, "right") - 1
    row_idx = np.argsort(order)[sequence_ids]
    checkpoints_by_step = defaultdict(list)
    for i, step in enumerate((positions - offsets[sequence_ids]).tolist()):
        checkpoints_by_step[step].append(i)
    time_major = symbols[index].astype(np.intp)
    emission = np.ascontiguousarray(model.emission.T)
    predicted = np.tile(model.start, (len(order), 1))
    ones = np.ones_like(model.transition)
    checkpoints = np.empty((len(positions), len(ones)))
    scales = np.empty(len(index), ones.dtype)
    for step, (start, end) in enumerate(pairwise(step_offsets.tolist())):
        if step in checkpoints_by_step:
            checkpoints[checkpoints_by_step[step]] = predicted[
                row_idx[checkpoints_by_step[step]]
            ]
        joint = emission.take(time_major[start:end], axis=0)
        joint *= predicted[: end - start]
        joint /= (scale := joint.dot(ones))
        scales[start:end], predicted = scale[:, 0], joint.dot(model.transition)
    input_order_scales = np.empty_like(scales)
    input_order_scales[index] = scales
    return checkpoints, input_order_scales


def _to_time_major(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence order (longest first), time-major element indices and time step offsets."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ranks = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    index = offsets[order][sequence_ranks] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    return order, index, lengths_to_offsets(batch_sizes)
