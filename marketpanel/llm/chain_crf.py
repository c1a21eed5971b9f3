"""Batched forward-backward inference and gradients for binary linear-chain CRFs.

The score of a label sequence is the sum of `evidence` over its positive (good) items, plus
`coupling` for each adjacent pair with the same label. Messages are odds of the positive label, so
each step is a 2 x 2 matrix and a chain of length n takes O(log n) vectorized passes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from marketpanel.llm.arrays import segment_ids

# Beyond this limit, probabilities saturate in double precision and exp() could overflow.
_MAX_LOG_ODDS = 200.0


class Chains:
    """Layout of concatenated chains. `inner` indexes items that have a successor in their chain."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.inner = np.flatnonzero(np.diff(segment_ids(offsets)) == 0)
        self.passes = []
        for bounds in (offsets, offsets[-1] - offsets[::-1]):
            positions = np.arange(bounds[-1]) - bounds[segment_ids(bounds)]
            strides = (
                1 << bit for bit in range(int(positions.max(initial=0)).bit_length())
            )
            self.passes.append([(np.flatnonzero(positions >= s), s) for s in strides])

    def scan(
        self, parts: list[np.ndarray], compose: Callable, backwards: bool
    ) -> list[np.ndarray]:
        """Run an inclusive prefix scan per chain over steps whose components are in `parts`."""
        direction = -1 if backwards else 1
        parts = [part[::direction].copy() for part in parts]
        for indices, stride in self.passes[backwards]:
            prev_indices = indices - stride
            composed = compose(
                *(part[idx] for idx in (indices, prev_indices) for part in parts)
            )
            for part, values in zip(parts, composed):
                part[indices] = values
        return [part[::direction] for part in parts]


class Marginals:
    """Exact marginal `log_odds` of the positive label for each item."""

    def __init__(self, chains: Chains, evidence: np.ndarray, coupling: float) -> None:
        self.chains, self.agree = chains, np.exp(coupling)
        unary = np.exp(np.clip(evidence, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        step = [
            unary * self.agree,
            unary,
            np.ones_like(unary),
            np.full_like(unary, self.agree),
        ]
        self.messages = []
        for backwards in (False, True):
            a, b, c, d = chains.scan(step, _multiply_matrices, backwards)
            self.messages.append((a + b) / (c + d))
        self.log_odds = np.log(self.messages[0] / unary * self.messages[1])

    def gradient(self, grad_log_odds: np.ndarray) -> tuple[np.ndarray, float]:
        """Backpropagate a log-odds gradient to the evidence and the coupling."""
        grad_evidence = grad_log_odds.copy()
        grad_coupling = 0.0
        for backwards, odds in zip((False, True), self.messages):
            p_given_pos = odds / (odds + 1 / self.agree)
            p_given_neg = odds / (odds + self.agree)
            slope = p_given_pos - p_given_neg
            _, grad_msg = self.chains.scan(
                [slope, grad_log_odds], _compose_affine, not backwards
            )
            senders = self.chains.inner + backwards
            grad_upstream = grad_msg[self.chains.inner + (not backwards)]
            grad_evidence[senders] += slope[senders] * grad_upstream
            grad_coupling += (p_given_pos + p_given_neg - 1)[senders] @ grad_upstream
        return grad_evidence, grad_coupling


def _multiply_matrices(*entries: np.ndarray) -> list[np.ndarray]:
    a, b, c, d, e, f, g, h = entries
    product = [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
    scale = 1 / (product[2] + product[3])
    return [entry * scale for entry in product]


def _compose_affine(*parts: np.ndarray) -> list[np.ndarray]:
    """Compose two affine maps of the form slope * x + intercept."""
    slope, intercept, inner_slope, inner_intercept = parts
    return [slope * inner_slope, slope * inner_intercept + intercept]
