"""Recompression (Jeż, 2015) of word sequences, used to select anchors for word windows.

Each round replaces every run of identical symbols with one symbol, then merges every left-class
symbol with the right-class symbol that follows it. Symbol names and classes are content hashes,
so they are consistent across tasks without a shared dictionary.

A symbol's context is the range of words that determines it. The same words always produce the
same symbol, so equal windows have the same interior symbols: those whose context they contain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketpanel.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets
from marketpanel.llm.texts import Fingerprints

# A round shortens typical text by a quarter, and widens a context by about three symbols.
_SHRINK, _WIDENING = 0.75, 3


class Symbols(NamedTuple):
    """A sequence of symbols, each with the context `[start, end)`. Both bounds are non-decreasing."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray


class AnchorRuns(NamedTuple):
    """Runs of `count` windows from word `start` that share an `anchor`; `name` hashes the whole run."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def rounds_for(window: int) -> int:
    """Return the maximum number of rounds that keeps a typical context within half a window."""
    rounds, context_width = 0, 1.0
    while (context_width := context_width + _WIDENING / _SHRINK**rounds) <= window / 2:
        rounds += 1
    return rounds


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Recompress for `rounds` rounds. Contexts that extend past the input get out-of-range bounds."""
    positions = np.arange(len(word_hashes))
    symbols = Symbols(word_hashes, positions, positions + 1)
    end_sentinel = len(word_hashes) + 1
    for level in range(rounds):
        symbols = _compress_pairs(
            _compress_runs(symbols, end_sentinel), level, end_sentinel
        )
    return symbols


def find_anchor_runs(
    word_hashes: np.ndarray, offsets: np.ndarray, window: int
) -> AnchorRuns:
    """Group consecutive windows into runs by anchor. Equal windows always have the same anchor.

    A window's anchor is its interior top-level symbol with the smallest hash, the leftmost on a
    tie. A window with no interior symbol, e.g. inside a long run of one word, uses its own
    fingerprint. Each run's `name` uses a separate hash, so anchor collisions can be detected.
    """
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    symbols = recompress(word_hashes, rounds_for(window))
    n_positions = len(word_hashes) + 2
    first = lengths_to_offsets(np.bincount(symbols.start + 1, minlength=n_positions))[
        window_starts + 1
    ]
    last = lengths_to_offsets(np.bincount(symbols.end, minlength=n_positions))[
        window_starts + window + 1
    ]
    anchor_idx = -1 - window_starts
    has_interior = first < last
    anchor_idx[has_interior] = _range_argmin(
        symbols.names, first[has_interior], last[has_interior]
    )

    bounds = run_offsets(anchor_idx)
    fingerprints = Fingerprints(word_hashes)
    start = window_starts[bounds[:-1]]
    count = np.diff(bounds)
    anchor_idx = anchor_idx[bounds[:-1]]
    run_hash = Fingerprints(word_hashes, seed=1).of(start, start + count + window - 1)
    anchor = fingerprints.of(start, start + window)
    interior = anchor_idx[anchor_idx >= 0]
    anchor[anchor_idx >= 0] = symbols.names[interior] ^ fingerprints.of(
        symbols.start[interior], symbols.end[interior]
    )
    return AnchorRuns(start, count, anchor, run_hash)


def _compress_runs(symbols: Symbols, end_sentinel: int) -> Symbols:
    """Collapse runs of equal symbols. A run's context includes the two symbols that delimit it."""
    bounds = run_offsets(symbols.names)
    hashes = symbols.names[bounds[:-1]]
    lengths = np.diff(bounds).astype(np.uint64)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(hashes[runs] ^ mix64(lengths[runs]))
    start = np.append(-1, symbols.start)
    end = np.append(symbols.end, end_sentinel)
    return Symbols(hashes, start[bounds[:-1]], end[bounds[1:]])


def _compress_pairs(symbols: Symbols, level: int, end_sentinel: int) -> Symbols:
    """Merge each left-class symbol with a directly following right-class symbol.

    A left symbol's context extends over the next symbol, and a right symbol's over the previous.
    """
    hashes = symbols.names.copy()
    is_left = (hashes >> np.uint64(level) & np.uint64(1)).astype(bool)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes[pair_starts] = mix64(mix64(hashes[pair_starts]) + hashes[pair_starts + 1])
    start = np.where(is_left, symbols.start, np.append(-1, symbols.start)[:-1])
    end = np.where(is_left, np.append(symbols.end, end_sentinel)[1:], symbols.end)
    keep_idx = np.delete(np.arange(len(hashes)), pair_starts + 1)
    return Symbols(hashes[keep_idx], start[keep_idx], end[keep_idx])


def _range_argmin(
    hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the index of the smallest hash in each range `[first, last)`, using a sparse table."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    range_minima = np.empty(len(first), np.uint64)
    widths = last - first
    span = 1
    while span <= widths.max(initial=0):
        range_idx = np.flatnonzero((widths >= span) & (widths < 2 * span))
        range_minima[range_idx] = np.minimum(
            minima[first[range_idx]], minima[last[range_idx] - span]
        )
        minima = np.minimum(minima[:-span], minima[span:])
        span = 2 * span
    return (range_minima & index_mask).astype(np.int64)
