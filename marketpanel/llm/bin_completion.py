"""Bin completion (Korf, 2002): branch-and-bound bin packing for a bounded set of item sizes."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

Bin = tuple[int, ...]


def pack_sizes(sizes: np.ndarray, capacity: int, max_steps: int | None) -> list[Bin]:
    """Pack items with sizes from 1 to `capacity` into bins.

    Best fit decreasing provides the initial incumbent. The result is optimal unless the search
    exhausts `max_steps`, in which case the best complete packing found so far is returned. Pass
    None for no step limit.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    counts = np.bincount(sizes, minlength=capacity + 1)
    min_bins = lower_bound(counts, capacity)
    # Try both branch orders: whether to use small items early depends on the size distribution.
    for even_first in (True, False):
        steps = math.inf if max_steps is None else max_steps // 2
        search = _BinCompletionSearch(counts.copy(), capacity, steps, even_first)
        incumbent = search.improve(incumbent, min_bins)
        if search.steps > 0:
            break
    return incumbent


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[Bin]:
    """Place items in descending size order, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in np.sort(sizes)[::-1].tolist():
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            gap, index = open_bins.pop(best_fit)
        else:
            gap, index = capacity, len(bins)
            bins.append([])
        bins[index].append(size)
        if gap > size:
            insort(open_bins, (gap - size, index))
    return list(map(tuple, bins))


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bound the bin count using the total size plus unavoidable waste next to large items."""
    size = np.arange(capacity + 1)
    small = size[: (capacity + 1) // 2]
    min_waste = np.cumsum(small * (counts[capacity - small] - counts[small])).max()
    return int(-(-(counts @ size + min_waste) // capacity))


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin of the largest remaining item."""

    def __init__(
        self, counts: np.ndarray, capacity: int, steps: float, even_first: bool
    ) -> None:
        self.counts, self.capacity = counts, capacity
        self.steps, self.even_first = steps, even_first
        self.total = int(counts @ np.arange(capacity + 1))
        # Sets of sizes and subset sums are stored as integer bitsets.
        self.left = sum(1 << size for size in np.flatnonzero(counts).tolist())

    def improve(self, incumbent: list[Bin], min_bins: int) -> list[Bin]:
        path: list[tuple[Bin, int]] = []
        waste = branch = 0
        while len(incumbent) > min_bins and self.steps > 0:
            # A packing with more additional waste than this cannot improve on the incumbent.
            max_waste = (len(incumbent) - 1) * self.capacity - self.total - waste
            new_bin = (
                self._close_bin(max_waste, branch)
                if self.left and max_waste >= 0
                else None
            )
            if new_bin:
                path.append((new_bin, branch))
                waste = waste + self.capacity - sum(new_bin)
                branch = 0
                if not self.left:
                    incumbent = [sizes for sizes, _ in path]
            elif path:
                last_bin, last_branch = path.pop()
                self._add(last_bin, 1)
                waste = waste - self.capacity + sum(last_bin)
                branch = last_branch + 1
            else:
                break
        return incumbent

    def _close_bin(self, max_waste: int, branch: int) -> Bin | None:
        """Pack the largest item with its undominated completion at index `branch`, if any."""
        largest = self.left.bit_length() - 1
        gap = self.capacity - largest
        self._add((largest,), -1)
        completions = self._fillings(gap, max_waste)
        undominated = (c for c in completions if not self._dominated(c, gap - sum(c)))
        completion = next(islice(undominated, branch, None), None)
        if completion is None:
            self._add((largest,), 1)
            return None
        self._add(completion, -1)
        return (largest, *completion)

    def _add(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            self.left = (
                self.left | 1 << size if self.counts[size] else self.left & ~(1 << size)
            )

    def _fillings(self, gap: int, max_waste: int) -> Iterator[Bin]:
        """Yield completions within `max_waste`, fullest first, with exact singles and pairs ahead."""
        self.steps -= 1
        if gap == 0 or self.counts[gap]:
            yield (gap,) if gap else ()
        half = np.arange(1, gap // 2 + 1)
        paired = half[
            (self.counts[half] > (2 * half == gap)) & (self.counts[gap - half] > 0)
        ]
        for size in map(int, paired[::-1] if self.even_first else paired):
            self.steps -= 1
            yield gap - size, size
        sizes = np.flatnonzero(self.counts[: gap + 1]).tolist()
        sums = self._subset_sums(sizes, gap)
        totals = sums[-1]
        while totals and (total := totals.bit_length() - 1) >= gap - max_waste:
            subsets = self._subsets(total, sizes, sums, len(sizes))
            yield from (subset for subset in subsets if total < gap or len(subset) > 2)
            totals ^= 1 << total

    def _subset_sums(self, sizes: list[int], gap: int) -> list[int]:
        """Return, for each n, a bitset of the subset sums up to `gap` of the n smallest sizes."""
        self.steps -= len(sizes) // 16
        sums, mask = [1], (2 << gap) - 1
        for size, count in zip(sizes, self.counts[sizes].tolist()):
            reachable = sums[-1]
            for _ in range(min(count, gap // size)):
                reachable |= reachable << size
            sums.append(reachable & mask)
        return sums

    def _subsets(
        self, total: int, sizes: list[int], sums: list[int], n: int
    ) -> Iterator[Bin]:
        """Yield multisets of the n smallest sizes that sum to `total`, largest items first."""
        if total == 0:
            yield ()
            return
        for index in reversed(range(bisect_left(sizes, total + 1, hi=n))):
            if not sums[index + 1] >> total & 1 or self.steps <= 0:
                return
            size = sizes[index]
            for copies in range(min(int(self.counts[size]), total // size), 0, -1):
                if sums[index] >> (remainder := total - copies * size) & 1:
                    self.steps -= 1
                    for subset in self._subsets(remainder, sizes, sums, index):
                        yield (size,) * copies + subset

    def _dominated(self, completion: Bin, slack: int) -> bool:
        """Return whether an excluded item could be added, or replace a smaller item or several."""
        excluded = self.left
        for size, copies in Counter(completion).items():
            if self.counts[size] == copies:
                excluded ^= 1 << size
        single_sums = multi_sums = 0
        for size in completion:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        larger_sizes = (multi_sums | single_sums | 1) << 1 if slack else 0
        span = 1
        while span < slack:
            larger_sizes |= larger_sizes << min(span, slack - span)
            span *= 2
        return bool(excluded & (multi_sums | larger_sizes))
