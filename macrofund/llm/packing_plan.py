"""Histogram-based bin packing of chunks into sequences.

Chunks of equal length are interchangeable, so a plan is a list of patterns with repeat counts.
Each step repeats a pattern as many times as the remaining chunks allow. Planning time and plan
size therefore depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILLERS = 3


class PackingPattern(NamedTuple):
    """A combination of chunk `lengths`, repeated across `copies` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan patterns for `counts[length]` chunks of each length, using exact fit, then best fit.

    When short chunks are scarce, using two or three to fill one gap can leave longer chunks
    unpaired. Plans are therefore built with limits of three, two and one chunk per gap, and the
    one with the fewest sequences is returned.
    """

    def build_plan(max_fillers: int) -> list[PackingPattern]:
        inventory = _ChunkInventory(counts, capacity)
        exact_patterns = list(_pack_exact_fit(inventory, capacity, max_fillers))
        return exact_patterns + _pack_best_fit(inventory.counts, capacity)

    plans = map(build_plan, range(_MAX_FILLERS, 0, -1))
    return min(plans, key=lambda patterns: sum(pattern.copies for pattern in patterns))


class _ChunkInventory:
    """Unassigned chunk counts, with an index of the sums of one, two and three chunk lengths.

    `_ways[k, total]` is the number of combinations of k available lengths that sum to `total`.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._ways = np.zeros((_MAX_FILLERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in self.counts:
            for k in range(1, _MAX_FILLERS + 1):
                self._ways[k, length:] += self._ways[k - 1, :-length]

    def complete(
        self, selected: tuple[int, ...], gap: int, k: int
    ) -> tuple[int, ...] | None:
        """Extend `selected` with `k` chunks that fill `gap` exactly; return None if unavailable."""
        if (
            self.counts[selected[-1]] < selected.count(selected[-1])
            or not self._ways[k, gap]
        ):
            return None
        if k == 0:
            return selected
        candidates = np.flatnonzero(
            self._ways[1, : gap + 1] * self._ways[k - 1, gap::-1]
        )

        def count_available(length: int) -> int:
            return self.counts[length] * (self.counts[gap - length] if k == 2 else 1)

        # Try the most frequent lengths first to keep the most options for later gaps.
        for length in sorted(
            candidates[candidates * k >= gap].tolist(),
            key=count_available,
            reverse=True,
        ):
            if combination := self.complete((*selected, length), gap - length, k - 1):
                return combination
        return None

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove `lengths` from the inventory as many times as possible and return the pattern."""
        required_counts = Counter(lengths)
        copies = min(
            self.counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            self.counts[length] -= copies * count
            if not self.counts[length]:
                for k in range(_MAX_FILLERS, 0, -1):
                    self._ways[k, length:] -= self._ways[k - 1, :-length]
        return PackingPattern(lengths, copies)


def _pack_exact_fit(
    inventory: _ChunkInventory, capacity: int, max_fillers: int
) -> Iterator[PackingPattern]:
    """Yield exact fits that combine each chunk, longest first, with up to `max_fillers` others."""
    # Match pairs first: two chunks that exactly fill a sequence are part of some optimal packing.
    for filler_counts in ((0, 1), range(2, max_fillers + 1)):
        for length in sorted(inventory.counts, reverse=True):
            for num_fillers in filler_counts:
                while combination := inventory.complete(
                    (length,), capacity - length, num_fillers
                ):
                    yield inventory.consume(combination)


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack each chunk, longest first, into the fullest sequence it fits (best-fit decreasing)."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_gap, length, key=lambda entry: entry[0])
            gap, base_pattern = (
                by_gap.pop(index)
                if index < len(by_gap)
                else (capacity, PackingPattern((), remaining))
            )
            chunks_per_sequence = min(gap // length, remaining)
            copies = min(base_pattern.copies, remaining // chunks_per_sequence)
            insort(
                by_gap,
                (
                    gap - chunks_per_sequence * length,
                    PackingPattern(
                        base_pattern.lengths + (length,) * chunks_per_sequence, copies
                    ),
                ),
            )
            if base_pattern.lengths and copies < base_pattern.copies:
                insort(
                    by_gap,
                    (
                        gap,
                        PackingPattern(
                            base_pattern.lengths, base_pattern.copies - copies
                        ),
                    ),
                )
            remaining -= copies * chunks_per_sequence
    return [pattern for _, pattern in by_gap]
