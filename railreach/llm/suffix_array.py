"""Suffix array construction and search for one corpus shard (Manber and Myers 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from railreach.llm.arrays import runs

#: A symbol that matches nothing, not even itself. Every sequence must end with one.
SENTINEL = -1

_COMPARISONS_PER_BATCH = 2**20


class Occurrences(NamedTuple):
    """Matches of `length` symbols: the pattern substring at each start occurs at `order[low:high]`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of a symbol sequence in sorted `order`, excluding those starting at a sentinel."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(
        self, pattern: np.ndarray, max_exhaustive_length: float = np.inf
    ) -> Iterator[Occurrences]:
        """Binary-search every suffix of `pattern`, extending the matches by one symbol per step.

        A suffix stays active until it stops matching, so its last step gives its longest match.

        Beyond `max_exhaustive_length`, only maximal matches (which cannot be extended in either
        direction) are guaranteed to be yielded. A suffix that occurs only within the previous
        suffix's matches is then pruned, and lengths at which no match ends are skipped, so a long
        match takes few steps.
        """
        starts = np.flatnonzero(pattern != SENTINEL)
        first_symbols = self.symbols[self.order]
        low, high = (
            np.searchsorted(first_symbols, pattern[starts], side)
            for side in ("left", "right")
        )
        length = 1
        while (has_match := low < high).any():
            starts, low, high = starts[has_match], low[has_match], high[has_match]
            if length > max_exhaustive_length:
                length += self._leap(pattern, Occurrences(length, starts, low, high))
            yield Occurrences(length, starts, low, high)
            next_symbols = pattern[starts + length]
            previous_counts = high - low
            low = self._first_not_below(next_symbols, length, low, high)
            upper_bound = self._first_not_below(next_symbols + 1, length, low, high)
            high = np.where(next_symbols == SENTINEL, low, upper_bound)
            if length >= max_exhaustive_length:
                is_redundant = (np.diff(starts) == 1) & (
                    previous_counts[1:] == (high - low)[:-1]
                )
                high[1:][is_redundant] = 0
            length += 1

    def _leap(self, pattern: np.ndarray, matches: Occurrences) -> int:
        """Return the number of symbols by which all matches can be extended.

        Suffixes are sorted, so only the first and last in each range need to be checked.
        """
        depth = matches.length
        stride = 1
        max_stride = max(1, _COMPARISONS_PER_BATCH // len(matches.starts))
        while True:
            offsets = depth + np.arange(stride)[:, None]
            expected = pattern.take(matches.starts + offsets, mode="clip")
            is_match = expected != SENTINEL
            for endpoint in (matches.low, matches.high - 1):
                is_match &= (
                    self.symbols.take(self.order[endpoint] + offsets, mode="clip")
                    == expected
                )
            if not is_match.all():
                return depth + int(is_match.all(axis=1).argmin()) - matches.length
            depth = depth + stride
            stride = min(2 * stride, max_stride)

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each target's lower bound in its range of suffixes sharing `depth` leading symbols."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling: each pass re-sorts tied suffixes using twice as many symbols."""
    sentinel_positions = np.flatnonzero(symbols == SENTINEL)
    order = np.flatnonzero(symbols != SENTINEL)
    rank = np.empty(len(symbols), np.int64)
    rank[sentinel_positions] = np.arange(len(sentinel_positions))
    unsorted_indices = np.arange(len(order))
    keys = symbols[order]
    depth = 1
    while len(unsorted_indices):
        key_order = np.argsort(keys)
        order[unsorted_indices] = suffixes = order[unsorted_indices][key_order]
        run_starts, run_lengths = runs(keys[key_order])
        rank[suffixes] = len(sentinel_positions) + np.repeat(
            unsorted_indices[run_starts], run_lengths
        )
        unsorted_indices = unsorted_indices[np.repeat(run_lengths > 1, run_lengths)]
        tied_suffixes = order[unsorted_indices]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + depth]
        depth *= 2
    return order
