"""Deficit round-robin scheduling over token queues (based on Shreedhar and Varghese 1996).

Each round fills one window and visits all queues in a fixed order. The window's capacity is divided
down a binary tree of splits with a queue at each leaf. At a split, each side is credited its share
of the capacity and emits as many whole tokens as its credit covers. The remaining fraction is its
deficit, which carries over to the next window. An exhausted side yields its capacity to the other,
so every window but the last is full.

Credits are cumulative, so the deficits at any window can be derived from the sizes alone. A task
can therefore resume the schedule at any point and match a sequential run exactly. It needs only the
splits on the path to its own queue, about twenty for a million queues.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Fixed-point scale: the number of credit units per token.
WEIGHT_SCALE = 2**30


class QueueSchedule(NamedTuple):
    """A queue's turns, as parallel arrays of start token, window index and offset in the window."""

    starts: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


class SplitSide(NamedTuple):
    """One side of a split, with both sides' token counts and its `weight` out of `WEIGHT_SCALE`."""

    size: int
    other_size: int
    weight: int
    is_second: bool

    @classmethod
    def of(
        cls, sizes: Sequence[int], shares: Sequence[float], is_second: bool
    ) -> SplitSide:
        """Create the first or second side of a split from both sides' sizes and shares."""
        first_weight = min(
            max(round(WEIGHT_SCALE * shares[0] / (sum(shares) or 1)), 1),
            WEIGHT_SCALE - 1,
        )
        weights = first_weight, WEIGHT_SCALE - first_weight
        return cls(
            sizes[is_second], sizes[not is_second], weights[is_second], is_second
        )

    def given(self, capacity: np.ndarray) -> np.ndarray:
        """Return the total tokens this side has emitted at the split's cumulative `capacity`."""
        high, low = np.divmod(capacity, WEIGHT_SCALE)
        credited_tokens = (
            high * self.weight
            + (low * self.weight + self._first_credit) // WEIGHT_SCALE
        )
        return np.minimum(
            np.maximum(credited_tokens, capacity - self.other_size), self.size
        )

    def room_for(self, num_tokens: np.ndarray) -> np.ndarray:
        """Return the minimum capacity at which this side emits `num_tokens`, inverting `given`."""
        high, low = np.divmod(num_tokens, self.weight)
        remainder_capacity = -((self._first_credit - low * WEIGHT_SCALE) // self.weight)
        return np.minimum(
            np.minimum(high, 2**32) * WEIGHT_SCALE + remainder_capacity,
            num_tokens + self.other_size,
        )

    @property
    def _first_credit(self) -> int:
        """Initial credit of half a token, so the two sides together always fill the capacity."""
        return WEIGHT_SCALE // 2 - self.is_second


class RoundRobin:
    """Scheduler that serves groups of `sizes` tokens in proportion to their `shares`.

    An exhausted group's capacity is redistributed proportionally among the others. A group whose
    share is 0 gets almost no capacity until the others are exhausted.
    """

    def __init__(
        self, sizes: Sequence[int], shares: Sequence[float], window: int
    ) -> None:
        unit = (sum(shares) or 1) / WEIGHT_SCALE
        weights = [max(1, round(share / unit)) for share in shares]
        # Order groups by when they run out, so later groups can absorb the freed capacity.
        order = sorted(
            range(len(sizes)), key=lambda group: sizes[group] / weights[group]
        )
        self.window, self.tokens = window, sum(sizes)
        self._place = {group: position for position, group in enumerate(order)}
        self._own, self._later = [], []
        remaining_size = self.tokens
        remaining_weight = sum(weights)
        for group in order:
            remaining_size = remaining_size - sizes[group]
            remaining_weight = remaining_weight - weights[group]
            split = (sizes[group], remaining_size), (weights[group], remaining_weight)
            self._own.append(SplitSide.of(*split, is_second=False))
            self._later.append(SplitSide.of(*split, is_second=True))

    def turns(
        self, group: int, start: int, end: int, subpath: Sequence[SplitSide] = ()
    ) -> QueueSchedule:
        """Return the schedule for a queue's tokens in the range [`start`, `end`).

        The queue is either the whole group or the leaf reached by following `subpath` within it.
        """
        position = self._place[group]
        path = [*self._later[:position], self._own[position], *subpath]
        first_window, last_window = self._windows(path, np.array([start, end - 1]))
        if last_window - first_window < end - start:
            windows = np.arange(first_window, last_window + 1)
        else:
            windows = np.unique(self._windows(path, np.arange(start, end)))

        capacity = np.minimum(
            np.stack([windows, windows + 1]) * self.window, self.tokens
        )
        offsets = np.zeros_like(windows)
        for side in path:
            emitted = side.given(capacity)
            offsets += side.is_second * np.diff(capacity - emitted, axis=0)[0]
            capacity = emitted
        is_served = capacity[1] > capacity[0]
        return QueueSchedule(
            capacity[0][is_served], windows[is_served], offsets[is_served]
        )

    def _windows(
        self, path: Sequence[SplitSide], token_positions: np.ndarray
    ) -> np.ndarray:
        """Return the window index for each token position in a queue."""
        capacity = token_positions + 1
        for side in reversed(path):
            capacity = side.room_for(capacity)
        return (capacity - 1) // self.window
