"""Where a block of a sequence occurs next to itself: a suffix order with a wavelet tree over its positions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Blocks(NamedTuple):
    """Aligned blocks that occur more than once: where each begins, its length, and its part of the suffix order."""

    begin: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def ordered_blocks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, Blocks]:
    """Suffixes of ``codes`` in order of their first ``longest`` items or more, and all blocks of 2, 4, 8, ... up to ``longest`` items that repeat.

    The order is found by doubling the number of items compared; suffixes that
    are told apart already take no further part.  The last code must occur
    only once.
    """
    n, length = len(codes), 2
    keys = codes * (int(codes.max()) + 1)
    keys[:-1] += codes[1:]
    order = np.argsort(keys, kind="stable")
    rank, slots, members, keys = np.zeros(n, np.int64), np.arange(n), order, keys[order]
    found = []
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        sizes = np.diff(np.append(first, len(keys)))
        # Members of a group fill consecutive slots of the order.
        low = slots[first][group]
        rank[members] = low
        again = sizes[group] > 1
        slots, members, low, high = slots[again], members[again], low[again], (low + sizes[group])[again]
        aligned = members % length == 0
        found.append((members[aligned], np.full(aligned.sum(), length), low[aligned], high[aligned]))
        if length * 2 > longest or not len(slots):
            break
        keys = rank[members] * n + rank[members + length]
        by_key = np.argsort(keys, kind="stable")
        members, keys = members[by_key], keys[by_key]
        order[slots] = members
        length *= 2
    return order, Blocks(*(np.concatenate(column) for column in zip(*found, strict=True)))


class WaveletTree:
    """Answers for many ranges of a sequence at once which values they hold, in one pass over the bits of the values."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at ``low`` up to ``high`` are smaller than ``limit``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            ones = (limit >> bit & 1).astype(bool)
            count += np.where(ones, b - a, 0)
            low, high = np.where(ones, zeros[-1] + low - a, a), np.where(ones, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of this ``rank`` (the smallest has 0) among those at ``low`` up to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            ones = rank >= b - a
            rank = np.where(ones, rank - (b - a), rank)
            value |= ones.astype(np.int64) << bit
            low, high = np.where(ones, zeros[-1] + low - a, a), np.where(ones, zeros[-1] + high - b, b)
        return value

    def neighbours(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next smaller and the next larger value among those at ``low`` up to ``high``, which hold ``value``; far away where there is none."""
        far = 4 * len(self.levels[0][1])
        below = self.count_below(low, high, value)
        before, after = np.full(len(low), -far), np.full(len(low), far)
        has = below > 0
        before[has] = self.smallest(low[has], high[has], below[has] - 1)
        has = below + 1 < high - low
        after[has] = self.smallest(low[has], high[has], below[has] + 1)
        return before, after
