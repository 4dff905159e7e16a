"""Simple-8b coding of unsigned integers: as many as fit, all of one width, in each 64-bit word.

The lowest four bits of a word are its selector, which names how many numbers
follow and how many bits each takes.  Numbers are coded in blocks of ``BLOCK``,
so that blocks can be coded side by side and read on their own.  A number of
more than 60 bits is an escape: its word holds its place in a list of plain
numbers kept beside the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matchlens.llm.arrays import sliding_min

BLOCK = 1024
# Numbers in a word and bits of each, by selector; selector 0 is an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# Blocks lie this far apart while they are coded; the zeros between them fill their last words.
STRIDE = BLOCK + int(COUNTS.max())


class Coded(NamedTuple):
    """Numbers coded in words: how many, the words, where each block's words begin, and the escapes."""

    n: int
    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def encode(numbers: np.ndarray) -> Coded:
    """Code unsigned 64-bit numbers; each word takes as many as fit."""
    n = len(numbers)
    blocks = -(-n // BLOCK)
    place = np.arange(n) + np.arange(n) // BLOCK * (STRIDE - BLOCK)
    values = np.zeros(blocks * STRIDE, np.uint64)
    values[place] = numbers
    long = np.flatnonzero(values >> np.uint64(60))
    escapes, values[long] = values[long], np.arange(len(long), dtype=np.uint64)
    # The narrowest selector that holds each number; an escape fits no word of several.
    least = (1 + np.searchsorted(np.uint64(1) << WIDTHS[1:].astype(np.uint64), values, "right")).astype(np.int8)
    least[long] = len(WIDTHS)
    choice = np.full(len(values), len(WIDTHS) - 1, np.int8)
    for selector in range(len(WIDTHS) - 2, 0, -1):
        widest = -sliding_min(-least, int(COUNTS[selector]))
        choice[: len(widest)][widest <= selector] = selector
    choice[long] = 0

    begins = np.zeros(len(values), bool)
    at = np.arange(blocks) * STRIDE
    ends = at + np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    while len(at):
        begins[at] = True
        at = at + COUNTS[choice[at]]
        at, ends = at[at < ends], ends[at < ends]
    begins = np.flatnonzero(begins)
    selectors = choice[begins]
    words = selectors.astype(np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            words[mine] |= values[begins[mine] + k] << np.uint64(4 + k * WIDTHS[selector])
    return Coded(n, words, np.searchsorted(begins, np.arange(blocks) * STRIDE), escapes)


def decode(coded: Coded, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The numbers from ``start`` up to ``stop``; only their blocks are read."""
    stop = coded.n if stop is None else min(stop, coded.n)
    if start >= stop:
        return np.zeros(0, np.uint64)
    first, last = start // BLOCK, -(-stop // BLOCK)
    bounds = np.append(coded.offsets, len(coded.words))[first : last + 1].astype(np.int64)
    words = coded.words[bounds[0] : bounds[-1]]
    selectors = (words & np.uint64(15)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    block = np.repeat(np.arange(last - first), np.diff(bounds))
    at = before - before[bounds[:-1] - bounds[0]][block] + block * STRIDE
    out = np.zeros((last - first) * STRIDE, np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[at[mine] + k] = words[mine] >> np.uint64(4 + k * WIDTHS[selector]) & mask
    escaped = at[selectors == 0]
    out[escaped] = coded.escapes[out[escaped].astype(np.int64)]
    return out.reshape(-1, STRIDE)[:, :BLOCK].ravel()[start - first * BLOCK : stop - first * BLOCK]
