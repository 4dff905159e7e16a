"""Texts of an Arrow batch as NumPy arrays, and rolling hashes over them.

Operators read whole texts through these helpers a few hundred kilobytes at a
time, so that the arrays of a task stay small however many rows it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Chunk(NamedTuple):
    """Some texts of a batch: their row numbers, joined bytes and offsets into these."""

    rows: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string or binary column (null: empty) and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a batch's texts into chunks of about ``limit`` bytes; a longer text is a chunk of its own."""
    data, offsets = text_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(np.arange(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit keys so that all bits depend on all bits."""
    x = keys + np.uint64((0x632BE59BD9B4E019 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def rolling(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Polynomial hash of every ``width`` consecutive values, built by doubling."""

    def joined(a, la, b, lb):
        n = max(0, len(b) - la)
        return a[:n] * np.uint64(pow(base, lb, 2**64)) + b[la : la + n]

    out, out_len, part, part_len = None, 0, values, 1
    while width:
        if width & 1:
            out = part if out is None else joined(out, out_len, part, part_len)
            out_len += part_len
        width >>= 1
        if width:
            part, part_len = joined(part, part_len, part, part_len), part_len * 2
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


class Words(NamedTuple):
    """Words of a chunk: byte bounds, the text each is in, and where each text's words begin."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def words(chunk: Chunk) -> Words:
    """Runs of bytes other than blank, tab, line feed, vertical tab, form feed and return."""
    n = len(chunk.data)
    ink = np.zeros(n + 1, bool)
    np.logical_not(SPACES[chunk.data], out=ink[:n])
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    begin = ink.copy()
    begin[1:] &= ~ink[:-1] | edge[1:]
    end = np.zeros(n + 1, bool)
    end[1:] = ink[:-1] & (~ink[1:] | edge[1:])
    begin, end = np.flatnonzero(begin), np.flatnonzero(end)
    first = np.searchsorted(begin, chunk.offsets)
    return Words(begin, end, np.repeat(np.arange(len(chunk.rows)), np.diff(first)), first)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    if base not in _POWERS or len(_POWERS[base][0]) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _POWERS[base] = tuple(both)
    return _POWERS[base]


def word_hashes(chunk: Chunk, found: Words, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``which`` picks one of two independent ones."""
    up, down = powers(BASES[which], len(chunk.data))
    sums = np.zeros(len(chunk.data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[which][chunk.data] * up[: len(chunk.data)], out=sums[1:])
    return mix((sums[found.end] - sums[found.begin]) * down[found.begin], which)


class Lookup:
    """Remembers what ``compute`` gives for 64-bit keys, one key for each of ``2 ** bits`` slots."""

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], width: int, bits: int = 21):
        self.compute, self.shift = compute, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, 2**64 - 1, np.uint64)
        self.values = np.zeros((1 << bits, width), np.float32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (mix(keys) >> self.shift).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != keys)
        out = self.values[slots]
        if len(new):
            fresh, inverse = np.unique(keys[new], return_inverse=True)
            values = self.compute(fresh)
            out[new] = values[inverse]
            place, first = np.unique((mix(fresh) >> self.shift).astype(np.int64), return_index=True)
            self.keys[place], self.values[place] = fresh[first], values[first]
        return out


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that belong to each text."""
    sums, full = np.zeros((len(offsets) - 1, values.shape[1])), np.flatnonzero(np.diff(offsets))
    if len(full):
        sums[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return sums
