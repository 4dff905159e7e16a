"""Sort the suffixes of a text by induction, with the length of common prefixes.

Suffixes that begin a rising stretch after a falling one are sorted first, by
the same induction and then by recursion on the order of the stretches.  All
others follow by scanning the sorted ones: each scanned suffix puts the one
that begins a symbol earlier into the queue of that symbol.  Entries carry
their common prefix with the entry before, which follows from those scanned in
between.  Queues are served in symbol order and go to disk when they outgrow
their share of memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

SYMBOLS = 256
SAME = 1 << 14
MEMORY_ENTRIES = 1 << 24
ENTRY = np.dtype([("at", np.int32), ("common", np.int16)])


class Queues:
    """A first-in-first-out queue of entries for each symbol."""

    def __init__(self, memory_entries: int = MEMORY_ENTRIES):
        self.parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(SYMBOLS)]
        self.limit, self.held, self.file = memory_entries, 0, None

    def put(self, symbol: int, entries: np.ndarray) -> None:
        self.parts[symbol].append(entries)
        self.held += len(entries)
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.file.tell(), len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def _read(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, np.ndarray):
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(part[1] * ENTRY.itemsize), ENTRY)

    def get(self, symbol: int, k: int) -> tuple[np.ndarray, int]:
        """What waits in a symbol's queue from its ``k``-th batch on, up to the share of memory, and the number of the batch after it.

        Most batches are small, so that scanning each by itself would cost more than its entries do.
        """
        some, size = [], 0
        for part in self.parts[symbol][k:]:
            some.append(self._read(part))
            size += len(some[-1])
            if size >= self.limit:
                break
        return np.concatenate([np.zeros(0, ENTRY), *some], dtype=ENTRY), k + len(some)

    def all(self, symbol: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, ENTRY), *map(self._read, self.parts[symbol])], dtype=ENTRY)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of ``values[low : high + 1]`` for each pair of bounds."""
    out, level, step = np.zeros(len(low), values.dtype), values, 1
    size = np.frexp(high - low + 1)[1] - 1
    for k in range(int(size.max()) + 1 if len(size) else 0):
        at = np.flatnonzero(size == k)
        out[at] = np.minimum(level[low[at]], level[high[at] - step + 1])
        level, step = np.minimum(level[:-step], level[step:]), step * 2
    return out


class _Scan:
    """Puts the predecessors of scanned suffixes into the queues of their symbols."""

    def __init__(self, text: np.ndarray, rising: np.ndarray, to_rising: bool, memory_entries: int):
        self.text, self.wanted, self.queues = text, rising == to_rising, Queues(memory_entries)
        self.least = np.full(SYMBOLS, -1, np.int16)

    def __call__(self, entries: np.ndarray) -> None:
        if not len(entries):
            return
        common = entries["common"]
        before = entries["at"] - 1
        index = np.flatnonzero((before >= 0) & self.wanted[before])
        symbol = self.text[before[index]]
        order = np.argsort(symbol, kind="stable")
        index, symbol = index[order], symbol[order]
        if not len(index):
            self.least = np.minimum(self.least, common.min())
            return
        first = np.concatenate([[True], symbol[1:] != symbol[:-1]])
        low = np.where(first, 0, np.concatenate([[0], index[:-1] + 1]))
        since = _range_minima(common, low, index)
        since[first] = np.minimum(since[first], self.least[symbol[first]])
        out = np.zeros(len(index), ENTRY)
        out["at"], out["common"] = before[index], np.minimum(since, SAME - 1) + 1
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(index))
        self.least = np.minimum(self.least, common.min())
        tail = np.minimum.accumulate(np.append(common, SAME)[::-1])[::-1]
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            self.queues.put(int(symbol[a]), out[a:b])
            self.least[symbol[a]] = tail[index[b - 1] + 1]


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, meet, memory_entries: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """From sorted ``seeds`` (entries) the falling and the rising suffixes of each symbol, the latter from the largest down.

    ``meet`` gives the common prefix of a falling and a rising suffix.
    """
    cuts = np.searchsorted(text[seeds["at"]], np.arange(SYMBOLS + 1))
    up = _Scan(text, rising, False, memory_entries)

    def serve(scan: _Scan, symbol: int) -> np.ndarray | None:
        (entries, k), last = scan.queues.get(symbol, 0), None
        while len(entries):
            scan(entries)
            last = entries[-1]["at"]
            entries, k = scan.queues.get(symbol, k)
        return last

    for symbol in range(SYMBOLS):
        last = serve(up, symbol)
        own = seeds[cuts[symbol] : cuts[symbol + 1]].copy()
        if len(own):
            own["common"][0] = 0 if last is None else meet(last, own["at"][0])
            up(own)
    down, out = _Scan(text, rising, True, memory_entries), []
    for symbol in range(SYMBOLS - 1, -1, -1):
        last = serve(down, symbol)
        falling = up.queues.all(symbol)
        turned = falling[::-1].copy()
        if len(turned):
            turned["common"][1:] = falling["common"][:0:-1]
            turned["common"][0] = 0 if last is None else meet(turned["at"][0], last)
            down(turned)
        out.append((falling, down.queues.all(symbol)))
    end = np.zeros(1, ENTRY)
    end["at"] = len(text) - 1
    out[-1] = (out[-1][0], end)
    return out[::-1]


def _common_prefix(packed: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefixes of suffixes, up to ``most``; ``packed`` has the next eight symbols of each place."""
    out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(0, most, 8):
        apart = packed[np.minimum(a[open_] + k, len(packed) - 1)] ^ packed[np.minimum(b[open_] + k, len(packed) - 1)]
        out[open_] += sum((apart >> np.uint64(64 - 8 * i) == 0).astype(np.int64) for i in range(1, 9))
        open_ = open_[apart == 0]
    return np.minimum(out, most)


def sorted_suffixes(text: np.ndarray, most: int, memory_entries: int = MEMORY_ENTRIES) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` (bytes, of which only the last is 0) in the order of their suffixes, and each one's common prefix with the one before.

    Suffixes count as equal if their first ``most`` symbols are.
    """
    n = len(text)
    if n < 2:
        return np.arange(n), np.zeros(n, np.int64)
    step = np.diff(text.astype(np.int16), append=300)
    where = np.where(step != 0, np.arange(n), n)
    rising = step[np.minimum.accumulate(where[::-1])[::-1]] > 0
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    packed = np.zeros(n + 8, np.uint64)
    for k in range(min(8, n)):
        packed[: n - k] |= text[k:].astype(np.uint64) << np.uint64(56 - 8 * k)

    def entries(at: np.ndarray, common: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), ENTRY)
        out["at"], out["common"] = at, common
        return out

    by_symbol = starts[np.argsort(text[starts], kind="stable")]
    found = _induce(text, rising, entries(by_symbol, np.full(len(by_symbol), SAME)), lambda a, b: 1, memory_entries)
    is_start = np.zeros(n, bool)
    is_start[starts] = True
    rank = np.zeros(n, np.int32)
    at, common = np.concatenate([r["at"] for _, r in found[::-1]]), np.concatenate([r["common"] for _, r in found[::-1]])
    kept = np.flatnonzero(is_start[at])
    if len(kept):
        new = np.minimum.reduceat(common, np.concatenate([[0], kept[:-1] + 1])) < SAME
        rank[at[kept]] = len(kept) - np.cumsum(new)
    order = _stretch_order(rank[starts], most)
    at = starts[order]
    common = np.concatenate([[0], _common_prefix(packed, at[:-1], at[1:], most)])[: len(at)]

    def meet(a: int, b: int) -> int:
        return int(_common_prefix(packed, np.array([a], np.int64), np.array([b], np.int64), most)[0])

    places, prefixes = [], []
    for falling, turned in _induce(text, rising, entries(at, common), meet, memory_entries):
        places += [falling["at"], turned["at"][::-1]]
        border = meet(falling["at"][-1], turned["at"][-1]) if len(falling) and len(turned) else 0
        prefixes += [falling["common"], [border] * bool(len(turned)), turned["common"][:0:-1]]
    return np.concatenate(places), np.minimum(np.concatenate(prefixes), most).astype(np.int64)


def _stretch_order(names: np.ndarray, most: int) -> np.ndarray:
    """Order of the suffixes of a sequence of ranked stretches, by their first ``most`` symbols or more.

    Each round sorts by twice as many stretches, as the rank of a suffix is that of its
    first half and then that of the suffix which follows it.
    """
    rank, width = names.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while width < most and len(names):
        after = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
        key = rank * (len(names) + 2) + after
        order = np.argsort(key)
        rank = np.zeros(len(names), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if rank[order[-1]] == len(names) - 1:
            break
        width *= 2
    return order
