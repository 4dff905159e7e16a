"""Find what a corpus repeats: a count-min prefilter and exact grouping of what passes it.

A *window* is a run of ``width`` consecutive items (words or bytes) of one
text.  Each window has an *anchor*, the smallest hash of the ``gram``-item
runs inside it.  Equal windows have equal anchors, so the count of its anchor
never underestimates the count of a window:

1. every partition sketches the anchors it meets; the sketches are merged by
   slices of the cell range (``repeated_cells``),
2. a second pass keeps only windows whose anchor was counted twice, as blocks
   cut where the content says so (``blocks``), which makes copies of a passage
   fall into equal blocks wherever they stand; while the corpus has more anchors
   than the sketch has room for, what passed is sketched and cut anew
   (``repeated_blocks``),
3. equal blocks are grouped exactly (``collapse``): in all texts but the first
   the whole block is a repeat; the first text's block goes on to the finer,
   operator-specific comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.arrays import BYTE_VALUES, Chunk, chunks, mix, rolling, sliding_min, word_hashes, words
from matchlens.llm.storage import discard, written

SLICES = 64
ROWS = 2
BLOCK_COLUMNS = "doc_id long, start long, windows long, anchor long, digest binary, body binary"
SPAN_COLUMNS = "doc_id long, begin long, end long"


@dataclass(frozen=True)
class Windows:
    """What a window is: its items, how many there are, and how its anchor is taken."""

    by_word: bool
    width: int
    gram: int
    anchors_per_block: int = 4
    max_cell_bits: int = 29


@dataclass
class Scan:
    """The windows of a chunk; arrays run over the items that begin one."""

    anchor: np.ndarray
    valid: np.ndarray
    text: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def changes(self) -> np.ndarray:
        """The windows whose anchor differs from that of the window before."""
        new = np.ones(len(self.anchor), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | ~self.valid[:-1]
        return np.flatnonzero(new & self.valid)


def scan(chunk: Chunk, kind: Windows) -> Scan:
    if kind.by_word:
        found = words(chunk)
        values, text, first, begin, end = word_hashes(chunk, found), found.text, found.first, found.begin, found.end
    else:
        values = BYTE_VALUES[0][chunk.data]
        text, first = np.repeat(np.arange(len(chunk.rows), dtype=np.int32), np.diff(chunk.offsets)), chunk.offsets
        begin, end = np.arange(len(chunk.data)), np.arange(1, len(chunk.data) + 1)
    n = max(0, len(values) - kind.width + 1)
    anchor = sliding_min(mix(rolling(values, kind.gram)), kind.width - kind.gram + 1)[:n]
    return Scan(anchor, text[:n] == text[kind.width - 1 : kind.width - 1 + n], text, first, begin, end)


def _cell_bits(size: int, kind: Windows) -> int:
    """Bits of a cell's number that give about four cells for each anchor in ``size`` bytes of text."""
    per_anchor = (6 if kind.by_word else 1) * (kind.width - kind.gram + 2) / 2
    return max(22, int(np.ceil(np.log2(4 * size / per_anchor + 1))))


def _text_size(texts: DataFrame, column: str) -> int:
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors, row + 7) >> np.uint64(64 - bits)).astype(np.uint32)


def repeated_cells(texts: DataFrame, column: str, kind: Windows) -> Broadcast:
    """Sketch the anchors of all texts; a bitmap of the cells counted at least twice, for each sketch row.

    A cell's count can only be too high.  The bitmap has about four cells for
    each expected anchor and at most ``2 ** max_cell_bits``; beyond that more
    windows pass the filter, none is lost.
    """
    spark = texts.sparkSession
    bits = min(_cell_bits(_text_size(texts, column), kind), kind.max_cell_bits)
    low = bits - SLICES.bit_length() + 1
    columns = "sketch_row int, slice int, ends binary, cells binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells of each batch, sorted: their last 16 bits, and where each value of the bits before ends."""
        for batch in batches:
            parts = [found.anchor[found.changes()] for found in (scan(c, kind) for c in chunks(batch.column(0)))]
            anchors = np.concatenate([np.zeros(0, np.uint64), *parts])
            for row in range(ROWS):
                cells = np.sort(_cells(anchors, row, bits))
                cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]
                ends = np.searchsorted(cells, np.arange(1, (1 << (bits - 16)) + 1, dtype=np.uint64) << np.uint64(16)).reshape(SLICES, -1)
                begins = np.concatenate([[0], ends[:-1, -1]])
                last = cells.astype(np.uint16)
                yield pa.RecordBatch.from_arrays([pa.array([row] * SLICES, pa.int32()), pa.array(range(SLICES), pa.int32()), pa.array([(e - b).astype(np.uint32).tobytes() for b, e in zip(begins, ends, strict=True)], pa.binary()), pa.array([last[b : e[-1]].tobytes() for b, e in zip(begins, ends, strict=True)], pa.binary())], names)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bitmaps of the cells that all batches together counted twice, one for each slice."""
        counts: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row, part, ends, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = counts.setdefault((row, part), (np.zeros(1 << low, bool), np.zeros(1 << low, bool)))
                sizes = np.diff(np.frombuffer(ends, np.uint32).astype(np.int64), prepend=0)
                cells = np.frombuffer(cells, np.uint16) + (np.repeat(np.arange(len(sizes)), sizes) << 16)
                again = cells[1:] == cells[:-1]
                single = cells[np.concatenate([np.ones(min(1, len(cells)), bool), ~again])]
                twice[single[once[single]]] = True
                twice[cells[1:][again]] = True
                once[single] = True
        for (row, part), (_, twice) in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([part], pa.int32()), pa.array([b""], pa.binary()), pa.array([np.packbits(twice).tobytes()], pa.binary())], names)

    parts = written(texts.select(column).mapInArrow(sketched, columns).repartition("sketch_row", "slice").mapInArrow(merged, columns), "sketch")
    bitmap = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    for part in parts.toLocalIterator():
        at = part.slice << (low - 3)
        bitmap[part.sketch_row, at : at + (1 << (low - 3))] = np.frombuffer(part.cells, np.uint8)
    discard(parts)
    return spark.sparkContext.broadcast(bitmap)


def estimated_repeated(anchors: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each anchor may occur more than once; never false for one that does."""
    bits, out = bitmap.shape[1].bit_length() + 2, np.ones(len(anchors), bool)
    for row in range(len(bitmap)):
        cells = _cells(anchors, row, bits)
        out &= (bitmap[row][cells >> np.uint32(3)] >> (np.uint8(7) - (cells & np.uint32(7)).astype(np.uint8))) & np.uint8(1) > 0
    return out


def first_ids(key1: np.ndarray, key2: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key and then id, the smallest id of each row's key, and which run of equal keys the row is in."""
    new = np.ones(len(ids), bool)
    new[1:] = (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])
    return ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))], np.cumsum(new)


def blocks(texts: DataFrame, column: str, kind: Windows, repeated: Broadcast | None, per_anchor: bool = False) -> DataFrame:
    """Blocks of consecutive windows that may be repeated.

    ``texts`` has ``doc_id``, ``start`` (the item number its text begins at)
    and the text.  Blocks end where an anchor that marks about one in
    ``anchors_per_block`` takes over, or with ``per_anchor`` at every anchor.
    Then a block that a smaller id among the texts read together has too comes
    without a body, and under an anchor of its own, as it is surely a repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = repeated.value if repeated is not None else None
        for batch in batches:
            ids, starts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(2)):
                found = scan(chunk, kind)
                at = found.changes()
                if not len(at):
                    continue
                anchors = found.anchor[at]
                passed = estimated_repeated(anchors, bitmap) if bitmap is not None else np.ones(len(at), bool)
                where = np.zeros(len(found.anchor), np.int64)
                where[at] = 1
                where = np.cumsum(where) - 1
                keep = found.valid & passed[where]
                new = np.zeros(len(at), bool) | per_anchor | (mix(anchors, 3) % np.uint64(kind.anchors_per_block) == 0)
                begins = keep.copy()
                border = np.zeros(len(keep), bool)
                border[at[new]] = True
                begins[1:] &= ~keep[:-1] | border[1:] | (found.text[1 : len(keep)] != found.text[: len(keep) - 1])
                ends = keep.copy()
                ends[:-1] &= ~keep[1:] | begins[1:]
                first, last = np.flatnonzero(begins), np.flatnonzero(ends)
                text = found.text[first]
                lower, upper = found.begin[first], found.end[last + kind.width - 1]
                data = chunk.data.tobytes()
                bodies = [data[a:b] for a, b in zip(lower.tolist(), upper.tolist(), strict=True)]
                digests = [hashlib.blake2b(b, digest_size=16).digest() for b in bodies]
                rows = chunk.rows[text]
                owner, start, anchor = ids[rows], starts[rows] + first - found.first[text], found.anchor[first]
                if per_anchor:
                    least: dict[bytes, int] = {}
                    for digest, i in zip(digests, owner.tolist(), strict=True):
                        least[digest] = min(i, least.get(digest, i))
                    copies = np.flatnonzero(owner > np.array([least[d] for d in digests], np.int64))
                    anchor[copies] = mix(owner[copies].astype(np.uint64), 11) ^ mix(start[copies].astype(np.uint64), 12)
                    for k in copies.tolist():
                        bodies[k] = None
                yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(start, pa.int64()), pa.array(last - first + 1, pa.int64()), pa.array(anchor.view(np.int64), pa.int64()), pa.array(digests, pa.binary()), pa.array(bodies, pa.binary())], ["doc_id", "start", "windows", "anchor", "digest", "body"])

    return texts.select("doc_id", "start", column).mapInArrow(cut, BLOCK_COLUMNS)


def repeated_blocks(texts: DataFrame, kind: Windows) -> DataFrame:
    """The blocks of ``texts`` (``doc_id``, ``start``, ``text``) that may be repeated, written.

    A full sketch lets pass many windows that occur once.  As they are fewer
    each time, sketching only what passed sorts them out, with no more memory.
    """
    size = _text_size(texts, "text")
    found = written(blocks(texts, "text", kind, repeated_cells(texts, "text", kind)).drop("anchor"), "blocks")
    while _cell_bits(size, kind) > kind.max_cell_bits:
        before, size = size, _text_size(found, "body")
        if size > 0.9 * before:
            break
        passed = found
        found = written(blocks(passed, "body", kind, repeated_cells(passed, "body", kind)).drop("anchor"), "blocks")
        discard(passed)
    return found


def collapse(found: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Group equal blocks: spans to remove from all texts but the first, and ``doc_id``, ``start`` and ``body`` of the first texts' blocks."""
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    spans = found.select("digest", "doc_id", "start", "windows").join(firsts, "digest").where("doc_id > first_id")
    rest = found.join(firsts, "digest").where("doc_id = first_id").select("doc_id", "start", "body")
    return spans.select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + width - 1).alias("end")), rest
