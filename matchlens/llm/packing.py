"""Pack tokenized documents into sequences of a fixed capacity by harmonic classes.

A document of more than ``capacity / (k + 1)`` and up to ``capacity / k`` tokens
is of class k, and k of them make up a bin.  What room they leave is filled with
short documents as far as these fit, and then from a document that is longer
than a sequence and has to be cut anyway.  Each worker fills its own bins and no
rows are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tokens import ByteLevelEncoder

COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
BATCH_BYTES = 1 << 23
# Documents of this class and higher fill the room in other bins; and how many of them, of long ones and of bins with room a worker holds.
SHORT_CLASS, HELD = 8, 512


@cache
def encoder(description: str) -> ByteLevelEncoder:
    """One encoder for each worker process; only its words are forgotten after each task."""
    return ByteLevelEncoder(description)


class Piece(NamedTuple):
    """Tokens of a document from ``start`` on, as ``ids``; ``total`` counts all of the document's."""

    doc_id: int | None
    start: int
    ids: bytes
    total: int

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def _tokens(pieces: list[Piece]) -> int:
    return sum(piece.size for piece in pieces)


class Bins:
    """The open bins of one worker.

    ``waiting`` holds documents by class until there are enough for a bin,
    ``short`` those of high classes by length, ``long`` those to cut, and ``gaps``
    bins that have all their documents but still some room.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[Piece]] = {}
        self.short: dict[int, list[Piece]] = {}
        self.long: list[Piece] = []
        self.gaps: list[list[Piece]] = []
        self.n_short, self.out = 0, []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.out.append((piece.doc_id, piece.start, piece.size, piece.ids, piece.total, self.next_id, offset))
            offset += piece.size
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        piece = Piece(doc_id, 0, ids, len(ids) // 4)
        if piece.size > self.capacity or len(self.gaps) >= HELD:
            self.long.append(piece)
            while self.gaps and self.long:
                self._fill(self.gaps.pop())
            # A long document gives whole sequences, but for a stock of its tokens.
            while _tokens(self.long) > HELD * self.capacity or len(self.long) > HELD:
                piece = self.long.pop(0)
                while piece.size > self.capacity:
                    whole, piece = piece.cut(self.capacity)
                    self._close([whole])
                self._place(piece)
        else:
            self._place(piece)

    def _place(self, piece: Piece) -> None:
        """Put a document that fits a sequence with others of its class."""
        number = self.capacity // piece.size
        if number >= SHORT_CLASS and self.n_short < HELD:
            self.short.setdefault(piece.size, []).append(piece)
            self.n_short += 1
            return
        members = self.waiting.setdefault(number, [])
        members.append(piece)
        if len(members) == number:
            self._fill(self.waiting.pop(number))

    def _fill(self, pieces: list[Piece]) -> None:
        """Fill the room that is left in a bin and close it; without anything to fill it with, it waits."""
        room = self.capacity - _tokens(pieces)
        while room and (length := max((n for n in self.short if n <= room), default=0)):
            pieces.append(self.short[length].pop())
            if not self.short[length]:
                del self.short[length]
            self.n_short -= 1
            room -= length
        while room and self.long:
            piece = self.long.pop()
            if piece.size > room:
                piece, rest = piece.cut(room)
                self.long.append(rest)
            pieces.append(piece)
            room -= piece.size
        if room:
            self.gaps.append(pieces)
        else:
            self._close(pieces)

    def finish(self) -> None:
        """Lay out what is left one after the other, cut where a sequence is full; the last tokens make sequences of powers of two."""
        groups = [*self.gaps, *self.waiting.values(), *self.short.values(), self.long]
        rest = [piece for pieces in groups for piece in pieces]
        left, pieces, room = _tokens(rest), [], 0
        for piece in rest:
            while piece.size:
                room = room or min(self.capacity, 1 << (left.bit_length() - 1))
                part, piece = piece.cut(min(room, piece.size))
                pieces.append(part)
                room -= part.size
                if not room:
                    self._close(pieces)
                    left -= _tokens(pieces)
                    pieces = []

    def take(self) -> pa.RecordBatch:
        rows, self.out = self.out, []
        columns = list(zip(*rows, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)], [c.split()[0] for c in COLUMNS.split(", ")])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the tokens of all texts into pieces and place these in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``.  A document is its text's token ids
    and then ``end_id``; a null text counts as empty.  ``capacity`` is a power
    of two.  Every sequence is full or, at the end of a worker's share, holds a
    smaller power of two of tokens, so none has to be padded.  Documents that
    fit a sequence stay whole, but for a few there.

    Returns a row per piece: ``doc_id``, ``start`` in the document, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Rows with a null or repeated id are packed
    like any other.  ``tokenizer_path`` is a file of the tokenizers library.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        bins, size = Bins(capacity, TaskContext.get().partitionId() << 40), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokens.encode(text.as_py() or "") + end
                bins.add(doc_id.as_py(), ids)
                size += len(ids)
                if size > BATCH_BYTES:
                    yield bins.take()
                    size = 0
        tokens.forget()
        bins.finish()
        yield bins.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, COLUMNS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
