"""Write the token ids of a corpus as compact binary files, and read them back.

A file holds segments, one after the other.  A segment is a sequence of
little-endian 64-bit words: the ``HEADER`` (format mark, number of ids, of
documents, of coded words and of escapes), the id of each document, the number
of its tokens, the first coded word of every block, the coded words, the
escapes (see ``word_coding``), and one closing word that ends in a line feed.
Files are numbered in the order of the document ids, as are documents in a file.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlens.llm.storage import written
from matchlens.llm.tokens import BYTE_CHARACTERS, MARKS, Recent
from matchlens.llm.word_coding import BLOCK, Coded, decode, encode
from matchlens.session import scratch_dir

MARK = int.from_bytes(b"ids-s8b1", "little")
HEADER = 5
NO_ID = -(2**63)
FILE_BYTES = 1 << 25
SEGMENT_IDS = 1 << 20


class WordEncoder:
    """Token ids (little-endian unsigned 32-bit) by word, in UTF-8."""

    def __init__(self, tokenizer: Tokenizer, most: int = 200_000):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.pieces, self.words = Recent(self._piece, most), Recent(self._word, most)

    def _piece(self, piece: str) -> bytes:
        """Ids of letters or marks that the model takes as one word."""
        name = piece if piece.isascii() else "".join([BYTE_CHARACTERS[b] for b in piece.encode()])
        return array("I", [t.id for t in self.model.tokenize(name)] if piece else []).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(MARKS)
        lower = letters.lower()
        # Capital sigma is the one letter whose small form depends on its place.
        if lower.isalpha() and "\u03a3" not in letters and (text.isascii() or is_normalized("NFC", text)):
            return self.pieces[lower] + self.pieces[text[len(letters) :]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@cache
def word_encoder(description: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(Tokenizer.from_str(description))


class Segment(NamedTuple):
    """Documents of a file: their ids, how many tokens each has, and all tokens as coded words."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    coded: Coded

    def to_bytes(self) -> bytes:
        """The segment without its very last byte, the line feed that the text writer adds."""
        n, words, offsets, escapes = self.coded
        header = np.array([MARK, n, len(self.doc_ids), len(words), len(escapes)], "<u8")
        parts = [header, self.doc_ids.astype("<i8"), self.lengths.astype("<i8"), offsets.astype("<u8"), words.astype("<u8"), escapes.astype("<u8")]
        return b"".join([*(p.tobytes() for p in parts), bytes(7)])


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a file."""
    all_words, at = np.frombuffer(content, "<u8"), 0
    while at < len(all_words):
        mark, n, n_docs, n_words, n_escapes = (int(x) for x in all_words[at : at + HEADER])
        if mark != MARK:
            raise ValueError("not a file of token ids")
        sizes = [n_docs, n_docs, -(-n // BLOCK), n_words, n_escapes]
        cuts = np.cumsum([at + HEADER, *sizes])
        doc_ids, lengths, offsets, words, escapes = (all_words[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        yield Segment(doc_ids.view("<i8"), lengths.view("<i8"), Coded(n, words, offsets, escapes))
        at = int(cuts[-1]) + 1


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Tokenize whole texts and write their ids to new files in the folder ``path``, by ascending ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty.  Each
    document ends with ``end_id``.  Rows with a null id come first, and rows
    that share an id follow each other in an order that depends on their texts
    alone.  Without rows there are no segments.

    ``tokenizer_path`` is a file of the tokenizers library whose model drops
    white space, so words can be encoded one by one and remembered.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        doc_ids, ids, total = [], [], 0

        def segment() -> pa.RecordBatch:
            numbers = np.frombuffer(b"".join(ids), "<u4").astype(np.uint64)
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            done = Segment(np.array(doc_ids, np.int64), lengths, encode(numbers)).to_bytes()
            return pa.RecordBatch.from_arrays([pa.array([done], pa.binary())], ["segment"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                ids.append(encoder.encode(text.as_py()) + end)
                total += len(ids[-1]) // 4
                if total >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, ids, total = [], [], 0
        if ids:
            yield segment()

    files = max(1 + size // FILE_BYTES, spark.sparkContext.defaultParallelism)
    dealt = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    dealt.mapInArrow(coded, "segment binary").select(F.col("segment").cast("string")).write.text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files of ``path``: ``file`` (its number), ``start`` (ids before it in the file), ``doc_id`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.format("binaryFile").load(path)
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                before = 0
                for doc_ids, lengths, coded in segments(content.as_py()):
                    ends = np.cumsum(lengths)
                    ids = decode(coded).astype("<u4")
                    bounds = pa.py_buffer(np.append(0, ends * 4).astype(np.int64))
                    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(ids)])
                    columns = [pa.array(np.full(len(ends), file.as_py())), pa.array(before + ends - lengths), pa.array(doc_ids, mask=doc_ids == NO_ID), texts.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "start", "doc_id", "ids"])
                    before += int(ends[-1])

    return files.select(number.alias("file"), "content").mapInArrow(documents, "file long, start long, doc_id long, ids binary")


def inventory(spark: SparkSession, path: str) -> DataFrame:
    """What the files of ``path`` hold: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The driver adds up one number for each file.
    """
    found = read_ids(spark, path).select("file", "start", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    found = written(found, "inventory")
    totals = sorted(found.groupBy("file").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    bases = spark.createDataFrame([(file, base) for (file, _), base in zip(totals, before, strict=False)], "file long, base long")
    return found.join(F.broadcast(bases), "file").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and say what these hold for each document."""
    path = scratch_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return inventory(spark, path)
