"""Encode and decode with a SentencePiece model rebuilt for the tokenizers library.

The model file is read field by field; its normaliser, blank marker, scores
and byte pieces become a tokenizer of that library, which encodes batches on
several threads.  Each text is also encoded by SentencePiece itself to verify
that the ids agree.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"
WORD = re.compile(" +[^ ]*|[^ ]+")
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


def fields(data: bytes) -> Iterator[tuple[int, Any]]:
    """Number and value of each field of a protobuf message; texts and messages as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = data[at : at + size]
        at += size
        yield number, struct.unpack("<f", value)[0] if kind == 5 else value


class PieceModel:
    """What a SentencePiece model file says: pieces with score and type, kind of model and normaliser."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict[int, Any] = {}
        normaliser: dict[int, Any] = {}
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                self.pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, 1)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normaliser = dict(fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.charsmap = normaliser.get(2, b"")
        self.leading_mark, self.squeezed = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.has_bytes = any(p[2] == BYTE for p in self.pieces)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs that join into a piece, the best-scored piece first."""
        ids = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
        pairs = [(-self.pieces[i][1], ids[p[:k]], ids[p[k:]]) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        return [(self.pieces[a][0], self.pieces[b][0]) for _, a, b in sorted(pairs)]

    def words_apart(self) -> bool:
        """Whether no piece goes on with a mark after another character, so that words can be encoded one by one."""
        return self.kind == BPE and not any(MARK in p.lstrip(MARK) for p, _, _ in self.pieces)

    def tokenizer(self) -> Tokenizer:
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.has_bytes)
        else:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self.merges(), unk_token=self.pieces[self.unknown][0], fuse_unk=True, byte_fallback=self.has_bytes)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeezed:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        out.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED])
        return out


class PieceEncoder:
    """Encodes and decodes texts, remembering the ids of frequent words."""

    def __init__(self, data: bytes, remembered: int = 600_000):
        self.model = PieceModel(data)
        self.tokenizer = self.model.tokenizer()
        self.parts = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces]
        self.sizes = np.array([len(p) for p in self.parts])
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.apart, self.remembered, self.known = self.model.words_apart() and not self.model.charsmap and not self.model.squeezed, remembered, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        texts = [" " + t if t and self.model.leading_mark else t for t in texts]
        if not self.apart:
            return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [WORD.findall(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        found = {}
        # The library's results take far more memory than the ids, so some words at a time.
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            found.update(self._word_ids(some))
        for word in new[: max(0, self.remembered - len(self.known))]:
            self.known[word] = found[word]
        known = self.known
        return [np.frombuffer(b"".join([known.get(w) or found[w] for w in words]), "<u4") for words in split]

    def _word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.

        Several words are encoded as one text, as the library's cost for a text exceeds that for
        a word.  No piece reaches into the next word, so the bytes of the pieces tell where a
        word's ids end.  Words that could merge with a neighbour, or whose bytes the pieces don't
        tell, are encoded by themselves.
        """
        joined = [w for w in words if self.model.has_bytes and w[0] == " " and w[-1] != " " and MARK not in w]
        single = list(set(words).difference(joined))
        yield from zip(single, (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)), strict=True)
        texts = ["".join(joined[at : at + WORDS_JOINED]) for at in range(0, len(joined), WORDS_JOINED)]
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))])
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in joined]), "right")
        data, begin = ids.tobytes(), 0
        for word, end in zip(joined, (4 * ends).tolist(), strict=True):
            yield word, data[begin:end]
            begin = end

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of lists of ids.  Where bytes do not form characters the library's own decoder says what they become."""
        lead, out = 1 if self.model.leading_mark else 0, []
        for one in ids:
            try:
                out.append(b"".join([self.parts[i] for i in one.tolist()])[lead:].decode())
            except UnicodeDecodeError:
                out.append(self.tokenizer.decode(one.tolist(), skip_special_tokens=False)[lead:])
        return out

    def agrees(self, texts: list[str], ids: list[np.ndarray]) -> list[bool]:
        """Whether SentencePiece gives each text the same ids."""
        return [np.array_equal(a, b) for a, b in zip(self.original.encode(texts, num_threads=1), ids, strict=True)]


WORDS_AT_ONCE = 4096
WORDS_JOINED = 32
encoders: dict[bytes, PieceEncoder] = {}


def encoded(docs: DataFrame, model: bytes, batch: int = 500) -> DataFrame:
    """Encode the whole text of each row of ``docs`` (``doc_id``, ``text``) and decode it again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit), ``n_ids``,
    ``decoded`` and ``verified``, whether SentencePiece gives the same ids.  A
    null text has no ids and decodes to an empty one.  Rows with a null or
    repeated id are treated like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoders.get(shared.value) or encoders.setdefault(shared.value, PieceEncoder(shared.value))
        for rows in batches:
            for at in range(0, rows.num_rows, batch):
                part = rows.slice(at, batch)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()), pa.array(encoder.decode(ids), pa.string()), pa.array(encoder.agrees(texts, ids), pa.bool_())], ["doc_id", "ids", "n_ids", "decoded", "verified"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(coded, "doc_id long, ids binary, n_ids long, decoded string, verified boolean")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of each document under the public 32,000-piece model, and what they decode to, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = encoded(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return rows.select("doc_id", "n_ids", F.crc32("ids").alias("ids_crc32"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "verified")
