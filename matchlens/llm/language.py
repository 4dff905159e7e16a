"""Tell the language of texts by prediction by partial matching.

For each language a tree of byte contexts up to ``order`` bytes long holds how
often each byte followed.  A byte that a context has not seen costs an escape
to the next shorter one.  The counts are frozen after training, so the code
length of a byte depends only on it and the ``order`` bytes before it: it is
worked out once for each such string and looked up from then on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import Lookup, chunks, text_sums

ORDER = 4
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
LOWER[[9, 10, 11, 12, 13]] = 32


def strings(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it in its text as one number; bytes before a text are 0."""
    low = LOWER[data]
    out = low.copy()
    for k in range(1, order + 1):
        out[k:] |= low[:-k] << np.uint64(8 * k)
    for k in range(order):
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        out[at] &= np.uint64((1 << (8 * (k + 1))) - 1)
    return out


class ContextTree:
    """The frozen counts of one language, sorted by string, for every context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.levels = []
        for k in range(order + 1):
            keys, inverse = np.unique(grams & np.uint64((1 << (8 * (k + 1))) - 1), return_inverse=True)
            seen = np.bincount(inverse, counts, len(keys))
            contexts, inverse = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(inverse, seen, len(contexts)) + np.bincount(inverse, minlength=len(contexts))
            self.levels.append((keys, seen, contexts, total, np.bincount(inverse, minlength=len(contexts))))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each string after the bytes before it."""

        def at(keys, values, wanted):
            i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[i] == wanted, values[i], 0)

        out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
        for k in range(len(self.levels) - 1, -1, -1):
            keys, seen, contexts, total, kinds = self.levels[k]
            part = grams & np.uint64((1 << (8 * (k + 1))) - 1)
            hits, all_ = at(keys, seen, part), at(contexts, total, part >> np.uint64(8))
            found, escaped = open_ & (hits > 0), open_ & (hits == 0) & (all_ > 0)
            out[found] -= np.log2(hits[found] / all_[found])
            out[escaped] -= np.log2(at(contexts, kinds, part >> np.uint64(8))[escaped] / all_[escaped])
            open_ &= ~found
        return out + 8 * open_


def learn(labelled: DataFrame, per_language: int = 1500, order: int = ORDER) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Count the byte strings of about ``per_language`` texts of each language in ``labelled`` (``text``, ``lang``).

    The texts are those with the smallest hashes, so the same rows give the
    same model however they are partitioned.  Rows without text or language
    are ignored.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", (F.xxhash64("text") / F.lit(2.0**64) + 0.5).alias("at"))
    shares = {r.lang: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(v)) for k, v in shares.items()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist())
            for lang in np.unique(langs):
                rows = batch.column(0).filter(pa.array(langs == lang))
                grams = np.concatenate([np.zeros(0, np.uint64), *(strings(c.data, c.offsets, order) for c in chunks(rows))])
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counts = labelled.where(F.col("at") <= share).select("text", "lang").mapInArrow(counted, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = totals["lang"].to_numpy()
    grams, n = totals["gram"].to_numpy().view(np.uint64), totals["n"].to_numpy().astype(float)
    return {str(lang): (grams[langs == lang], n[langs == lang]) for lang in sorted(set(langs))}


def identify(docs: DataFrame, model: dict[str, tuple[np.ndarray, np.ndarray]], *carried: Column) -> DataFrame:
    """Add the language in which each whole text has the shortest code.

    Returns the columns ``carried``, ``lang_pred`` and ``score``, the share
    of the best language if all are equally likely beforehand.  A null text and
    one without a letter get ``und`` and 0, as does every text if the model
    knows no language.
    """
    spark, names = docs.sparkSession, [*model]
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*carried).alias("carried"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [ContextTree(*counts) for counts in shared.value.values()]
        lengths = Lookup(lambda grams: np.stack([t.bits(grams) for t in trees], 1).astype(np.float32), len(trees))
        for batch in batches:
            best, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            for chunk in chunks(batch.column(1)) if trees else ():
                bits = text_sums(lengths(strings(chunk.data, chunk.offsets)), chunk.offsets)
                shares = np.exp2(bits.min(1, keepdims=True) - bits)
                best[chunk.rows], score[chunk.rows] = np.array(names, object)[bits.argmin(1)], 1 / shares.sum(1)
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best[~known], score[~known] = "und", 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["carried", "lang_pred", "score"])

    schema = rows.select("carried").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(scored, schema).select("carried.*", "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~held_out))
    return identify(docs, model, F.col("doc_id"), held_out.alias("held_out"))
