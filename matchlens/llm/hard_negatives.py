"""Mine hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Anchors are taken some thousands at a time and sent to every task, which scores
its rows against them and keeps only the best of each list it has to fill.  So
vectors are never shuffled, and a task's memory doesn't depend on the table.
Scores are exact integers (see ``residue_products``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.residue_products import moduli, products, residues
from matchlens.llm.storage import discard, written

ANCHORS, TILE = 8192, 1 << 20
NONE = np.int64(-(2**63))


class Leaders:
    """The ``k`` highest scores of each of many lists and whose they are; ties go to the smaller id."""

    def __init__(self, lists: int, k: int):
        self.scores, self.ids = np.full((lists, k), NONE), np.zeros((lists, k), np.int64)

    def add(self, at: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer the lists ``at`` a row of scores each; ``ids`` must ascend."""
        held, k = self.scores[at], self.scores.shape[1]
        allowed = allowed & (scores >= held[:, -1:])
        if np.count_nonzero(allowed) > 4 * held.size and len(ids) > k:
            offered = np.where(allowed, scores, NONE)
            allowed &= offered >= np.partition(offered, len(ids) - k, 1)[:, len(ids) - k, None]
        row, column = np.nonzero(allowed)
        order = np.lexsort((-scores[row, column], row))
        row, column = row[order], column[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, column, rank = (x[rank < k] for x in (row, column, rank))
        new_scores, new_ids = np.full_like(held, NONE), np.zeros_like(held)
        new_scores[row, rank], new_ids[row, rank] = scores[row, column], ids[column]
        both, both_ids = np.hstack([held, new_scores]), np.hstack([self.ids[at], new_ids])
        # ~x turns the order of integers round without leaving their range.
        best = np.lexsort((both_ids, ~both), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)


def fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, its components times ``scale`` rounded down, of the rows that can be compared."""
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    rows = rows.where(F.coalesce(sound, F.lit(False))).where(squared < 2.0**62)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(rows: DataFrame, anchors: pa.Table, primes: tuple[int, ...], lists: int, k: int, allowed: Callable[..., np.ndarray]) -> DataFrame:
    """The ``k`` highest-scoring of ``rows`` for each of the ``lists`` of each anchor, as ``anchor`` (its number), ``list``, ``rank``, ``vec_id`` and ``score``.

    ``allowed`` tells, for a slice of the anchors, one of their lists and some
    rows' labels, ids and scores with these anchors, which rows may be listed.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_matrix(anchors["vector"]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = shared.value
        left = residues(matrix, primes)
        leaders = [Leaders(len(matrix), k) for _ in range(lists)]
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, labels = (batch.column(i).to_numpy()[order] for i in (0, 1))
            right, step = residues(_matrix(batch.column(2))[order], primes), max(1, TILE // len(order))
            for at in range(0, len(matrix), step):
                some = slice(at, at + step)
                scores = products([x[some] for x in left], right, primes)
                for i, list_ in enumerate(leaders):
                    list_.add(some, scores, allowed(some, i, labels, ids, scores), ids)
        for i, list_ in enumerate(leaders):
            anchor, place = np.nonzero(list_.scores != NONE)
            columns = [anchor, np.full(len(anchor), i), list_.ids[anchor, place], list_.scores[anchor, place]]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["anchor", "list", "vec_id", "score"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(scored, "anchor long, list long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of integer scores, rounded down, without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def hard_negatives(vectors: DataFrame, wanted: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the best rows of another label that score ``low`` to ``high`` percent of the positive's score.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``.  Anchors are the
    rows that ``wanted`` (on ``vec_id``) selects; a score is the inner product
    of two vectors times ``scale``, rounded down.  Positives are an anchor's
    ``positives`` best other rows of its label.  Higher scores come first, then
    smaller ids.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label take no part, nor do vectors that are null,
    hold null or non-finite components, have another length than most, or are
    so long that their scores could pass 2 ** 62.  An id given more than once
    stands for one row, the smallest by label and then vector.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = written(fixed_point(vectors, scale), "fixed-point")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes.size)
    primes = moduli(rows.agg(F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x))).first()[0])
    blocks = -(-rows.where(wanted).count() // ANCHORS)
    results = []
    for block in range(blocks):
        anchors = rows.where(wanted).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

        def same_label(some, _, row_labels, row_ids, scores, ids=ids, labels=labels):
            return (labels[some, None] == row_labels) & (ids[some, None] != row_ids)

        best = _best(rows, anchors, primes, 1, positives, same_label).toArrow()
        at = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        scores, positive_ids = np.full((len(ids), positives), NONE), np.zeros((len(ids), positives), np.int64)
        scores[at], positive_ids[at] = best["score"].to_numpy(), best["vec_id"].to_numpy()
        least, most = -_share(-scores, low), _share(scores, high)
        # Where an anchor has fewer positives nothing lies between these.
        least[scores == NONE], most[scores == NONE] = 1, 0

        def in_window(some, i, row_labels, row_ids, scores, labels=labels, least=least, most=most):
            return (labels[some, None] != row_labels) & (scores >= least[some, i, None]) & (scores <= most[some, i, None])

        found = _best(rows, anchors, primes, positives, negatives, in_window)
        pairs = pa.table({"anchor": np.repeat(np.arange(len(ids)), positives), "list": np.tile(np.arange(positives), len(ids)), "anchor_id": np.repeat(ids, positives), "positive_id": positive_ids.ravel(), "positive_score": scores.ravel()})
        found = found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "list"])
        results.append(written(found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    discard(rows)
    if not results:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, results)
