"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table cuts a few Gaussian projections of the vectors into cells; the cells
of one vector name its bucket.  A query visits the buckets of a table in the
order in which its near neighbours are likely to be there, judged by how far its own
projections lie from the cells, until these hold a given share of all vectors.
What all tables offer is ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.grouping import map_groups
from matchlens.llm.storage import written

TABLES, PROJECTIONS, CELLS = 6, 5, 4
BUCKETS = CELLS**PROJECTIONS
ROW_BLOCK, QUERY_BLOCK = 8192, 512
# Pairs scored again at a time.
PAIRS = 1 << 16


class Index(NamedTuple):
    """Projections of all tables, their offsets, the largest norm (also the cell width) and how many vectors each bucket has."""

    directions: np.ndarray
    offsets: np.ndarray
    norm: float
    sizes: np.ndarray

    def positions(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Where each vector lies on each projection, in cells; by vector, table and projection.

        With one more component stored vectors all have the largest norm; then
        the nearest one is that with the largest inner product.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        at = np.column_stack([vectors, rest]) @ self.directions + self.offsets
        return (at / self.norm).reshape(len(vectors), TABLES, PROJECTIONS) + CELLS // 2

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.clip(np.floor(self.positions(vectors, False)), 0, CELLS - 1).astype(np.int64)
        return cells @ CELLS ** np.arange(PROJECTIONS)

    def visits(self, vectors: np.ndarray, share: float, least: int) -> np.ndarray:
        """Which buckets each query visits, by query, table and bucket."""
        at, total = self.positions(vectors, True), self.sizes[0].sum()
        cells = np.arange(BUCKETS)[:, None] // CELLS ** np.arange(PROJECTIONS) % CELLS
        out = np.zeros((len(vectors), TABLES, BUCKETS), bool)
        low = np.where(np.arange(CELLS) == 0, -np.inf, np.arange(CELLS))
        high = np.where(np.arange(CELLS) == CELLS - 1, np.inf, np.arange(CELLS) + 1)
        gaps = np.maximum(0, np.maximum(low - at[..., None], at[..., None] - high)) ** 2
        for t in range(TABLES):
            away = sum(gaps[:, t, k, cells[:, k]] for k in range(PROJECTIONS))
            order = np.argsort(away, 1, kind="stable")
            before = np.cumsum(self.sizes[t][order], 1) - self.sizes[t][order]
            np.put_along_axis(out[:, t], order, before < max(share * total, least), 1)
        return out


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared: not null, finite, not zero, of the usual length."""
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull()).select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.coalesce(sound, F.lit(False)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes.size if sizes else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def build(rows: DataFrame, seed: int = 11) -> tuple[Index, DataFrame] | None:
    """The index and the rows with ``buckets``, that of each table; None without rows.

    A cell is as wide as the largest norm, the standard deviation of that vector's projections.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    stats = rows.select(squared.alias("s"), F.size("vector").alias("size")).agg(F.max("s").alias("most"), F.max("size").alias("size")).first()
    if stats.size is None:
        return None
    rng = np.random.default_rng(seed)
    norm = stats.most**0.5
    index = Index(rng.standard_normal((stats.size + 1, TABLES * PROJECTIONS)), rng.uniform(-0.5, 0.5, TABLES * PROJECTIONS) * norm, norm, np.zeros((TABLES, BUCKETS)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = index.buckets(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(found), pa.list_(pa.int64()))], ["vec_id", "vector", "buckets"])

    stored = written(rows.mapInArrow(hashed, "vec_id long, vector array<double>, buckets array<long>"), "index")
    for row in stored.select(F.posexplode("buckets")).groupBy("pos", "col").count().collect():
        index.sizes[row.pos, row.col] = row["count"]
    return index, stored


def _best(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and exact score of the ``k`` highest finite ``scores`` of each row, ties to the smaller id.

    The last digits of a matrix product depend on its shape.  So whatever comes
    close to the best is scored again, each pair by itself and in one order of
    summation, in which equal vectors have equal scores.
    """
    k = min(k, scores.shape[1])
    edge = np.partition(scores, scores.shape[1] - k, 1)[:, scores.shape[1] - k]
    longest = np.sqrt((queries**2).sum(1)) * np.sqrt((rows**2).sum(1).max())
    row, column = np.nonzero((scores >= (edge - 1e-12 * queries.shape[1] * longest)[:, None]) & np.isfinite(scores))
    exact = np.concatenate([np.zeros(0), *((queries[row[at : at + PAIRS]] * rows[column[at : at + PAIRS]]).sum(1) for at in range(0, len(row), PAIRS))])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], exact[best]


def search(vectors: DataFrame, wanted: Column, k: int = 20, share: float = 0.2, least: int = 1000) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``wanted`` (on ``vec_id``) selects, itself excepted.

    A query visits buckets of each table until they hold ``share`` of all
    vectors and no fewer than ``least``, so small tables are searched in full.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product; ties go to the smaller ``vec_id``.  See ``usable`` for the
    vectors that take no part.  A ``vec_id`` given more than once stands for
    one vector, that of its first row in element order.

    Queries meet stored vectors in blocks of fixed sizes dealt by id, so a
    bucket that holds much of the table is spread like any other.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    built = build(rows)
    schema = "query_id long, vec_id long, score double"
    if built is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    index, stored = built
    shared = spark.sparkContext.broadcast(index)
    n, n_queries = int(index.sizes[0].sum()), stored.where(wanted).count()
    row_blocks, query_blocks = -(-n // ROW_BLOCK), max(1, -(-n_queries // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other")
        spread = rows.select("*", mine.alias("own"), theirs)
        block = F.col("own") * other + F.col("other") if not is_query else F.col("other") * own + F.col("own")
        return spread.select(block.cast("long").alias("block"), F.lit(is_query).alias("is_query"), "vec_id", "vector", "buckets")

    def nearest(group: pa.Table) -> pa.RecordBatch:
        asks = group["is_query"].to_numpy()
        ids, matrix, buckets = group["vec_id"].to_numpy(), _matrix(group["vector"]), _matrix(group["buckets"])
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        scores = np.full((len(queries), len(rows)), -np.inf)
        if scores.size:
            visits = shared.value.visits(matrix[queries], share, least)
            for t in range(TABLES):
                order = np.argsort(buckets[rows, t], kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(buckets[rows[order], t])) + 1):
                    ask = np.flatnonzero(visits[:, t, buckets[rows[part[0]], t]])
                    scores[np.ix_(ask, part)] = matrix[queries[ask]] @ matrix[rows[part]].T
            scores[ids[queries][:, None] == ids[rows]] = -np.inf
            row, column, exact = _best(scores, matrix[queries], matrix[rows], ids[rows], k)
        else:
            row = column = np.zeros(0, np.int64)
            exact = np.zeros(0)
        return pa.RecordBatch.from_arrays([pa.array(ids[queries][row]), pa.array(ids[rows][column]), pa.array(exact)], ["query_id", "vec_id", "score"])

    blocks = dealt(stored, row_blocks, query_blocks, False).unionByName(dealt(stored.where(wanted), query_blocks, row_blocks, True))
    found = map_groups(blocks, "block", nearest, schema)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
