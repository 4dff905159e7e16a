"""Join texts whose sets of word n-grams have a Jaccard similarity of at least 0.8.

Candidates come from a chosen-path join.  A run starts with all sets in one
bucket and splits it by the smallest hash of each set under a sampled hash
function, which two sets share with a probability equal to their similarity.
Buckets that are still large are split again by further functions.  Small
buckets are compared by brute force.  There are as many runs as the target
recall takes if every bucket stays large to the last level.

What the runs connect is then compared exactly, in square tiles of a bounded
size, so that groups of thousands of near copies are spread over many tasks and
no list of all their pairs is ever written.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import Chunk, chunks, mix, rolling, word_hashes, words
from matchlens.llm.grouping import map_groups, smallest_reachable
from matchlens.llm.storage import written

FUNCTIONS = 64
MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALL = 256
LEVELS = 6
TILE_SETS, TILE_GRAMS = 1024, 1 << 21
COLUMN_SLICE = 4096


def gram_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, and where each text's begin.

    A text of one to ``n - 1`` words has one gram, all its words.
    """
    found = words(chunk)
    hashes, sizes = word_hashes(chunk, found), np.diff(found.first)
    grams = mix(rolling(hashes, n)) if len(hashes) >= n else hashes[:0]
    text = found.text[: len(grams)]
    whole = text == found.text[n - 1 :][: len(grams)]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    ends = [mix(rolling(hashes[found.first[k] : found.first[k + 1]], int(sizes[k])), 1)[0] for k in short]
    grams, text = np.concatenate([grams[whole], np.array(ends, np.uint64)]), np.concatenate([text[whole], short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, a ``digest`` of its gram set and the smallest hash under each function; texts without a word are left out."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                grams, first = gram_sets(chunk, n)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                least = np.stack([np.minimum.reduceat(grams * m, first[full]) >> np.uint64(32) for m in MULTIPLIERS], 1).astype(np.uint32)
                digests = [hashlib.blake2b(grams[first[k] : first[k + 1]].tobytes(), digest_size=16).digest() for k in full]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chunk.rows[full])), pa.array(digests, pa.binary()), pa.array([row.tobytes() for row in least], pa.binary())], ["doc_id", "digest", "least"])

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, digest binary, least binary")


def split(members: DataFrame, threshold: float) -> DataFrame:
    """Move each set in ``members`` (``bucket``, ``doc_id``, ``least``) to the buckets one level further down.

    A bucket's own number samples the functions that split it, on average
    ``1 / threshold`` of them and at least one.
    """
    more = 1 / threshold - 1

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch.column(0).to_numpy().view(np.uint64)
            least = np.stack([np.frombuffer(x, np.uint32) for x in batch.column(2).to_pylist()])
            chosen = mix(bucket, 5)
            second = np.flatnonzero((mix(bucket, 6) >> np.uint64(11)) / 2.0**53 < more)
            row = np.concatenate([np.arange(len(bucket)), second])
            function = np.concatenate([chosen % np.uint64(FUNCTIONS), (chosen[second] // np.uint64(FUNCTIONS)) % np.uint64(FUNCTIONS)]).astype(np.int64)
            below = mix(bucket[row] ^ mix(least[row, function].astype(np.uint64) * np.uint64(FUNCTIONS) + function.astype(np.uint64), 8), 9)
            yield pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), batch.column(1).take(pa.array(row))], ["bucket", "doc_id"])

    return members.select("bucket", "doc_id", "least").mapInArrow(moved, "bucket long, doc_id long").distinct()


def _linked(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row that each row is connected to."""
    label, reach = np.arange(len(near)), near | np.eye(len(near), dtype=bool)
    while True:
        least = np.where(reach, label, len(near)).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def effort(threshold: float, recall: float) -> tuple[int, int]:
    """Under how many functions candidates must agree, and how many runs it takes, for ``recall`` at ``threshold``.

    All runs share the functions, so the chance to meet is taken for each number
    of functions that a pair may agree under, and weighted by how likely that is.
    Half of the pairs that may be lost are left to the first bound.
    """
    agreeing = np.arange(FUNCTIONS + 1)
    likely = np.array([math.comb(FUNCTIONS, k) * threshold**k * (1 - threshold) ** (FUNCTIONS - k) for k in range(FUNCTIONS + 1)])
    one = agreeing / FUNCTIONS
    both = one * (agreeing - 1) / (FUNCTIONS - 1)
    second = (1 / threshold - 1) * (1 - 1 / FUNCTIONS)
    lost = np.zeros(FUNCTIONS + 1)
    for _ in range(LEVELS):
        lost = (1 - second) * (1 - one + one * lost) + second * (1 - 2 * one + both + 2 * (one - both) * lost + both * lost**2)
    fewest = int(np.searchsorted(np.cumsum(likely), (1 - recall) / 2, "right"))
    runs = next(n for n in itertools.count(1) if (likely * (1 - lost**n))[fewest:].sum() >= recall)
    return fewest, runs


def candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets which may be similar.

    Of each bucket only as many links are kept as it takes to connect what
    belongs together.  A bucket that stays large after the last level holds
    sets that agree under many functions; it is connected as a whole.
    """
    fewest, runs = effort(threshold, recall)
    starts = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("bucket")
    level, links = sets.select(starts, "doc_id", "least"), []

    def compared(group: pa.Table) -> pa.RecordBatch:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        least = np.stack([np.frombuffer(x, np.uint32) for x in group["least"].to_pylist()])
        near = np.stack([(least == row).sum(1) >= fewest for row in least])
        root = _linked(near)
        kept = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(ids[root[kept]])], ["a", "b"])

    for depth in range(LEVELS):
        members = written(split(level, threshold), "buckets")
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc_id").alias("first_id")).where("size > 1")
        shared = written(members.join(sizes, "bucket"), "shared-buckets")
        small = shared.where(F.col("size") <= SMALL).join(sets.select("doc_id", "least"), "doc_id")
        links.append(written(map_groups(small.select("bucket", "doc_id", "least"), "bucket", compared, "a long, b long").distinct(), "candidates"))
        large = shared.where(F.col("size") > SMALL)
        if large.isEmpty():
            break
        if depth == LEVELS - 1:
            links.append(large.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
        level = large.select("bucket", "doc_id").join(sets.select("doc_id", "least"), "doc_id")
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def _overlaps(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many grams each two of ``n`` sets share."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(new) - 1
    column, owner = (x[np.bincount(column)[column] > 1] for x in (column, owner))
    if len(column):
        column = np.cumsum(np.concatenate([[0], np.diff(column) > 0]))
    out = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_SLICE):
        a, b = np.searchsorted(column, [at, at + COLUMN_SLICE])
        has = np.zeros((n, min(COLUMN_SLICE, int(column[-1]) + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has @ has.T
    return out


def verified(docs: DataFrame, grouped: DataFrame, threshold: float, n: int) -> DataFrame:
    """Compare the gram sets of each group exactly: ``doc_id``, ``links`` and ``near_id``, the smallest id it is connected to, per tile.

    ``grouped`` has ``node``, ``component``, ``digest`` and ``copies``, the number of texts with that set.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(4)):
                grams, first = gram_sets(chunk, n)
                parts = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                same = np.flatnonzero([hashlib.blake2b(p, digest_size=16).digest() == d.as_py() for p, d in zip(parts, batch.column(2).take(pa.array(chunk.rows)), strict=True)])
                rows = pa.array(chunk.rows[same])
                sizes = np.diff(first)[same]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(rows) for i in (0, 1, 3)), pa.array(sizes), pa.array([parts[k] for k in same], pa.binary())], ["doc_id", "component", "copies", "size", "grams"])

    texts = docs.select("doc_id", "text").join(grouped, F.col("doc_id") == F.col("node")).select("doc_id", "component", "digest", "copies", "text")
    sets = written(texts.mapInArrow(listed, "doc_id long, component long, copies long, size long, grams binary").dropDuplicates(["doc_id"]), "gram-sets")
    blocks = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("size") / TILE_GRAMS)).cast("int").alias("blocks")
    dealt = sets.join(sets.groupBy("component").agg(blocks), "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    tiled = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("tile")

    def compared(group: pa.Table) -> pa.RecordBatch:
        group = group.sort_by("doc_id")
        ids, copies, sizes, block = (group[c].to_numpy() for c in ("doc_id", "copies", "size", "block"))
        grams = np.frombuffer(b"".join(group["grams"].to_pylist()), np.uint64)
        shared = _overlaps(grams, np.repeat(np.arange(len(ids)), sizes), len(ids))
        near = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(near, False)
        if block.min() != block.max():
            near &= block[:, None] != block
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies), pa.array(ids[_linked(near)])], ["doc_id", "links", "near_id"])

    return written(map_groups(tiled.select(tile, "doc_id", "copies", "size", "block", "grams"), "tile", compared, "doc_id long, links long, near_id long"), "links")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the class of near copies it is in.

    Two texts are linked when their sets of ``n``-word runs have a Jaccard
    similarity of at least ``threshold``; classes are what links connect.
    ``recall`` is the least probability with which a linked pair at the
    threshold becomes a candidate.

    Returns ``doc_id``, ``class_id`` (the smallest id of the class) and
    ``links``, the number of other texts it is linked to, copies included.  A
    text without a word, a null one too, is a class of its own; a row without
    an id has a null class.  Of rows that share an id one is compared, that
    with the smallest digest of its set.
    """
    signed = signatures(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), n)
    signed = written(signed.groupBy("doc_id").agg(F.min(F.struct("digest", "least")).alias("s")).select("doc_id", "s.*"), "signatures")
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    owners = written(signed.join(firsts, "digest"), "owners")
    sets = owners.where("doc_id = first_id")
    grouped = smallest_reachable(candidates(sets, threshold, recall)).join(sets.select(F.col("doc_id").alias("node"), "digest", "copies"), "node")
    tiles = verified(docs.select(F.col("doc_id").cast("long"), "text"), grouped, threshold, n)
    links = tiles.groupBy("doc_id").agg(F.sum("links").alias("linked"))
    classes = smallest_reachable(tiles.select(F.col("doc_id").alias("a"), F.col("near_id").alias("b")))
    known = owners.select("doc_id", "first_id", "copies").join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left").join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
    known = known.select(F.col("doc_id").alias("known_id"), F.coalesce("component", "first_id").alias("found_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("found"))
    rows = docs.select(F.col("doc_id").cast("long")).join(known, F.col("doc_id") == F.col("known_id"), "left")
    return rows.select("doc_id", F.coalesce("found_id", "doc_id").alias("class_id"), F.coalesce("found", F.lit(0)).alias("links"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each class of near copies is reduced to its smallest id; columns unchanged."""
    dropped = near_duplicates(docs).where("class_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document is in."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
