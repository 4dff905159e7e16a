"""Score texts by masked pseudo-likelihood.

A network sees the symbols on both sides of a masked one and predicts it.  The
score of a text is the sum of the log-probabilities of all its symbols.

The network learns from every distinct window of symbols in the corpus, weighted
by how often it occurs.  The windows are dealt into shards; in each round Spark
tasks go through all shards, each from the same weights, and what they have
learned is averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import Lookup, chunks, text_sums
from matchlens.llm.grouping import map_groups
from matchlens.llm.storage import discard, written

SIDE = 2
SYMBOL_BITS = 9
SYMBOLS = 257
SIZE, UNITS = 12, 64
SHAPES = [(2 * SIDE * SYMBOLS, SIZE), (2 * SIDE * SIZE, UNITS), (UNITS, SYMBOLS), (SYMBOLS,)]
# Different windows that a task counts before it passes them on.
HELD_WINDOWS = 1 << 20
SHARD_WINDOWS = 1 << 16
BATCH = 1024
ROUNDS = 12
LEAST_STEPS = 64
RATE = 0.03
PARTS = 8


class Model(NamedTuple):
    """Symbol vectors by place, hidden and output layer."""

    vectors: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each symbol with ``SIDE`` neighbours on both sides as one number, the leftmost highest.

    The symbol of a byte is its value plus 1; 0 stands beyond the borders of a text.
    """
    n = len(offsets) - 1
    shift = np.repeat(np.arange(n) * SIDE + SIDE, np.diff(offsets))
    spread = np.zeros(len(data) + SIDE * (n + 1), np.uint64)
    at = np.arange(len(data)) + shift
    spread[at] = data.astype(np.uint64) + np.uint64(1)
    out = np.zeros(len(data), np.uint64)
    for k in range(-SIDE, SIDE + 1):
        out = (out << np.uint64(SYMBOL_BITS)) | spread[at + k]
    return out


def counted_windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of the texts and how often each occurs; a window comes again if there are many different ones."""
    keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for chunk in chunks(column):
        found, times = np.unique(windows(chunk.data, chunk.offsets), return_counts=True)
        keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
        n = np.bincount(where, np.concatenate([n, times]), len(keys)).astype(np.int64)
        if len(keys) > HELD_WINDOWS:
            yield keys, n
            keys, n = keys[:0], n[:0]
    yield keys, n


def window_counts(texts: DataFrame) -> DataFrame:
    """How often each window occurs in the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in counted_windows(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["window", "n"])

    return texts.select("text").mapInArrow(counted, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours, marked by their place, and the masked symbol."""
    parts = [(keys >> np.uint64(SYMBOL_BITS * k)).astype(np.int64) & ((1 << SYMBOL_BITS) - 1) for k in range(2 * SIDE, -1, -1)]
    masked = parts.pop(SIDE)
    return np.stack([p + SYMBOLS * k for k, p in enumerate(parts)], 1), masked


def _forward(model: Model, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seen = model.vectors[around].reshape(len(around), -1)
    state = np.tanh(seen @ model.hidden)
    logits = state @ model.output + model.bias
    logits -= logits.max(1, keepdims=True)
    return seen, state, logits - np.log(np.exp(logits).sum(1, keepdims=True))


def log_probabilities(model: Model, keys: np.ndarray) -> np.ndarray:
    """Log-probability of the middle symbol of each window given the others."""
    out = np.zeros((len(keys), 1), np.float32)
    for i in range(0, len(keys), 1 << 14):
        around, masked = _split(keys[i : i + (1 << 14)])
        out[i : i + len(masked), 0] = _forward(model, around)[2][np.arange(len(masked)), masked]
    return out


def _arrays(flat: np.ndarray) -> list[np.ndarray]:
    """Views of the network's arrays in one vector."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), SHAPES, strict=True)]


def untrained(seed: int = 7) -> np.ndarray:
    """Random weights, and the two moments that Adam keeps of each."""
    rng = np.random.default_rng(seed)
    scales = [0.3, *(shape[0] ** -0.5 for shape in SHAPES[1:-1]), 0]
    state = np.zeros((3, sum(int(np.prod(shape)) for shape in SHAPES)), np.float32)
    state[0] = np.concatenate([(rng.standard_normal(shape) * scale).ravel() for shape, scale in zip(SHAPES, scales, strict=True)])
    return state


def _gradient(model: Model, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope of the weighted sum of negative log-probabilities, in one vector."""
    around, masked = _split(keys)
    seen, state, logs = _forward(model, around)
    error = np.exp(logs)
    error[np.arange(len(keys)), masked] -= 1
    error *= weights[:, None]
    back = (error @ model.output.T) * (1 - state**2)
    vectors = np.zeros_like(model.vectors)
    np.add.at(vectors, around, (back @ model.hidden.T).reshape(len(keys), 2 * SIDE, SIZE))
    return np.concatenate([vectors.ravel(), (seen.T @ back).ravel(), (state.T @ error).ravel(), error.sum(0)])


def train(state: np.ndarray, keys: np.ndarray, counts: np.ndarray, turn: int) -> np.ndarray:
    """Weights and moments after round ``turn`` over all windows of a shard.

    The most frequent windows are in every batch with a share of their count,
    each other one is in one batch of a pass, so that no batch hangs on a single
    window and a pass weighs each by its count.  Small shards take several passes.
    """
    rng, state = np.random.default_rng(turn), state.copy()
    order = np.argsort(-counts, kind="stable")
    often, others = order[:BATCH], order[BATCH:]
    batches = 1 + len(others) // BATCH
    passes = -(-LEAST_STEPS // batches)
    for step in range(passes * batches):
        if step % batches == 0:
            rng.shuffle(others)
        rows = np.concatenate([often, others[step % batches :: batches]])
        weights = counts[rows] * (batches / counts.sum())
        weights[: len(often)] /= batches
        slope = _gradient(Model(*_arrays(state[0])), keys[rows], weights.astype(np.float32))
        state[1] += 0.1 * (slope - state[1])
        state[2] += 0.01 * (slope * slope - state[2])
        done = turn * LEAST_STEPS + step + 1
        rate = RATE * (1 - (turn + step / (passes * batches)) / ROUNDS)
        state[0] -= rate * (state[1] / (1 - 0.9**done)) / (np.sqrt(state[2] / (1 - 0.99**done)) + 1e-8)
    return state


def shards(counts: DataFrame) -> DataFrame:
    """All windows and their counts, a row for each ``SHARD_WINDOWS`` or so."""

    def packed(group: pa.Table) -> pa.RecordBatch:
        group = group.sort_by("window")
        return pa.RecordBatch.from_arrays([pa.array([group[c].to_numpy().tobytes()], pa.binary()) for c in ("window", "n")], ["windows", "counts"])

    number = max(1, -(-counts.count() // SHARD_WINDOWS))
    dealt = counts.select(F.pmod(F.xxhash64("window"), F.lit(number)).alias("shard"), "window", "n")
    return map_groups(dealt, "shard", packed, "windows binary, counts binary").repartition(number)


def learned(dealt: DataFrame, state: np.ndarray, turn: int) -> np.ndarray:
    """Train on each shard from the same ``state``; the mean of what comes out, by the shards' counts."""
    shared = dealt.sparkSession.sparkContext.broadcast(state)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = 0, np.zeros(state.shape)
        for batch in batches:
            for keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(counts, np.int64)
                sums += train(shared.value, np.frombuffer(keys, np.uint64), counts, turn) * float(counts.sum())
                total += int(counts.sum())
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int64()), pa.array([total] * PARTS), pa.array([part.tobytes() for part in np.array_split(sums.ravel(), PARTS)], pa.binary())], ["part", "n", "sums"])

    def merged(group: pa.Table) -> pa.RecordBatch:
        mean = sum(np.frombuffer(x.as_py()) for x in group["sums"]) / sum(group["n"].to_pylist())
        return pa.RecordBatch.from_arrays([group["part"].combine_chunks()[:1], pa.array([mean.tobytes()], pa.binary())], ["part", "mean"])

    parts = map_groups(dealt.mapInArrow(trained, "part long, n long, sums binary"), "part", merged, "part long, mean binary").collect()
    shared.destroy()
    return np.concatenate([np.frombuffer(p["mean"]) for p in sorted(parts)]).reshape(state.shape).astype(np.float32) if parts else state


def learn(texts: DataFrame) -> Model:
    """Count the windows of all texts and fit the network to every one of them."""
    counts = written(window_counts(texts), "window-counts")
    dealt = written(shards(counts), "window-shards")
    state = untrained()
    for turn in range(ROUNDS):
        state = learned(dealt, state, turn)
    discard(counts, dealt)
    return Model(*_arrays(state[0]))


def score(docs: DataFrame, model: Model, *carried: Column) -> DataFrame:
    """Add ``n_symbols``, ``log_likelihood`` (summed, natural) and ``mean_log_likelihood`` of each whole text.

    A symbol is a byte.  A null or empty text has no symbols, the sum 0 and a
    null mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*carried).alias("carried"), "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lookup(lambda keys: log_probabilities(shared.value, keys), 1)
        for batch in batches:
            sizes, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for chunk in chunks(batch.column(1)):
                sizes[chunk.rows] = np.diff(chunk.offsets)
                sums[chunk.rows] = text_sums(known(windows(chunk.data, chunk.offsets)), chunk.offsets)[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums)], ["carried", "n_symbols", "log_likelihood"])

    schema = rows.select("carried").schema.add("n_symbols", "long").add("log_likelihood", "double")
    out = rows.mapInArrow(scored, schema).select("carried.*", "n_symbols", "log_likelihood")
    return out.withColumn("mean_log_likelihood", F.when(F.col("n_symbols") > 0, F.col("log_likelihood") / F.col("n_symbols")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well a network trained on all documents predicts each one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, learn(docs), F.col("doc_id"))
