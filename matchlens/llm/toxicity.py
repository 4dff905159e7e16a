"""Score texts for toxicity with a bidirectional gated recurrent network.

Every word enters as the sum of a word vector and the vectors of its first and
last characters, so unseen forms of a known stem are recognised.  The network
reads windows of ``LENGTH`` words, each overlapping the next by half, pools its
states by attention, and the worst window gives the score of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import BASES, BYTE_VALUES, Chunk, chunks, mix, powers

LENGTH, STRIDE = 32, 16
TABLE_BITS = 15
PREFIXES = (3, 4, 5, 6, 8)
SIZE, UNITS = 12, 8
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word's inputs, and the index of the first word of each text.

    A word is a run of letters; case is ignored, also for the accented letters
    of the Latin-1 range.  Inputs are the whole word, its beginnings of several
    lengths and its last three bytes.
    """
    data = LOWER[chunk.data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 0x20
    n = len(data)
    ink, edge = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    ink[:n], edge[chunk.offsets] = LETTERS[data], True
    begin, end = ink.copy(), np.zeros(n + 1, bool)
    begin[1:] &= ~ink[:-1] | edge[1:]
    end[1:] = ink[:-1] & (~ink[1:] | edge[1:])
    begin, end = np.flatnonzero(begin), np.flatnonzero(end)
    up, down = powers(BASES[0], n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[0][data] * up[:n], out=sums[1:])
    spans = [(begin, end), *((begin, np.minimum(begin + k, end)) for k in PREFIXES), (np.maximum(end - 3, begin), end)]
    rows = [mix((sums[b] - sums[a]) * down[a], k) >> np.uint64(64 - TABLE_BITS) for k, (a, b) in enumerate(spans)]
    return np.stack(rows, 1).astype(np.int32), np.searchsorted(begin, chunk.offsets)


def distinct_words(features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``features``, a key for each, and which of them each word is."""
    keys = sum(mix(column.astype(np.uint64), k) for k, column in enumerate(features.T))
    keys, example, which = np.unique(keys, return_index=True, return_inverse=True)
    return features[example], keys, which.astype(np.int32)


class WindowsOf:
    """Overlapping windows of texts whose words begin at ``first``; ``text`` tells which text each window is in."""

    def __init__(self, which: np.ndarray, first: np.ndarray):
        sizes = np.diff(first)
        per_text = np.where(sizes > 0, np.maximum(1, -(-(sizes - (LENGTH - STRIDE)) // STRIDE)), 0)
        self.which = which
        self.text = np.repeat(np.arange(len(sizes)), per_text)
        self.begin = first[self.text] + STRIDE * (np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
        self.end = first[self.text + 1]

    def __len__(self) -> int:
        return len(self.text)

    def words(self, windows: np.ndarray | slice) -> np.ndarray:
        """The distinct words that some windows hold, -1 past the end of a text."""
        at = self.begin[windows, None] + np.arange(LENGTH)
        inside = at < self.end[windows, None]
        return np.where(inside, self.which[np.where(inside, at, 0)], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """Weights of the network, its forward pass over windows and one training step."""

    def __init__(self, table: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)

        def drawn(*shape):
            return (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)

        self.weights = {"table": table.astype(np.float32)}
        for d in ("right", "left"):
            self.weights |= {f"in_{d}": drawn(SIZE, 3 * UNITS), f"state_{d}": drawn(UNITS, 3 * UNITS), f"bias_{d}": np.zeros(3 * UNITS, np.float32)}
        self.weights |= {"focus": drawn(2 * UNITS), "out": drawn(2 * UNITS), "shift": np.full(1, -1, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights["table"][column] for column in features.T)

    def _read(self, words: np.ndarray, at: np.ndarray, direction: str, kept: list | None = None) -> np.ndarray:
        """States of one direction, by step, window and unit; ``at`` -1 leaves the state as it is."""
        w, h = self.weights, UNITS
        gates = np.vstack([words @ w[f"in_{direction}"] + w[f"bias_{direction}"], np.zeros((1, 3 * h), np.float32)])
        state, out = np.zeros((len(at), h), np.float32), np.zeros((LENGTH, len(at), h), np.float32)
        for t in range(LENGTH) if direction == "right" else range(LENGTH - 1, -1, -1):
            x, u = gates[at[:, t]], state @ w[f"state_{direction}"]
            both = _sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
            fresh = np.tanh(x[:, 2 * h :] + both[:, h:] * u[:, 2 * h :])
            live = (at[:, t] >= 0)[:, None]
            if kept is not None:
                kept.append((t, state, u[:, 2 * h :], both, fresh, live))
            state = np.where(live, fresh + both[:, :h] * (state - fresh), state)
            out[t] = state
        return out

    def logits(self, words: np.ndarray, at: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Toxicity of each window, as the attention-weighted mean of what its states say."""
        tapes = {d: None if kept is None else [] for d in ("right", "left")}
        states = np.concatenate([self._read(words, at, d, tapes[d]) for d in tapes], 2)
        focus = np.where(at.T >= 0, states @ self.weights["focus"], -np.inf)
        share = np.exp(focus - focus.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnk->nk", share, states)
        if kept is not None:
            kept.update(tapes=tapes, states=states, share=share, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["shift"]

    def step(self, features: np.ndarray, at: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One Adam step on the log-loss of some windows."""
        used, inverse = np.unique(np.where(at < 0, at.max(), at), return_inverse=True)
        at, features = np.where(at < 0, -1, inverse.reshape(at.shape)), features[used]
        words, kept, w, h = self.inputs(features), {}, self.weights, UNITS
        error = ((_sigmoid(self.logits(words, at, kept)) - labels) / len(labels)).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["shift"] = error @ kept["pooled"], error.sum(keepdims=True)
        share, states = kept["share"], kept["states"]
        by_state = error[:, None] * w["out"]
        focus = share * (np.einsum("tnk,nk->tn", states, by_state) - (kept["pooled"] * by_state).sum(1))
        grads["focus"] = np.einsum("tn,tnk->k", focus, states)
        to_states = share[:, :, None] * by_state + focus[:, :, None] * w["focus"]
        to_words = np.zeros((len(words) + 1, SIZE), np.float32)
        for d, half in (("right", slice(0, h)), ("left", slice(h, 2 * h))):
            back, to_gates = np.zeros((len(at), h), np.float32), np.zeros((len(words) + 1, 3 * h), np.float32)
            for t, state, u, both, fresh, live in reversed(kept["tapes"][d]):
                back = back + to_states[t][:, half]
                z, r = both[:, :h], both[:, h:]
                inner = np.where(live, back * (1 - z) * (1 - fresh**2), 0)
                update = np.where(live, back * (state - fresh) * z * (1 - z), 0)
                reset = inner * u * r * (1 - r)
                to_u = np.concatenate([update, reset, inner * r], 1)
                grads[f"state_{d}"] += state.T @ to_u
                np.add.at(to_gates, at[:, t], np.concatenate([update, reset, inner], 1))
                back = np.where(live, back * z, back) + to_u @ w[f"state_{d}"].T
            grads[f"in_{d}"], grads[f"bias_{d}"] = words.T @ to_gates[:-1], to_gates[:-1].sum(0)
            to_words += to_gates @ w[f"in_{d}"].T
        np.add.at(grads["table"], features, to_words[:-1, None, :])
        self.steps += 1
        for k, g in grads.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w[k] -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)

    def worst(self, features: np.ndarray, windows: WindowsOf, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest window logit of each text (-inf without words) and that window's number."""
        values, out, where = np.zeros(len(windows), np.float32), np.full(n_texts, -np.inf), np.zeros(n_texts, np.int64)
        for i in range(0, len(windows), 2048):
            part = windows.words(slice(i, i + 2048))
            used, local = np.unique(part, return_inverse=True)
            padded = int(used[0] < 0)
            values[i : i + 2048] = self.logits(self.inputs(features[used[padded:]]), local.reshape(part.shape) - padded)
        order = np.lexsort((values, windows.text))
        last = order[np.flatnonzero(np.diff(windows.text[order], append=-1))]
        out[windows.text[last]], where[windows.text[last]] = values[last], last
        return out, where


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 12, batch: int = 128, seed: int = 3) -> Network:
    """Fit the network to whole labelled texts.

    A toxic text need not be toxic throughout, so each epoch learns from the
    window of every text that the network finds worst, and a random one of
    each clean text.  Input vectors start from how much more often toxic texts
    have each input.  Words are held as numbers of distinct words.
    """
    rng = np.random.default_rng(seed)
    table = rng.standard_normal((1 << TABLE_BITS, SIZE)) * 0.02
    seen, parts, sizes, n_texts = np.zeros((2, 1 << TABLE_BITS)), [], [np.zeros(1, np.int64)], 0
    for chunk in (c for column in (texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]) for c in chunks(column)):
        features, first = word_features(chunk)
        text = np.repeat(np.arange(n_texts, n_texts + len(first) - 1), np.diff(first))
        for column in features.T:
            pairs = np.unique(text << TABLE_BITS | column)
            for y in (0, 1):
                seen[y] += np.bincount(pairs[labels[pairs >> TABLE_BITS] == y] & ((1 << TABLE_BITS) - 1), minlength=1 << TABLE_BITS)
        parts.append(distinct_words(features))
        sizes.append(np.diff(first))
        n_texts += len(first) - 1
    share = max(1, labels.sum()) / max(1, len(labels) - labels.sum())
    table[:, 0] += 0.3 * np.log((seen[1] + share) / (seen[0] + 1) / share)
    network, first = Network(table, seed), np.cumsum(np.concatenate(sizes))
    if not first[-1]:
        return network
    _, example, number = np.unique(np.concatenate([keys for _, keys, _ in parts]), return_index=True, return_inverse=True)
    features = np.concatenate([f for f, _, _ in parts])[example]
    begins = np.cumsum([0, *(len(keys) for _, keys, _ in parts)])
    which = np.concatenate([number[begin + w].astype(np.int32) for begin, (_, _, w) in zip(begins[:-1], parts, strict=True)])
    del parts
    odds = np.append(sum(table[column, 0] for column in features.T), -np.inf)
    windows = WindowsOf(which, first)
    strongest = np.concatenate([odds[windows.words(slice(i, i + 4096))].max(1) for i in range(0, len(windows), 4096)])
    order = np.lexsort((strongest, windows.text))
    pick = order[np.flatnonzero(np.diff(windows.text[order], append=-1))]
    for epoch in range(epochs):
        others = rng.integers(0, len(windows), len(pick))
        chosen = np.concatenate([pick, others[labels[windows.text[others]] == 0]])
        rng.shuffle(chosen)
        for i in range(0, len(chosen), batch):
            part = chosen[i : i + batch]
            network.step(features, windows.words(part), labels[windows.text[part]], 0.01 * (1 - epoch / epochs))
        if epoch % 3 == 2:
            found, where = network.worst(features, windows, n_texts)
            pick = where[np.isfinite(found)]
    return network


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> Network:
    """Fit the network to about ``per_label`` toxic and as many clean texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null, which is ignored).
    The texts are those whose ids have the smallest hashes.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    chosen = labels.where(F.xxhash64("labelled_id") / F.lit(2.0**64) + 0.5 < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return train(rows["text"], rows["label"].to_numpy().astype(np.int64))


def score(docs: DataFrame, network: Network, *carried: Column) -> DataFrame:
    """Add ``score`` (0 to 1) of each whole text to the columns ``carried``; a text without a word gets 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(F.struct(*carried).alias("carried"), "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for chunk in chunks(batch.column(1)):
                features, first = word_features(chunk)
                distinct, _, which = distinct_words(features)
                found = shared.value.worst(distinct, WindowsOf(which, first), len(chunk.rows))[0]
                out[chunk.rows] = 1 / (1 + np.exp(-found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["carried", "score"])

    return rows.mapInArrow(scored, rows.select("carried").schema.add("score", "double")).select("carried.*", "score")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``; columns unchanged."""
    scores = score(docs, learn(docs, labels), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return scores.where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score(docs, learn(docs, labels.where(~held_out)), F.col("doc_id"), held_out.alias("held_out"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
