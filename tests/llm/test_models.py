"""Tokenizing jobs by exact round trips, search against brute force, and models by held-out accuracy."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlens.llm import language, masked_lm, neighbours, packing, sentencepiece_backend, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(FOLDER is None, reason="no tokenizer files")


@needs_tokenizers
def test_packed_pieces_make_up_each_document_without_padding(spark, docs, no_docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = [(2000, "a <|endoftext|> b"), (2001, "<|endoftext|>"), (2002, "x<|endoftext|>, y <|endoftext|"), (2003, "word. " * 9000)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(special, "doc_id int, text string"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(table, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in [*texts, *special]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist() == ids
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) for r in parts)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        total = sum(r.length for r in rows)
        assert total <= 2048 and total & (total - 1) == 0
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
    assert packing.pack(no_docs, path).count() == 0


@pytest.mark.parametrize(("least", "most", "whole"), [(1, 6000, 0.99), (1, 2048, 0.75), (1000, 2047, 0.6), (1, 40, 0.95), (2048, 2048, 1.0)])
def test_documents_that_fit_a_sequence_mostly_stay_whole(least, most, whole):
    sizes = np.random.default_rng(most).integers(least, most, 5000, endpoint=True).tolist()
    bins = packing.Bins(2048, 0)
    for i, n in enumerate(sizes):
        bins.add(i, np.full(n, i, "<u4").tobytes())
    bins.finish()
    found, sequences = defaultdict(list), defaultdict(int)
    for doc_id, start, length, ids, total, sequence, offset in bins.out:
        assert offset == sequences[sequence] and ids == np.full(length, doc_id, "<u4").tobytes() and total == sizes[doc_id]
        sequences[sequence] += length
        found[doc_id].append((start, length))
    for i, n in enumerate(sizes):
        ends = np.cumsum([0, *(length for _, length in sorted(found[i]))]).tolist()
        assert ends[-1] == n and ends[:-1] == [start for start, _ in sorted(found[i])]
    assert sum(n < 2048 for n in sequences.values()) <= 11 and all(n & (n - 1) == 0 for n in sequences.values())
    fitting = [len(found[i]) == 1 for i, n in enumerate(sizes) if n <= 2048]
    assert sum(fitting) >= whole * len(fitting)


@needs_tokenizers
def test_pieces_agree_with_sentencepiece_and_decode_to_the_text(docs, no_docs, texts):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    got = {r.doc_id: r for r in sentencepiece_backend.encoded(docs, model).collect()}
    assert all(got[i].verified and got[i].decoded == (text or "") for i, text in texts)
    assert sentencepiece_backend.encoded(no_docs, model).count() == 0


@needs_tokenizers
def test_new_words_are_encoded_together():
    """Made-up words, some with blanks or blank marks where they could merge with a neighbour."""
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        encoder = sentencepiece_backend.PieceEncoder(file.read())
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **settings):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **settings)

    encoder.tokenizer = Counted()
    texts = [" ".join(f"wörd{k}x{i}" for k in range(200)) for i in range(10)]
    texts += ["ends in blanks   ", "   ", "", "a\u2581b \u2581 c\u2581", "\U0001f9ff\u0378 \n\n x", "two  blanks   three"]
    assert all(encoder.agrees(texts, encoder.encode(texts)))
    assert len(given) < 200


def test_neighbours_of_random_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 16))
    matrix[5] = matrix[40]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0]), (None, [1.0] * 16), (7, matrix[7].tolist())]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(matrix)), *odd], "vec_id long, embedding array<double>")
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    found = defaultdict(list)
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0, share=0.2, least=300).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(scores[r.query_id, r.vec_id])
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 20)) and all(len(v) == 20 for v in found.values())
    best = {i: set(np.argsort(-scores[i])[:20].tolist()) for i in found}
    assert sum(len(best[i] & set(v)) for i, v in found.items()) >= 0.9 * 20 * len(found)
    few = neighbours.search(table.where("vec_id in (0, 5, 40)"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in few] == [5, 40]
    assert neighbours.search(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_equal_vectors_come_in_order_of_their_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROW_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    matrix = np.random.default_rng(9).standard_normal((1000, 48))
    rows = [(i, matrix[i % 1000].tolist(), 1.5, 3) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double, rank int").repartition(5)
    found = neighbours.search(table, F.col("vec_id") % 20 == 0, k=21, share=0.3).orderBy("query_id", "rank").collect()
    assert len(found) == 21 * 100
    for a, b in zip(found, found[1:], strict=False):
        if a.query_id == b.query_id:
            assert (a.vec_id + 1000 == b.vec_id and a.score == b.score) or a.score > b.score
        if a.rank == 1:
            assert a.vec_id == (a.query_id + 1000) % 2000


def prose(rng: random.Random, syllables: str) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(rng.randint(8, 60)))


def test_language_of_held_out_texts(spark):
    rng, sounds = random.Random(3), {"aa": "ka to mi ra su", "bb": "sch ung ein er ach", "cc": "ção é ou la que"}
    rows = [(i, prose(rng, sounds[lang]), lang) for i, lang in enumerate(random.Random(4).choices([*sounds], k=300))]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 - 3", "bb"), (902, "", None)], "doc_id int, text string, lang string")
    got = {r.doc_id: r for r in language.identify(table, language.learn(table.where("doc_id % 3 != 0")), F.col("doc_id")).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i % 3 == 0) >= 97
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert language.identify(table, {}, F.col("doc_id")).where("lang_pred != 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = prose(rng, "ka to mi ra su ne lo").split()
        toxic = i % 4 == 0
        if toxic:  # an invented insult with a changing ending stands in for real ones
            words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(["", "s", "en", "ly"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "12"), (None, "x")], "doc_id int, text string")
    labels = spark.createDataFrame([*((i, y) for i, _, y in rows if i % 3), (900, 1), (901, None), (None, 0)], "doc_id int, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels), F.col("doc_id")).collect()}
    right = [(got[i] >= 0.3) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert sum(right) >= 0.95 * len(right) and got[900] == got[901] == 0


def test_likelihood_prefers_what_the_corpus_is_like(spark, no_docs):
    rng = random.Random(8)
    rows = [(i, prose(rng, "ka to mi ra su")) for i in range(300)] + [(900, "qxzj vvkq zzxw jjqx"), (901, None), (902, "")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    model = masked_lm.learn(table.where("doc_id < 300"))
    got = {r.doc_id: r for r in masked_lm.score(table, model, F.col("doc_id")).collect()}
    assert got[900].mean_log_likelihood < min(got[i].mean_log_likelihood for i in range(300))
    assert got[901].n_symbols == 0 and got[902].mean_log_likelihood is None
    keys = masked_lm.windows(np.frombuffer(rows[0][1].encode(), np.uint8), np.array([0, len(rows[0][1])]))
    assert got[0].log_likelihood == pytest.approx(masked_lm.log_probabilities(model, keys).sum(), rel=1e-3)
    assert masked_lm.score(no_docs, masked_lm.learn(no_docs), F.col("doc_id")).count() == 0


def test_likelihood_learns_from_every_window(spark, monkeypatch):
    """Invented counts, most of them small."""
    counts = {k * 7919: 1 + 100_000 // (1 + k) ** 2 for k in range(3000)}
    monkeypatch.setattr(masked_lm, "SHARD_WINDOWS", 500)
    monkeypatch.setattr(masked_lm, "BATCH", 32)
    rows = masked_lm.shards(spark.createDataFrame(list(counts.items()), "window long, n long")).collect()
    dealt = [(np.frombuffer(r["windows"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows]
    assert len(dealt) == 6 and sum(len(keys) for keys, _ in dealt) == len(counts)
    for keys, n in dealt:
        assert [counts[k] for k in keys.tolist()] == n.tolist()
        weighed = defaultdict(float)

        def noted(model, keys, weights, weighed=weighed):
            for k, w in zip(keys.tolist(), weights.tolist()):
                weighed[k] += w
            return np.zeros(masked_lm.untrained().shape[1], np.float32)

        monkeypatch.setattr(masked_lm, "_gradient", noted)
        masked_lm.train(masked_lm.untrained(), keys, n, 0)
        assert np.allclose([weighed[k] / sum(weighed.values()) for k in keys.tolist()], n / n.sum(), rtol=1e-3)


def test_likelihood_tells_rare_scripts_from_noise(spark):
    """Invented words: many Latin ones that use over 63 different bytes, and a few Cyrillic ones."""
    rng = random.Random(4)
    latin = "".join(chr(c) for c in range(33, 127))
    rows = [(i, latin * 20 + prose(rng, "ka to mi ra su")) for i in range(200)] + [(i, prose(rng, "мир дом лес")) for i in range(200, 210)]
    noise = [(900, "".join(chr(rng.randrange(0x400, 0x460)) for _ in range(60)))]
    table = spark.createDataFrame(rows + noise, "doc_id int, text string")
    got = {r.doc_id: r.mean_log_likelihood for r in masked_lm.score(table, masked_lm.learn(table.where("doc_id < 900")), F.col("doc_id")).collect()}
    assert got[900] < min(got[i] for i in range(200, 210)) - 1


def test_windows_are_counted_in_little_memory():
    text = "an invented line of text, " * 400
    column = pa.array([text] * 1000)
    tracemalloc.start()
    counts = list(masked_lm.counted_windows(column))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(int(n.sum()) for _, n in counts) == len(text) * 1000
    assert most < 10 * len(text) * 1000
