"""Deduplication and joins against plain-Python statements of what they compute."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlens.llm import byte_dedup, exact_dedup, near_duplicates, repeats, storage, suffixes, window_dedup
from matchlens.llm.suffixes import sorted_suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(texts, items, width):
    """For each id its items, and whether a window that starts in a smaller id covers each."""
    first, out = {}, {}
    for i, text in texts:
        parts = items(text or "")
        gone = [False] * len(parts)
        for k in range(len(parts) - width + 1):
            if first.setdefault(tuple(parts[k : k + width]), i) < i:
                gone[k : k + width] = [True] * width
        out[i] = parts, gone
    return out


def test_window_dedup_equals_brute_force(docs, texts):
    got = {r.row.doc_id: r for r in window_dedup.drop_repeated_windows(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_removed == 0
    for i, (parts, gone) in covered(texts, WORD.findall, 13).items():
        kept = " ".join(p for p, g in zip(parts, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(parts), sum(gone), kept)
    assert sum(r.n_removed for r in got.values()) > 500


def test_passage_that_most_texts_hold(spark):
    """Made-up words around one passage, so that its windows stand in many different blocks."""
    rng = np.random.default_rng(5)
    passage = [f"common{k}" for k in range(20)]
    texts = []
    for i in range(200):
        before, after = ([f"w{x}" for x in rng.integers(0, 1000, rng.integers(0, 30))] for _ in range(2))
        texts.append((i, " ".join([*before, *passage * (1 + i % 2), *after])))
    table = spark.createDataFrame(texts[::-1], "doc_id long, text string").repartition(3)
    got = {r.row.doc_id: r.kept_text for r in window_dedup.drop_repeated_windows(table).collect()}
    assert got == {i: " ".join(p for p, g in zip(parts, gone) if not g) for i, (parts, gone) in covered(texts, WORD.findall, 13).items()}
    got = {r.row.doc_id: bytes(r.kept_bytes) for r in byte_dedup.drop_repeated_strings(table).collect()}
    assert got == {i: bytes(p for p, g in zip(parts, gone) if not g) for i, (parts, gone) in covered(texts, str.encode, 50).items()}


def test_byte_dedup_equals_brute_force(docs, texts):
    got = {r.row.doc_id: r for r in byte_dedup.drop_repeated_strings(docs).collect()}
    for i, (parts, gone) in covered(texts, str.encode, 50).items():
        kept = bytes(p for p, g in zip(parts, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (len(parts), sum(gone), runs, kept)


def test_string_with_more_surroundings_than_a_shard_holds(spark, monkeypatch):
    """Invented texts around one short string; no task may sort more than a few shards of them at once."""
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefgh"))
    edges = ["".join(rng.choice(letters, 40)) for _ in range(60)]
    texts = [(i, edges[rng.integers(60)] + "the same sixteen bytes" + edges[rng.integers(60)]) for i in range(900)]
    settled = byte_dedup._settled

    def bounded(segments, width):
        assert segments["body"].nbytes < 20_000
        return settled(segments, width)

    monkeypatch.setattr(byte_dedup, "_settled", bounded)
    monkeypatch.setattr(byte_dedup, "SHARD_BYTES", 4000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = {r.row.doc_id: bytes(r.kept_bytes) for r in byte_dedup.drop_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: bytes(p for p, g in zip(parts, gone) if not g) for i, (parts, gone) in covered(texts, str.encode, 50).items()}


def test_passage_stage_keeps_columns_and_untouched_texts(docs, texts):
    out = window_dedup.without_repeated_passages(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    untouched = [i for i, (_, gone) in covered(texts, WORD.findall, 13).items() if not any(gone)]
    assert all(got[i].text == dict(texts)[i] and got[i].row == 1 for i in untouched)


def test_exact_groups_equal_brute_force(docs, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), i))
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs, bits=1).collect()}
    extra = "".join(WORD.findall(texts[0][1] or ""))
    for bare, rows in groups.items():
        for _, i in rows:
            keep = min(rows)[1]
            size = len(rows) + (bare == extra)
            assert tuple(got[i]) == (i, keep, size, i == keep, hashlib.sha256(bare.encode()).hexdigest())
    assert not got[None].kept
    assert exact_dedup.without_copies(docs).count() == len(groups)


def gram_sets(texts):
    for i, text in texts:
        w = WORD.findall(text or "")
        yield i, {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 4)  # several tiles for one class
    sets = dict(gram_sets(texts))
    near = {i: {j for j in sets if j != i and a and len(a & sets[j]) >= 0.8 * len(a | sets[j])} for i, a in sets.items()}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in sets}
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got.pop(None) == (None, 0)
    assert got == {i: (group[i], len(near[i])) for i in sets}
    assert near_duplicates.without_near_duplicates(docs).count() == len(set(group.values())) + 1


def test_similar_sets_that_agree_under_few_functions_become_candidates(spark, monkeypatch):
    """Invented smallest hashes: each pair agrees under 40 of 64 functions, and all buckets are split to the last level."""
    monkeypatch.setattr(near_duplicates, "SMALL", 2)
    rng = np.random.default_rng(9)
    rows = []
    for i in range(0, 400, 2):
        least = rng.integers(0, 2**32, (2, 64), dtype=np.uint32)
        same = rng.permutation(64)[:40]
        least[1, same] = least[0, same]
        rows += [(i + k, bytearray(least[k].tobytes())) for k in range(2)]
    links = near_duplicates.candidates(spark.createDataFrame(rows, "doc_id long, least binary"), 0.8, 0.9999)
    found = {(min(r.a, r.b), max(r.a, r.b)) for r in links.collect()}
    assert sum((i, i + 1) in found for i in range(0, 400, 2)) > 190


def test_runs_reach_the_recall_when_all_levels_split():
    """Pairs at the threshold, followed through the splits of every run."""
    fewest, runs = near_duplicates.effort(0.8, 0.99)
    rng, lost, pairs = np.random.default_rng(1), 0, 4000
    for _ in range(pairs):
        same = rng.random(64) < 0.8
        together = np.ones(runs, np.int64)
        for _ in range(near_duplicates.LEVELS):
            drawn = together + rng.binomial(together, 0.25)
            together = rng.binomial(drawn, same.mean())
        lost += same.sum() < fewest or not together.any()
    assert lost / pairs < 0.015


@pytest.mark.parametrize("memory_entries", [3, 1 << 20])
def test_suffixes_and_common_prefixes(memory_entries):
    rng = np.random.default_rng(2)
    for _ in range(60):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 80)).astype(np.uint8)
        text[-1] = 0
        data = text.tobytes()
        at, common = sorted_suffixes(text, 100, memory_entries)
        assert at.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        for a, b, n in zip(at, at[1:], common[1:]):
            assert data[a : a + n] == data[b : b + n] and data[a + n : a + n + 1] != data[b + n : b + n + 1]


def test_suffixes_are_scanned_many_at_a_time(monkeypatch):
    """Random letters; each symbol's queue is served in a few scans, however many symbols filled it."""
    scanned, scan = [], suffixes._Scan.__call__
    monkeypatch.setattr(suffixes._Scan, "__call__", lambda self, entries: (scanned.append(len(entries)), scan(self, entries))[1])
    text = np.random.default_rng(4).integers(1, 100, 50_000).astype(np.uint8)
    text[-1] = 0
    sorted_suffixes(text, 50)
    assert len(scanned) < 2000


def test_only_strings_that_may_be_repeated_are_sorted(monkeypatch):
    """Invented segments around one short string, of which only the first two have 50 bytes in common."""
    sizes, sort = [], byte_dedup.sorted_suffixes
    monkeypatch.setattr(byte_dedup, "sorted_suffixes", lambda text, most: (sizes.append(len(text)), sort(text, most))[1])
    rng = np.random.default_rng(6)
    bodies = [rng.bytes(30).hex().encode() + b"sixteen bytes ab" + rng.bytes(30).hex().encode() for _ in range(100)]
    bodies[1] = b"." + bodies[0][:60] + b"."
    table = pa.table({"doc_id": range(100), "start": [7] * 100, "body": bodies})
    assert byte_dedup._repeats(table, 50).to_pylist() == [{"doc_id": 1, "begin": 8, "end": 68}]
    assert sum(sizes) < 300


def test_empty_tables(no_docs):
    for job in (window_dedup.drop_repeated_windows, byte_dedup.drop_repeated_strings, exact_dedup.exact_groups, near_duplicates.near_duplicates):
        assert job(no_docs).count() == 0


def test_a_full_sketch_is_followed_by_passes_over_what_it_let_through(spark):
    """Made-up texts of random letters, two of them equal."""
    letters = F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(k)), 512) for k in range(20)))
    texts = spark.range(16_000).select(F.col("id").alias("doc_id"), F.lit(0).cast("long").alias("start"), letters.alias("text"))
    copied = texts.unionByName(texts.where("doc_id = 7").withColumn("doc_id", F.lit(16_000).cast("long")))
    kind = repeats.Windows(by_word=False, width=50, gram=16, max_cell_bits=22)
    found = repeats.repeated_blocks(copied, kind)
    assert found.agg(F.sum(F.octet_length("body"))).first()[0] < 0.05 * 16_000 * 2560
    assert {r.doc_id: r.n for r in found.where("doc_id in (7, 16000)").groupBy("doc_id").agg(F.sum("windows").alias("n")).collect()} == {7: 2511, 16_000: 2511}


def test_written_tables_leave_no_shuffled_rows_behind(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    numbers = storage.written(spark.range(1000).repartition(3, "id"), "numbers")
    assert shuffled() <= before
    assert numbers.count() == 1000
