"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from matchlens.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j + q - i
            if n >= max(6, 4 * q) and not any(all(words[k] == words[k + d] for k in range(i, i + n - d)) for d in range(1, q)):
                found.append((i, n, q))
            i = max(i, j) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, n, q in runs for k in range(start + q, start + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def repeating(rng: random.Random) -> str:
    words = rng.choices("abcdefg"[: rng.choice([1, 2, 2, 3, 7])], k=rng.randint(0, 70))
    if words and rng.random() < 0.7:
        at, q = rng.randrange(len(words)), rng.randint(1, 15)
        words[at:at] = (words[at : at + q] * 40)[: rng.randint(1, 120)]
    return rng.choice(["", " "]) + rng.choice([" ", "\n ", "\t"]).join(words)


def test_runs_of_short_and_odd_texts(spark, texts, docs, no_docs):
    rng = random.Random(8)
    rows = [*texts, *((1000 + i, repeating(rng)) for i in range(1500)), (None, "a " * 9), (3, "twice " * 7), (9000, "w " * 30_000 + "x y " * 20_000)]
    table = spark.createDataFrame([(i, t, [1], "other") for i, t in rows], "doc_id long, text string, runs array<int>, collapsed string")
    got = collapse_runs(table, F.col("doc_id"), F.col("text")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(row.text or "")
        expected = all_runs(words) if row.doc_id != 9000 else [(0, 30_000, 1), (30_000, 40_000, 2)]
        assert [tuple(r) for r in row.runs] == expected, row.text
        assert row.collapsed == collapsed(words, expected)
    assert run_digests(docs).count() == docs.count()
    assert run_digests(no_docs).count() == 0


def test_the_run_with_most_rounds_is_reported(spark):
    rows = [(1, "a b " * 4 + "c " * 6 + "d " * 6), (2, "none"), (3, None)]
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (3, 8, 6, 1, 6000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
