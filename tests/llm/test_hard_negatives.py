"""Hard negatives against a search in exact integers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import hard_negatives as mining
from matchlens.llm.residue_products import moduli, products, residues


@pytest.mark.parametrize(("most", "size"), [(1, 1), (200, 64), (2**20, 130), (2**27, 30)])
def test_products_are_exact(most, size):
    rng = np.random.default_rng(size)
    left, right = (rng.integers(-most, most, (n, size), endpoint=True) for n in (20, 30))
    primes = moduli(size * most * most)
    exact = left.astype(object) @ right.T.astype(object)
    assert np.array_equal(products(residues(left, primes), residues(right, primes), primes), exact.astype(np.int64))


def expected(rows, positives=5, negatives=10):
    out = []
    for a, label, v in rows:
        if a % 100:
            continue
        scored = sorted((-int(v @ w), b, other) for b, other, w in rows if b != a)
        for s, p in [(-s, b) for s, b, other in scored if other == label][:positives]:
            near = [(b, -t) for t, b, other in scored if other != label and 30 * s <= -100 * t <= 90 * s]
            out += [(a, p, k + 1, b, s, t) for k, (b, t) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("scale", [256, 2**20])
def test_mined_rows_of_clustered_vectors(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "ANCHORS", 3)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((4, 12))
    labels = rng.integers(0, 4, 900)
    vectors = centres[labels] + rng.standard_normal((900, 12))
    vectors[200:260] = vectors[0]
    labels[5::7] = (labels[5::7] + 1) % 4
    ids = np.arange(900) * 2
    good = [(int(i), int(label), v.tolist()) for i, label, v in zip(ids, labels, vectors, strict=True)]
    odd = [(None, 1, [1.0] * 12), (5001, None, [1.0] * 12), (5003, 1, None), (5005, 1, [float("nan")] * 12), (5007, 1, [float("inf")] * 12), (5009, 2, [None, 1.0] * 6), (5011, 1, [1.0]), (5013, 1, [1e300] * 12)]
    table = spark.createDataFrame([(*row, 0.5, 3) for row in [*good, *good[:50], *odd]], "vec_id long, label int, embedding array<double>, score double, rank int").repartition(6)
    got = mining.hard_negatives(table, F.col("vec_id") % 100 == 0, scale=scale)
    rows = [(i, label, np.floor(scale * np.array(v)).astype(np.int64)) for i, label, v in good]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_tables_without_anchors_or_positives(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert mining.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    lonely = spark.createDataFrame([(1, 1, [1.0, 0.0]), (2, 2, [1.0, 0.5])], schema)
    assert mining.hard_negatives(lonely, F.col("vec_id") > 5).count() == 0
    assert mining.hard_negatives(lonely, F.lit(True)).count() == 0
