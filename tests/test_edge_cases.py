"""Hand-derived results on a tiny match set with every irregular team shape,
and the rounding and threshold boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from matchlens.functions.rates import win_percent
from matchlens.operators.stats import min_support
from matchlens.plans import reports
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA

# A made-up roster and match set; 6 shares a name with 5 and 7 never plays.
HEROES = [(1, "a", "Ash", None, None), (2, "b", "Birch", None, None), (3, "c", "Cedar", None, None),
          (4, "d", "Dune", None, None), (5, "e", "Elm", None, None), (6, "f", "Elm", None, None),
          (7, "g", "Fern", None, None)]

# (match_id, radiant_win, radiant_team, dire_team)
MATCHES = [
    (1, True, [1, 2], [3, 4]),
    (2, False, [2, 1], [3, 5]),
    (3, None, [1, 2], [3, 4]),
    (4, True, [1, 1, 3], [2, 99]),
    (5, True, [1, 4], [1, 2]),
    (6, False, None, [5, 6, None]),
    (7, True, [3, 4], [3, 4]),
    (8, False, [2], []),
]


@pytest.fixture(scope="module")
def tables(spark):
    matches = spark.createDataFrame(
        [(m, w, 0, 0, 7, 22, None, None, r, d) for m, w, r, d in MATCHES], MATCH_SCHEMA
    )
    heroes = spark.createDataFrame(HEROES, HERO_SCHEMA)
    return matches, heroes


def test_win_rate(tables):
    got = rows_of(reports.hero_win_rate(*tables))
    assert got == [
        ("Elm", 3, 0, 3, 100.0),
        ("Ash", 3, 2, 5, 60.0),
        ("Cedar", 3, 2, 5, 60.0),
        ("Dune", 2, 2, 4, 50.0),
        ("Birch", 1, 5, 6, 16.67),
    ]


def test_match_count_equals_total(tables):
    counts = dict(rows_of(reports.hero_match_count(*tables)))
    assert counts == {"Elm": 3, "Ash": 5, "Cedar": 5, "Dune": 4, "Birch": 6}


def test_synergy(tables):
    got = rows_of(reports.hero_synergy(*tables, min_total=0))
    assert got == [
        ("Ash", "Dune", 100.0, 60.0, 50.0, 55.0, 45.0, 1),
        ("Ash", "Cedar", 100.0, 60.0, 60.0, 60.0, 40.0, 1),
        ("Cedar", "Elm", 100.0, 60.0, 100.0, 80.0, 20.0, 1),
        ("Ash", "Birch", 50.0, 60.0, 16.67, 38.335, 11.665, 4),
        ("Elm", "Elm", 100.0, 100.0, 100.0, 100.0, 0.0, 1),
        ("Cedar", "Dune", 33.33, 60.0, 50.0, 55.0, -21.67, 3),
    ]
    assert [(r[0], r[1]) for r in rows_of(reports.hero_synergy(*tables, min_total=3))] == [("Ash", "Birch")]


def test_synergy_is_unchanged_when_sides_swap(tables):
    matches, heroes = tables
    swapped = matches.select(
        "match_id", (~F.col("radiant_win")).alias("radiant_win"), "start_time", "duration", "lobby_type",
        "game_mode", "avg_rank_tier", "num_rank_tier",
        F.col("dire_team").alias("radiant_team"), F.col("radiant_team").alias("dire_team"),
    )
    a = rows_of(reports.hero_synergy_ids(matches, heroes, 0))
    b = rows_of(reports.hero_synergy_ids(swapped, heroes, 0))
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("wins,total,expected", [(1607, 4000, 40.17), (23, 4000, 0.57), (1, 6, 16.67), (1, 8, 12.5)])
def test_rounding(spark, wins, total, expected):
    got = spark.range(1).select(win_percent(F.lit(wins).cast("long"), F.lit(total).cast("long"))).first()[0]
    assert got == expected


def test_threshold_is_strict(spark):
    pairs = spark.createDataFrame([(1, 2, 10_000), (1, 3, 10_001)], "id1 int, id2 int, total long")
    assert [r.id2 for r in min_support(pairs, 10_000).collect()] == [3]


def test_empty_input_keeps_schema(spark, tables):
    _, heroes = tables
    empty = spark.createDataFrame([], MATCH_SCHEMA)
    for df in (reports.hero_match_count(empty, heroes), reports.hero_win_rate(empty, heroes),
               reports.hero_synergy(empty, heroes, 0)):
        assert df.count() == 0
        assert df.columns
