"""Hero strengths against a plain fit of the same model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators.strength import hero_strength
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA
from matchlens.sources.inputs import heroes_in, matches_in


def plain_odds(matches, heroes) -> dict[int, tuple[int, float]]:
    """Matches and odds per hero by gradient steps scaled with the curvature, all in one place."""
    ids = sorted(h.id for h in heroes)
    at = {h: k + 1 for k, h in enumerate(ids)}
    rows, won, played = [], [], dict.fromkeys(ids, 0)
    for m in matches:
        if m.radiant_win is None:
            continue
        r, d = ({h for h in team or [] if h in at} for team in (m.radiant_team, m.dire_team))
        row = np.zeros(len(ids) + 1)
        row[0] = 1
        for h in r | d:
            played[h] += 1
            row[at[h]] = (h in r) - (h in d)
        rows.append(row)
        won.append(m.radiant_win)
    x, y, w = np.array(rows), np.array(won, float), np.zeros(len(ids) + 1)
    penalty = np.diag([0.0] + [1.0] * len(ids))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    listed = [h for h in ids if played[h]]
    mean = np.mean([w[at[h]] for h in listed])
    return {h: (played[h], float(np.exp(w[at[h]] - mean))) for h in listed}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_odds_equal_a_plain_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    matches, heroes = matches_in(spark, folder), heroes_in(spark, folder)
    if folder.endswith("odd"):
        matches, heroes = matches.limit(4000).checkpoint(), heroes.where("id is not null").dropDuplicates(["id"]).checkpoint()
    expected = plain_odds(matches.collect(), heroes.collect())
    got = {r.id: (r.matches, r.odds) for r in hero_strength(matches, heroes).collect()}
    assert {h: n for h, (n, _) in got.items()} == {h: n for h, (n, _) in expected.items()}
    assert all(abs(got[h][1] / odds - 1) < 1e-6 for h, (_, odds) in expected.items())
    swapped = matches.withColumns({"radiant_team": F.col("dire_team"), "dire_team": F.col("radiant_team"), "radiant_win": ~F.col("radiant_win")})
    assert all(abs(r.odds / got[r.id][1] - 1) < 1e-6 for r in hero_strength(swapped, heroes).collect())


def test_one_sided_and_empty_tables(spark):
    heroes = spark.createDataFrame([(1, "a", "A", None, None), (2, "b", "B", None, None)], HERO_SCHEMA)
    always = spark.createDataFrame([(k, True, 0, 0, 7, 22, None, None, [1], [2, 9]) for k in range(3)], MATCH_SCHEMA)
    assert sorted(tuple(r) for r in hero_strength(always, heroes).collect()) == [(1, "A", 3, 1.0), (2, "B", 3, 1.0)]
    assert hero_strength(always.limit(0), heroes).count() == 0
    assert hero_strength(always, heroes.limit(0)).count() == 0
