"""Frequent groups against full enumeration."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from matchlens.operators.groups import frequent_groups
from matchlens.operators.stats import hero_rates_by_id
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA
from matchlens.sources.inputs import heroes_in, matches_in


def enumerated(matches, known, rates, one_in) -> dict[str, tuple]:
    counts = defaultdict(lambda: [0, 0])
    for m in matches:
        r, d = (known & set(team or []) for team in (m.radiant_team, m.dire_team))
        groups = {g for team in (r, d) for n in range(3, len(team) + 1) for g in combinations(sorted(team), n)}
        for g in groups:
            counts[g][0] += m.radiant_win is not None and g[0] in (r if m.radiant_win else d)
            counts[g][1] += 1
    out = {}
    for g, (wins, total) in counts.items():
        if total * one_in > len(matches):
            mean, rate = sum(rates[h] for h in g) / len(g), int(wins * 100.0 / total * 100 + 0.5) / 100
            out[",".join(map(str, g))] = (len(g), total, rate, round(mean, 9), round(rate - mean, 5))
    return out


@pytest.mark.parametrize("one_in", [50, 1000])
def test_groups_equal_full_enumeration(spark, small, one_in):
    matches = matches_in(spark, small).where("coalesce(size(radiant_team), 0) < 9 and coalesce(size(dire_team), 0) < 9")
    heroes = heroes_in(spark, small)
    rates = {r.id: r.win_rate for r in hero_rates_by_id(matches, heroes).collect()}
    expected = enumerated(matches.collect(), {r.id for r in heroes.collect()}, rates, one_in)
    got = {r.members: (r.size, r.total, r.win_rate, round(r.expected_win_rate, 9), round(r.synergy, 5)) for r in frequent_groups(matches, heroes, one_in).collect()}
    assert got == expected


def test_groups_on_both_sides_of_longer_teams(spark):
    teams = [([1, 2, 3, 4, None, 4], [5, 6]), ([4, 3, 2, 1], [1, 2, 3]), ([7, 8, 9], [3, 2, 1, 99]), (None, [])]
    matches = spark.createDataFrame([(k, k != 1, 0, 0, 7, 22, None, None, *t) for k, t in enumerate(teams)], MATCH_SCHEMA)
    heroes = spark.createDataFrame([(h, "h", "H", None, None) for h in range(1, 10)], HERO_SCHEMA)
    got = {r.members: (r.size, r.total, r.win_rate) for r in frequent_groups(matches, heroes, 3).collect()}
    assert got == {"1,2,3": (3, 3, 66.67), "1,2,4": (3, 2, 100.0), "1,3,4": (3, 2, 100.0), "2,3,4": (3, 2, 100.0), "1,2,3,4": (4, 2, 100.0)}
    assert frequent_groups(matches.limit(0), heroes).count() == 0
