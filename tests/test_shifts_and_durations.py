"""Win-rate shifts against a loop, and quantiles from summaries against the exact ranks."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from matchlens.operators import shifts
from matchlens.operators.durations import duration_quantiles, duration_summaries
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA
from matchlens.sources.inputs import heroes_in, matches_in


def results(matches: list[dict], known: set[int]) -> dict[int, list[tuple]]:
    """Per hero its matches as (start_time, match_id, won, duration)."""
    out = defaultdict(list)
    for m in matches:
        r, d = ({h for h in m[team] or [] if h is not None} for team in ("radiant_team", "dire_team"))
        for h in (r | d) & known:
            won = m["radiant_win"] is not None and h in (r if m["radiant_win"] else d)
            out[h].append((m["start_time"], m["match_id"], won, m["duration"]))
    return out


def stretches(rows: list[tuple]) -> list[list[tuple]]:
    n, s = len(rows), sum(r[2] for r in rows)
    best, at, wins = -1, 0, 0
    for k in range(1, n):
        wins += rows[k - 1][2]
        if abs(n * wins - k * s) > best:
            best, at = abs(n * wins - k * s), k
    return stretches(rows[:at]) + stretches(rows[at:]) if best * best > 4 * n * s * (n - s) else [rows]


def check(got, played) -> int:
    expected = {}
    for h, rows in played.items():
        rows = sorted(r for r in rows if r[0] is not None)
        for k, part in enumerate(stretches(rows) if rows else []):
            expected[h, k + 1] = (part[0][1], part[-1][1], part[0][0], len(part), sum(r[2] for r in part))
    rows = got.select("id", "stretch", "first_match", "last_match", F.unix_seconds("since"), "total", "wins").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected
    assert len(rows) == len(expected)
    return max((k for _, k in expected), default=0)


@pytest.mark.parametrize("block", [7, 100_000])
def test_planted_shifts_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(shifts, "BLOCK", block)
    rng = random.Random(2)
    rows = []
    for k in range(1500):
        won = rng.random() < (0.5 if k < 500 else 0.8 if k < 900 else 0.3)
        rows.append((k, None if k % 97 == 0 else won, None if k % 101 == 0 else k // 3, 0, 7, 22, None, None, [14, 1 + k % 3], [5]))
    rng.shuffle(rows)
    matches = spark.createDataFrame(rows, MATCH_SCHEMA).repartition(5)
    heroes = spark.createDataFrame([(h, "h", "H", None, None) for h in (1, 2, 3, 5, 14, 99)], HERO_SCHEMA)
    played = results([dict(zip(MATCH_SCHEMA.names, r, strict=True)) for r in rows], {1, 2, 3, 5, 14, 99})
    assert check(shifts.win_rate_shifts(matches, heroes), played) >= 3
    assert shifts.win_rate_shifts(matches.limit(0), heroes).count() == 0


def test_shifts_of_stored_matches(spark, small):
    known = {h["id"] for h in brute.load_table(small, "heroes")}
    check(shifts.win_rate_shifts(matches_in(spark, small), heroes_in(spark, small)), results(brute.load_table(small, "public_matches"), known))


def test_quantiles_of_any_period_keep_their_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    summaries = duration_summaries(matches_in(spark, folder), heroes_in(spark, folder)).checkpoint()
    assert summaries.agg(F.max(F.octet_length("sketch"))).first()[0] < 40_000
    played = results(brute.load_table(folder, "public_matches"), {h["id"] for h in brute.load_table(folder, "heroes")})
    month = summaries.withColumn("month", F.trunc("day", "month"))
    week = summaries.where("day between '2024-07-03' and '2024-07-09'")
    for got, low, high, period in (
        (duration_quantiles(month, "month"), dt.date(2024, 1, 1), dt.date(2030, 1, 1), lambda day: day.replace(day=1)),
        (duration_quantiles(week).withColumn("month", F.lit(None)), dt.date(2024, 7, 3), dt.date(2024, 7, 9), lambda day: None),
    ):
        groups = defaultdict(list)
        for h, rows in played.items():
            for start, _, won, duration in rows:
                day = start is not None and dt.datetime.fromtimestamp(start, dt.UTC).date()
                if day and duration is not None and low <= day <= high:
                    groups[h, period(day), "Win" if won else "Loss"].append(duration)
        rows = {(r.id, r.month, r.result): r for r in got.collect()}
        assert {k: r.matches for k, r in rows.items()} == {k: len(v) for k, v in groups.items()}
        for key, values in groups.items():
            for p, value in ((10, rows[key].p10), (50, rows[key].p50), (90, rows[key].p90)):
                assert value in values
                assert 100 * sum(v < value for v in values) <= (p + 1) * len(values)
                assert 100 * sum(v <= value for v in values) >= (p - 1) * len(values)
