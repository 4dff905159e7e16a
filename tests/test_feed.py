"""Parsing landed responses, and the load, against plain-Python statements."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import brute
from compare import rows_of, same_rows
from matchlens import jobs
from matchlens.plans.sync import plan_sync
from matchlens.schemas import RESPONSE_SCHEMA
from matchlens.sources import feed


def _match(mid, lobby=7, mode=22, **kw):
    m = {"match_id": mid, "radiant_win": True, "start_time": 1, "duration": 2, "lobby_type": lobby,
         "game_mode": mode, "avg_rank_tier": 1.5, "num_rank_tier": 3, "radiant_team": [1, 2], "dire_team": [3, 4]}
    m.update(kw)
    return m


T0 = dt.datetime(2024, 9, 1, 0, 0, 0)

# Made-up response bodies, one per case the parser must tell apart.
BODIES = [
    (1, json.dumps({"rows": [_match(10), _match("11")]})),
    (2, json.dumps({"rows": []})),
    (3, json.dumps({"error": "rate limited"})),
    (4, '{"rows": [{"match_id": 12'),
    (5, json.dumps({"rows": {"match_id": 13}})),
    (6, json.dumps({"command": "SELECT", "rowCount": 1, "rows": [{"dire_team": [5, None], "match_id": 14, "lobby_type": 7, "game_mode": 22}]})),
    (7, json.dumps({"rows": [_match(20), _match(20)]})),
    (8, json.dumps({"rows": [_match(30, avg_rank_tier="high")]})),
    (9, json.dumps({"rows": [_match(15), _match(40, lobby=0), _match(None)]})),
    (10, json.dumps({"rows": [_match(41, radiant_team=[1, "x"])]})),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(rid, T0 + dt.timedelta(minutes=rid), 0, 100, body) for rid, body in BODIES]
    return spark.createDataFrame(rows + rows[:1], RESPONSE_SCHEMA)


def test_errors(landed):
    got = {(r.response_id, r.reason) for r in feed.response_errors(landed).collect()}
    assert got == {(3, "no_rows"), (4, "invalid"), (5, "no_rows")}


def test_rows_read_by_name(landed):
    rows = {(r.response_id, r.position): r for r in feed.response_rows(landed).collect()}
    assert rows[(1, 1)].match_id == 11
    assert rows[(6, 0)].dire_team == [5, None]
    assert rows[(6, 0)].radiant_team is None and rows[(6, 0)].avg_rank_tier is None
    assert (2, 0) not in rows
    assert sum(1 for k in rows if k[0] == 1) == 2


def test_load_plan_matches_sequential_statement(spark, landed):
    plan = plan_sync(landed, start=12)
    outcome = {r.response_id: (r.cursor, r.status) for r in plan.outcomes.collect()}
    ordered = sorted({rid: (rid, T0 + dt.timedelta(minutes=rid), body) for rid, body in BODIES}.values())
    responses = [{"response_id": rid, "landed_at": t, "body": b} for rid, t, b in ordered]
    stored, log = brute.match_sync("", responses=responses, stored=[{f: (12 if f == "match_id" else None) for f in brute.FIELDS}])
    assert outcome == {e["response_id"]: (e["cursor"], e["status"]) for e in log}
    assert outcome[7][1] == "rejected" and outcome[8][1] == "rejected" and outcome[10][1] == "rejected"
    loaded = sorted(r.match_id for r in plan.new_rows().collect())
    assert loaded == sorted(k for k in stored if k != 12)


def test_response_rows_on_tables(spark, small):
    expected = [tuple(tuple(m[f]) if isinstance(m[f], list) else m[f] for f in ["response_id", "position"] + brute.FIELDS)
                for m in brute.response_rows(small)]
    ok, detail = same_rows(rows_of(jobs.response_rows(spark, small)), expected)
    assert ok, detail


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sync_and_log_on_tables(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    stored, log = brute.match_sync(folder)
    got = rows_of(jobs.match_sync(spark, folder))
    ok, detail = same_rows(got, [tuple(m[f] for f in brute.FIELDS) for m in stored.values()])
    assert ok, detail
    got = rows_of(jobs.sync_log(spark, folder))
    expected = [(e["response_id"], e["landed_at"], e["cursor"], e["matches"], e["loaded"], e["status"]) for e in log]
    ok, detail = same_rows(got, expected)
    assert ok, detail


def test_feed_checks_on_tables(spark, odd):
    ok, detail = same_rows(rows_of(jobs.feed_key_violations(spark, odd)), brute.feed_key_violations(odd))
    assert ok, detail
    ok, detail = same_rows(rows_of(jobs.feed_corrections(spark, odd)), brute.feed_corrections(odd))
    assert ok, detail
    ok, detail = same_rows(rows_of(jobs.late_feed_rows(spark, odd)), brute.late_feed_rows(odd))
    assert ok, detail


def test_pages_cover_the_feed(spark, odd):
    stored = brute.load_table(odd, "public_matches")
    cursor = max(m["match_id"] for m in stored)
    feed_rows = [t for t in brute.distinct_feed(odd) if t[0] > cursor]
    ok, detail = same_rows(rows_of(jobs.feed_page(spark, odd)), feed_rows[:100_000])
    assert ok, detail
    by_key = {m["match_id"]: tuple(tuple(m[f]) if isinstance(m[f], list) else m[f] for f in brute.FIELDS) for m in stored}
    for t in feed_rows:
        by_key.setdefault(t[0], t)
    ok, detail = same_rows(rows_of(jobs.match_sync_paged(spark, odd)), list(by_key.values()))
    assert ok, detail
