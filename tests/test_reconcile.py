"""Reconciliation and daily runs against plain loops over the decoded feed."""

from __future__ import annotations

import datetime as dt
import json

import brute
import pytest
from compare import rows_of, same_rows
from pyspark.sql import functions as F
from matchlens.plans.loader import HEROES, attach_store, daily_loads
from matchlens.plans.reconcile import SET_ASIDE, UNUSABLE, last_said, reconcile
from matchlens.plans.sync import MATCHES, sync
from matchlens.schemas import HERO_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA, RESPONSE_SCHEMA, SYNC_LOG_SCHEMA
from matchlens.session import scratch_dir
from matchlens.sources.inputs import responses_in, snapshots_in, table_path
from matchlens.sources.store import TableStore


def reconciled(stored: dict, responses: list[dict]) -> tuple[dict, set]:
    """The table and the conflicting keys after a loop over the responses in landing order."""
    last = {}
    for r in responses:
        reason, rows = brute.parse(r["body"])
        if reason or rows == "bad":
            continue
        here = {}
        for m in rows:
            if brute.qualifies(m) and m["match_id"] is not None:
                here.setdefault(m["match_id"], []).append(m)
        last |= here
    agreed = {k: rows[0] for k, rows in last.items() if all(m == rows[0] for m in rows)}
    return stored | agreed, last.keys() - agreed.keys()


def given_store(spark, folder, label):
    return attach_store(spark, scratch_dir(spark, label), table_path(folder, "public_matches"), table_path(folder, "heroes"))


def test_reconciled_table_equals_a_loop(spark, small):
    store = given_store(spark, small, "reconcile")
    stored = {m["match_id"]: m for m in brute.load_table(small, "public_matches")}
    expected, _ = reconciled(stored, brute.responses_in_order(small))
    assert reconcile(store, responses_in(spark, small).repartition(7)) > 0
    ok, detail = same_rows(rows_of(store.read(MATCHES, MATCH_SCHEMA)), [tuple(m[c] for c in MATCH_COLUMNS) for m in expected.values()])
    assert ok, detail
    loads = store.loads(MATCHES)
    assert reconcile(store, responses_in(spark, small)) == 0
    assert store.loads(MATCHES) == loads


def test_last_response_decides_and_conflicts_are_set_aside(spark):
    def match(key, duration, **more):
        """A made-up match."""
        return {"match_id": key, "radiant_win": True, "duration": duration, "lobby_type": 7, "game_mode": 22, "radiant_team": [1], "dire_team": [2]} | more

    bodies = [
        [match(1, 10), match(2, 10), match(3, 10)],
        [match(1, 20), match(1, 20), match(2, 20), match(2, 21), match(4, 5, game_mode=1), match(None, 5)],
        [match(3, 30), match(5, True)],
        [match(3, None), match(6, 60)],
    ]
    landed = [dt.datetime(2024, 9, 1, 0, 0, k) for k in (0, 2, 3, 1)]
    rows = [(k, at, 0, 9, json.dumps({"rows": b})) for k, (at, b) in enumerate(zip(landed, bodies, strict=True))]
    responses = spark.createDataFrame([*rows, rows[1], (8, landed[0], 0, 9, "{"), (9, landed[0], 0, 9, "{}")], RESPONSE_SCHEMA)
    store = TableStore(spark, scratch_dir(spark, "conflicts"))
    store.append(MATCHES, spark.createDataFrame([(k, None, None, k, None, None, None, None, None, None) for k in (2, 3, 7)], MATCH_SCHEMA))
    assert reconcile(store, responses) == 3
    assert {r.match_id: r.duration for r in store.read(MATCHES, MATCH_SCHEMA).collect()} == {1: 20, 2: 2, 3: None, 6: 60, 7: 7}
    aside = spark.read.parquet(*(f"{store.path(SET_ASIDE)}/load={x.load}" for x in store.loads(SET_ASIDE)))
    assert sorted((r.match_id, r.duration) for r in aside.collect()) == [(2, 20), (2, 21)]
    unusable = store.read(UNUSABLE, "response_id long, landed_at timestamp, reason string")
    assert sorted((r.response_id, r.reason) for r in unusable.collect()) == [(2, "unreadable"), (8, "invalid"), (9, "no_rows")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_each_day_equals_a_run_on_that_day(spark, small, zone):
    store = given_store(spark, small, "daily")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [tuple(r) for r in daily_loads(store, snapshots_in(spark, small), responses_in(spark, small)).orderBy("run_date").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    stored = {m["match_id"]: m for m in brute.load_table(small, "public_matches")}
    snapshots, roster, expected = {}, len(brute.load_table(small, "heroes")), []
    for s in brute.load_table(small, "hero_snapshots"):
        snapshots.setdefault(s["snapshot_id"], []).append(s)
    responses = brute.responses_in_order(small)
    for day in sorted({r["landed_at"].date() for r in responses}):
        latest = max((k for k, rows in snapshots.items() if min(r["fetched_at"] for r in rows).date() <= day), default=None)
        ids = [r["id"] for r in snapshots.get(latest, [])]
        if ids and None not in ids and len(ids) == len(set(ids)):
            roster = len(ids)
        cursor = max(stored, default=0)
        stored, log = brute.match_sync(small, [r for r in responses if r["landed_at"].date() == day], list(stored.values()))
        expected.append((day, roster, cursor, sum(r["loaded"] for r in log), len(stored)))
    assert got == expected
    whole = given_store(spark, small, "at-once")
    sync(whole, responses_in(spark, small))
    for name, schema in ((MATCHES, MATCH_SCHEMA), ("sync_log", SYNC_LOG_SCHEMA)):
        ok, detail = same_rows(rows_of(TableStore(spark, store.root, store.given).read(name, schema)), rows_of(whole.read(name, schema)))
        assert ok, detail
    assert store.read(HEROES, HERO_SCHEMA).count() == expected[-1][1]
    assert store.top(MATCHES) == store.read(MATCHES, MATCH_SCHEMA).agg(F.max("match_id")).first()[0]
    assert daily_loads(store, snapshots_in(spark, small), responses_in(spark, small)).count() == 0


def test_reconciling_more_keys_than_every_task_takes(spark, small, monkeypatch):
    monkeypatch.setattr("matchlens.plans.reconcile.MOST_KEYS", 0)
    store = given_store(spark, small, "reconcile-many")
    stored = {m["match_id"]: m for m in brute.load_table(small, "public_matches")}
    expected, _ = reconciled(stored, brute.responses_in_order(small))
    assert reconcile(store, responses_in(spark, small)) > 0
    ok, detail = same_rows(rows_of(store.read(MATCHES, MATCH_SCHEMA)), [tuple(m[c] for c in MATCH_COLUMNS) for m in expected.values()])
    assert ok, detail
    assert reconcile(store, responses_in(spark, small)) == 0


def test_feed_rows_move_once_to_find_what_was_said_last(spark):
    rows = spark.createDataFrame([], MATCH_SCHEMA).withColumns({"landed_at": F.current_timestamp(), "response_id": F.lit(1)}).repartition(2).checkpoint()
    plan = last_said(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
