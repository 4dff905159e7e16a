"""Load, refresh and key-check scenarios on a fresh table store."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from matchlens.plans.loader import HEROES, ensure_tables, refresh_heroes, replay_snapshots
from matchlens.plans.sync import MATCHES, sync, sync_rows
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from matchlens.sources.store import KeyViolation, TableStore


def _row(mid, mode=22, win=True):
    """A made-up match row."""
    return (mid, win, 0, 0, 7, mode, None, None, [1, 2], [3, 4])


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="matchlens-test-store-"))


def _ids(store):
    return sorted(r.match_id for r in store.read(MATCHES, MATCH_SCHEMA).collect())


def _feed(spark, rows):
    return spark.createDataFrame(rows, MATCH_SCHEMA)


def test_first_run_and_rerun(spark, store):
    feed = _feed(spark, [_row(1), _row(2), _row(3)])
    assert sync_rows(store, feed) == 3
    assert sync_rows(store, feed) == 0
    assert _ids(store) == [1, 2, 3]


def test_late_key_and_correction_are_not_loaded(spark, store):
    sync_rows(store, _feed(spark, [_row(1), _row(5)]))
    sync_rows(store, _feed(spark, [_row(3), _row(6), _row(1, win=False)]))
    assert _ids(store) == [1, 5, 6]
    assert store.read(MATCHES, MATCH_SCHEMA).where("match_id = 1").first().radiant_win is True


def test_other_mode_is_skipped(spark, store):
    sync_rows(store, _feed(spark, [_row(1)]))
    sync_rows(store, _feed(spark, [_row(2), _row(3, mode=23)]))
    assert _ids(store) == [1, 2]


@pytest.mark.parametrize("batch", [[2, 2, 3], [1, 2], [None, 2]])
def test_key_violations_write_nothing(spark, store, batch):
    store.ensure(MATCHES, MATCH_SCHEMA)
    store.append(MATCHES, _feed(spark, [_row(1)]))
    with pytest.raises(KeyViolation):
        store.append(MATCHES, _feed(spark, [_row(k) for k in batch]), key="match_id")
    assert _ids(store) == [1]


def _responses(spark, bodies):
    t0 = dt.datetime(2024, 9, 1)
    return spark.createDataFrame(
        [(i, t0 + dt.timedelta(minutes=i), 0, 100, b) for i, b in enumerate(bodies)], RESPONSE_SCHEMA
    )


def test_empty_and_error_responses_change_nothing(spark, store):
    sync_rows(store, _feed(spark, [_row(1)]))
    result = sync(store, _responses(spark, ['{"rows": []}', '{"error": "x"}']))
    assert _ids(store) == [1]
    statuses = {r.response_id: r.status for r in result.plan.outcomes.collect()}
    assert statuses == {0: "empty", 1: "rejected"}


def test_sync_rerun_adds_nothing(spark, store):
    body = json.dumps({"rows": [dict(zip([f.name for f in MATCH_SCHEMA.fields], _row(k))) for k in (7, 8)]})
    responses = _responses(spark, [body])
    sync(store, responses)
    sync(store, responses)
    assert _ids(store) == [7, 8]


def _heroes(spark, rows):
    return spark.createDataFrame(rows, HERO_SCHEMA)


def test_refresh_replaces_roster(spark, store):
    store.replace(HEROES, _heroes(spark, [(1, "a", "A", None, None), (2, "b", "B", None, None)]))
    refresh_heroes(store, _heroes(spark, [(2, "b", "B2", None, None), (3, "c", "C", None, None)]))
    got = sorted((r.id, r.localized_name) for r in store.read(HEROES, HERO_SCHEMA).collect())
    assert got == [(2, "B2"), (3, "C")]


def test_failed_refresh_keeps_roster(spark, store):
    old = [(1, "a", "A", None, None), (2, "b", "B", None, None)]
    store.replace(HEROES, _heroes(spark, old))
    with pytest.raises(KeyViolation):
        refresh_heroes(store, _heroes(spark, [(3, "c", "C", None, None), (3, "c", "C", None, None)]))
    assert sorted(tuple(r) for r in store.read(HEROES, HERO_SCHEMA).collect()) == old


def test_replay_skips_invalid_snapshots(spark, store):
    store.replace(HEROES, _heroes(spark, [(1, "a", "A", None, None)]))
    t = dt.datetime(2024, 1, 1)
    snaps = spark.createDataFrame(
        [(1, t, 1, "a", "A", None, None), (1, t, 2, "b", "B", None, None),
         (2, t, None, "x", "X", None, None),
         (3, t, 5, "e", "E", None, None)],
        SNAPSHOT_SCHEMA,
    )
    outcomes = [(o.snapshot_id, o.accepted, o.heroes) for o in replay_snapshots(store, snaps)]
    assert outcomes == [(1, True, 2), (2, False, 2), (3, True, 1)]


def test_ensure_tables_creates_then_leaves_alone(spark, store):
    first = sorted(tuple(r) for r in ensure_tables(store).collect())
    assert first == [("heroes", 0, 5), ("public_matches", 0, 10)]
    store.append(MATCHES, _feed(spark, [_row(1)]))
    again = sorted(tuple(r) for r in ensure_tables(store).collect())
    assert again == [("heroes", 0, 5), ("public_matches", 1, 10)]
    assert store.read(MATCHES, MATCH_SCHEMA).schema == MATCH_SCHEMA
