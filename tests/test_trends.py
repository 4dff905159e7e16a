"""Reports by month and tier against the plain synergy report, roster history on rows made up for the test."""

from __future__ import annotations

import pytest
from compare import rows_of
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from matchlens.operators import roster
from matchlens.plans import reports
from matchlens.plans.sync import MATCHES, SYNC_LOG, sync
from matchlens.schemas import MATCH_SCHEMA, SYNC_LOG_SCHEMA
from matchlens.sources.feed import elements, parsed_responses
from matchlens.sources.inputs import read_heroes, read_matches
from matchlens.session import scratch_dir
from matchlens.sources.store import TableStore
from matchlens.streaming.sync_stream import stream_sync

MATCH = '{"match_id": %s, "radiant_win": %s, "duration": %s, "lobby_type": 7, "game_mode": 22, "radiant_team": [1, 2], "dire_team": [3]}'
RESPONSE = "response_id long, landed_at timestamp, after_id long, page_size int, body string"


def feed(spark, *bodies):
    """Responses made up for the test, one second apart."""
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, rows string")
    return rows.select("response_id", F.timestamp_seconds("response_id").alias("landed_at"), F.lit(0).cast("long").alias("after_id"), F.lit(9).alias("page_size"), F.concat(F.lit('{"rows": ['), "rows", F.lit("]}")).alias("body"))


def tables(spark, small):
    return read_matches(spark, f"{small}/public_matches.parquet"), read_heroes(spark, f"{small}/heroes.parquet")


def test_each_month_is_reported_on_its_own(spark, small):
    matches, heroes = tables(spark, small)
    month = matches.where("start_time >= 1719792000 and start_time < 1722470400")
    got = reports.pair_trend(matches, heroes).where("month = '2024-07-01'").drop("month")
    assert sorted(rows_of(got)) == sorted(rows_of(reports.hero_synergy_ids(month, heroes, 0)))


def test_high_tier_uses_only_matches_of_that_tier(spark, small):
    matches, heroes = tables(spark, small)
    kept = matches.where("avg_rank_tier >= 60 and not isnan(avg_rank_tier)")
    got = reports.synergy_high_tier(matches, heroes)
    assert sorted(rows_of(got.drop("hero1", "hero2", "supported"))) == sorted(rows_of(reports.hero_synergy_ids(kept, heroes, 0)))


def test_roster_history(spark):
    rows = [(1, 1, "a"), (2, 1, "b"), (2, 1, "c"), (3, 1, None), (5, 1, None), (6, 1, "a"), (1, 2, "x"), (3, 2, "x"), (1, None, "n")]
    table = spark.createDataFrame(rows, "snapshot_id int, id int, name string").selectExpr("*", "'n' localized_name", "'all' primary_attr", "null::string attack_type")
    assert sorted(tuple(r) for r in roster.roster_history(table).collect()) == [(1, 3, "name", "a", None), (1, 6, "name", None, "a")]


def test_pairs_of_a_roster_in_few_blocks(spark, small):
    heroes = tables(spark, small)[1]
    pairs = sorted((r.id1, r.id2) for r in roster.hero_pairs(heroes, blocks=3).collect())
    ids = sorted(r.id for r in heroes.collect())
    assert pairs == [(a, b) for a in ids for b in ids if a < b]


def test_samples_do_not_depend_on_partitions(spark, small):
    matches = tables(spark, small)[0]
    one, other = (sorted(r.match_id for r in reports.sample_matches(matches.repartition(n), 0.1, 3).collect()) for n in (2, 7))
    assert one == other and 0 < len(one) < matches.count()


def test_values_of_another_type_are_noticed(spark):
    bodies = [MATCH % ("1", "true", "12.7"), MATCH % ("1", "1", "12"), MATCH % ('"1"', "true", "12"), MATCH % ("1", "null", "12.0"), (MATCH % ("1", "true", "1")).replace("[3]", "[3.5]")]
    got = elements(parsed_responses(feed(spark, *bodies))).orderBy("response_id").collect()
    assert [r.bad for r in got] == [True, True, False, False, True]


def test_truth_values_are_no_numbers(spark):
    good = MATCH % ("1", "true", "1")
    bodies = [good, MATCH % ("1", "true", "true"), MATCH % ("true", "true", "1"), good.replace("[3]", "[true]"), good.replace("[3]", "[3, false, null]"), good.replace("[3]", "[]"), good.replace("[3]", '[null, 3, "4"]'), good.replace('"duration"', '"avg_rank_tier": false, "duration"')]
    got = elements(parsed_responses(feed(spark, *bodies))).orderBy("response_id").collect()
    assert [r.bad for r in got] == [False, True, True, True, True, False, False, True]


def test_second_checkpoint_on_one_store_loads_its_responses(spark):
    root = scratch_dir(spark, "two-streams")
    store = TableStore(spark, f"{root}/store")
    for k, key in enumerate(("1", "2")):
        feed(spark, *["" for _ in range(k)], MATCH % (key, "true", "1")).where(F.col("response_id") == k).write.parquet(f"{root}/landing-{k}")
        stream_sync(spark, f"{root}/landing-{k}", store, f"{root}/checkpoint-{k}")
    assert {r.match_id for r in store.read(MATCHES, MATCH_SCHEMA).collect()} == {1, 2}


def test_a_rerun_after_a_stop_ends_as_one_run(spark, monkeypatch):
    """The second response gives a key twice: it is rejected only while the cursor is below that key."""
    twice = ", ".join([MATCH % ("120", "true", "1")] * 2)
    responses = feed(spark, MATCH % ("60", "true", "1"), twice, MATCH % ("100", "true", "1"), MATCH % ("130", "true", "1"))
    ends = []
    for stop_at in (None, "public_matches", "sync_log", "loads"):
        store = TableStore(spark, scratch_dir(spark, "stopped"))
        store.ensure(MATCHES, MATCH_SCHEMA)
        store.ensure(SYNC_LOG, SYNC_LOG_SCHEMA)
        if stop_at:
            write = DataFrameWriter.parquet

            def stops(self, path, *args, write=write, stop_at=stop_at, **kwargs):
                if f"/{stop_at}" in path and stop_at == "loads":
                    raise RuntimeError("stopped")
                write(self, path, *args, **kwargs)
                if f"/{stop_at}/" in path:
                    raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(DataFrameWriter, "parquet", stops)
                with pytest.raises(RuntimeError):
                    sync(store, responses)
            store = TableStore(spark, store.root)
            assert store.read(MATCHES, MATCH_SCHEMA).count() == 0
        sync(store, responses)
        log = sorted((r.response_id, r.status, r.loaded) for r in store.read(SYNC_LOG, SYNC_LOG_SCHEMA).collect())
        ends.append((sorted(r.match_id for r in store.read(MATCHES, MATCH_SCHEMA).collect()), log))
    assert ends[0][0] == [60, 100, 130]
    assert all(end == ends[0] for end in ends)
