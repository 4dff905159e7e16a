"""Hourly win rates from the stream against a loop over the decoded feed."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import brute
from pyspark.sql import functions as F

from matchlens.schemas import HERO_SCHEMA, RESPONSE_SCHEMA
from matchlens.session import scratch_dir
from matchlens.sources.inputs import heroes_in, responses_in
from matchlens.sources.store import TableStore
from matchlens.streaming.hourly import hourly_win_rate, stream_hours


def expected(responses: list[dict], known: set[int]) -> list[tuple]:
    first, counts = {}, defaultdict(lambda: [0, 0])
    for r in responses:
        reason, rows = brute.parse(r["body"])
        for m in [] if reason or rows == "bad" else rows:
            if not brute.qualifies(m) or m["match_id"] is None or m["start_time"] is None:
                continue
            hour = dt.datetime.fromtimestamp(m["start_time"] // 3600 * 3600, dt.UTC)
            if r["landed_at"].replace(tzinfo=dt.UTC) < hour + dt.timedelta(days=7, hours=1):
                first.setdefault((hour, m["match_id"]), m)
    for (hour, _), m in first.items():
        r, d = set(m["radiant_team"] or []), set(m["dire_team"] or [])
        for h in (r | d) & known:
            counts[int(hour.timestamp()), h][0] += h in (r if m["radiant_win"] else d) and m["radiant_win"] is not None
            counts[int(hour.timestamp()), h][1] += 1
    return sorted((*k, *v) for k, v in counts.items())


def counted(store, heroes) -> list[tuple]:
    rows = hourly_win_rate(store, heroes).select(F.unix_seconds("hour"), "id", "wins", "total")
    return sorted(tuple(r) for r in rows.collect())


def test_stream_in_slices_equals_a_loop(spark, small):
    root, responses, heroes = scratch_dir(spark, "hours"), responses_in(spark, small), heroes_in(spark, small)
    store, landing = TableStore(spark, f"{root}/store"), f"{root}/landing"
    for day in ("2024-09-06", "2024-09-20", "2030-01-01"):
        before = responses.where(F.col("landed_at") < F.lit(day).cast("timestamp"))
        before.join(spark.read.schema(RESPONSE_SCHEMA).parquet(landing).select("response_id") if day != "2024-09-06" else before.limit(0).select("response_id"), "response_id", "left_anti").select(*RESPONSE_SCHEMA.names).write.mode("append").parquet(landing)
        stream_hours(spark, landing, store, f"{root}/checkpoint")
    stored = store.loads("hourly_matches")
    stream_hours(spark, landing, store, f"{root}/checkpoint")
    assert store.loads("hourly_matches") == stored
    assert counted(store, heroes) == expected(brute.responses_in_order(small), {h["id"] for h in brute.load_table(small, "heroes")})


def test_late_rows_count_until_the_hour_closes_and_then_leave_the_state(spark):
    start, root = int(dt.datetime(2024, 9, 1, tzinfo=dt.UTC).timestamp()), scratch_dir(spark, "late")

    def response(k, landed, *matches):
        """A response made up for the test; matches are (id, start, radiant_win)."""
        rows = [{"match_id": m, "start_time": s, "radiant_win": w, "lobby_type": 7, "game_mode": 22, "radiant_team": [1], "dire_team": [2]} for m, s, w in matches]
        return (k, dt.datetime(2024, 9, 1) + landed, 0, 9, json.dumps({"rows": rows}))

    hours, days = (lambda n: dt.timedelta(hours=n)), (lambda n: dt.timedelta(days=n))
    batches = [
        [response(1, hours(2), (1, start, True), (2, start + 10**8, True))],
        [response(3, days(7), (1, start, False), (3, start + 3599, False)), response(2, hours(1), (1, start, False))],
        [response(4, days(7) + hours(1), (4, start, True))],
        [response(5, days(12), (5, start + 12 * 86_400 - 3600, True))],
        [response(6, days(12) + hours(1), (6, start + 12 * 86_400, True))],
    ]
    store, heroes = TableStore(spark, f"{root}/store"), spark.createDataFrame([(1, "a", "A", None, None)], HERO_SCHEMA)
    for batch in batches:
        spark.createDataFrame(batch, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = stream_hours(spark, f"{root}/landing", store, f"{root}/checkpoint")
    got = {(h - start) // 3600: (wins, total) for h, _, wins, total in counted(store, heroes)}
    assert got[0] == (0, 2)
    assert len(got) == 4
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
