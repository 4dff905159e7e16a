"""The streaming load ends where the batch load ends, across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import rows_of, same_rows
from matchlens.operators.stats import hero_win_rate_from_counts, synergy_from_counts
from matchlens.plans import reports
from matchlens.plans.loader import seed_store
from matchlens.plans.sync import MATCHES, sync
from matchlens.schemas import MATCH_SCHEMA
from matchlens.sources.inputs import heroes_in, matches_in, responses_in
from matchlens.streaming.sync_stream import hero_counts, pair_counts, stream_sync


def _land(responses, landing, lo, hi):
    ts = F.unix_micros("landed_at")
    responses.where((ts >= lo) & (ts < hi)).coalesce(1).write.mode("append").parquet(landing)


def test_stream_restart_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="matchlens-test-stream-")
    matches, heroes, responses = matches_in(spark, small), heroes_in(spark, small), responses_in(spark, small)
    batch_store = seed_store(spark, f"{root}/batch", matches, heroes)
    sync(batch_store, responses)
    expected = rows_of(batch_store.read(MATCHES, MATCH_SCHEMA))

    store = seed_store(spark, f"{root}/stream", matches, heroes)
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    ts = [r[0] for r in responses.select(F.unix_micros("landed_at")).orderBy(1).collect()]
    cut1, cut2 = ts[len(ts) // 3], ts[2 * len(ts) // 3]
    _land(responses, landing, 0, cut1)
    _land(responses, landing, cut1, cut2)
    stream_sync(spark, landing, store, checkpoint, keep_counts=True, max_files_per_trigger=1)
    _land(responses, landing, cut2, ts[-1] + 1)
    stream_sync(spark, landing, store, checkpoint, keep_counts=True, max_files_per_trigger=1)
    stream_sync(spark, landing, store, checkpoint, keep_counts=True, max_files_per_trigger=1)

    ok, detail = same_rows(rows_of(store.read(MATCHES, MATCH_SCHEMA)), expected)
    assert ok, detail
    final = batch_store.read(MATCHES, MATCH_SCHEMA)
    ok, detail = same_rows(
        rows_of(hero_win_rate_from_counts(hero_counts(store), heroes)), rows_of(reports.hero_win_rate(final, heroes))
    )
    assert ok, detail
    ok, detail = same_rows(
        rows_of(synergy_from_counts(hero_counts(store), pair_counts(store), heroes, 0)),
        rows_of(reports.hero_synergy_ids(final, heroes, 0).select(
            "id1", "id2", F.lit(None).alias("x"), F.lit(None).alias("y"), "pair_win_rate", "hero1_win_rate",
            "hero2_win_rate", "expected_win_rate", "synergy", "total").drop("x", "y")
            .join(heroes.select(F.col("id").alias("id1"), F.col("localized_name").alias("hero1")), "id1")
            .join(heroes.select(F.col("id").alias("id2"), F.col("localized_name").alias("hero2")), "id2")
            .select("id1", "id2", "hero1", "hero2", "pair_win_rate", "hero1_win_rate", "hero2_win_rate",
                    "expected_win_rate", "synergy", "total")),
    )
    assert ok, detail
