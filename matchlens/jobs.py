"""Runnable jobs: each takes a session and a folder of Parquet tables.

A folder holds ``public_matches``, ``heroes``, ``hero_snapshots`` and
``feed_responses`` as ``<name>.parquet``.  Report jobs only read; load jobs
copy the stored tables into a fresh table store under the session's
checkpoint folder and change that copy, never the input folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import appearances, durations, groups, quality, roster, shifts, stats, strength
from matchlens.plans import feedchecks, reports
from matchlens.plans.loader import HEROES, attach_store, load_run as run_loader, replay_snapshots, refresh_heroes
from matchlens.plans.loader import daily_loads as run_daily_loads
from matchlens.plans.loader import ensure_tables as ensure_store_tables
from matchlens.plans.loader import sync_log as read_sync_log
from matchlens.plans.loader import table_sizes
from matchlens.plans.reconcile import reconcile
from matchlens.plans.sync import MATCHES, late_rows, sync
from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA
from matchlens.session import scratch_dir
from matchlens.sources import feed
from matchlens.sources.inputs import heroes_in, matches_in, responses_in, snapshots_in, table_path
from matchlens.sources.store import KeyViolation, TableStore

log = logging.getLogger(__name__)

CHOSEN_HERO = 14
FIRST_MATCHES = 100_000
# 2024-08-01 00:00 UTC
BACKTEST_CUTOFF = 1_722_470_400


# Reports over the stored tables.

def hero_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Matches played per hero display name."""
    return reports.hero_match_count(matches_in(spark, folder), heroes_in(spark, folder))


def hero_match_count_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Matches played per hero id."""
    return reports.hero_match_count_by_id(matches_in(spark, folder), heroes_in(spark, folder))


def hero_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses, matches and win percentage per display name, best first."""
    return reports.hero_win_rate(matches_in(spark, folder), heroes_in(spark, folder))


def hero_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded wins, losses and matches per hero id."""
    return reports.hero_outcome_counts(matches_in(spark, folder), heroes_in(spark, folder))


def hero_rates_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded win percentage per hero id."""
    return reports.hero_rates_by_id(matches_in(spark, folder), heroes_in(spark, folder))


def hero_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Pair synergy for pairs with more than 10,000 matches."""
    return reports.hero_synergy(matches_in(spark, folder), heroes_in(spark, folder), reports.DEFAULT_MIN_TOTAL)


def hero_synergy_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pair synergy for every pair that played together."""
    return reports.hero_synergy(matches_in(spark, folder), heroes_in(spark, folder), 0)


def hero_synergy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Pair synergy by hero ids for pairs with more than 100 matches."""
    return reports.hero_synergy_ids(matches_in(spark, folder), heroes_in(spark, folder), 100)


def synergy_with_hero(spark: SparkSession, folder: str) -> DataFrame:
    """Synergy of every teammate of the chosen hero."""
    return reports.synergy_with_hero(matches_in(spark, folder), heroes_in(spark, folder), CHOSEN_HERO, 0)


def synergy_first_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pair synergy over the 100,000 matches with the smallest ids."""
    subset = reports.match_subset(matches_in(spark, folder), limit=FIRST_MATCHES)
    return reports.hero_synergy(subset, heroes_in(spark, folder), 0)


def hero_win_rate_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name win rates from a one-in-ten whole-match sample."""
    return reports.hero_win_rate_sample(matches_in(spark, folder), heroes_in(spark, folder))


def synergy_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Pair synergy from a one-in-ten whole-match sample."""
    return reports.synergy_sample(matches_in(spark, folder), heroes_in(spark, folder))


def pair_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win percentage and matches of every teammate pair."""
    return reports.pair_rates(matches_in(spark, folder), heroes_in(spark, folder))


def pair_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Matches each known pair played on the same team."""
    return reports.pair_match_count(matches_in(spark, folder), heroes_in(spark, folder))


def pairs_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with more than 10,000 matches together."""
    return reports.pairs_above_threshold(matches_in(spark, folder), heroes_in(spark, folder), reports.DEFAULT_MIN_TOTAL)


def hero_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and win rate of each hero against each opponent it faced."""
    return stats.hero_matchups(matches_in(spark, folder), heroes_in(spark, folder))


def hero_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known hero in each stored match."""
    return appearances.hero_appearances(matches_in(spark, folder), heroes_in(spark, folder))


def hero_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each hero appearance labelled Win or Loss."""
    return appearances.hero_results(matches_in(spark, folder), heroes_in(spark, folder))


def pair_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per teammate pair of known heroes in each match."""
    return appearances.pair_appearances(matches_in(spark, folder), heroes_in(spark, folder))


def pair_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each teammate pair's match labelled by its smaller id's result."""
    return appearances.pair_results(matches_in(spark, folder), heroes_in(spark, folder))


def matches_with_hero(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the chosen hero, its side and its result."""
    return appearances.matches_with_hero(matches_in(spark, folder), CHOSEN_HERO)


def hero_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of roster heroes."""
    return roster.hero_pairs(heroes_in(spark, folder))


def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """What changed about each hero from one roster snapshot to the next."""
    return roster.roster_history(snapshots_in(spark, folder))


def pair_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Synergy of every teammate pair, month by month."""
    return reports.pair_trend(matches_in(spark, folder), heroes_in(spark, folder))


def synergy_high_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Synergy of every teammate pair in matches of skilled players."""
    return reports.synergy_high_tier(matches_in(spark, folder), heroes_in(spark, folder))


def hero_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Odds that each hero adds to its team, teammates and opponents allowed for."""
    return strength.hero_strength(matches_in(spark, folder), heroes_in(spark, folder))


def synergy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether synergy measured up to 1 August 2024 tells who won afterwards."""
    return reports.synergy_backtest(matches_in(spark, folder), heroes_in(spark, folder), BACKTEST_CUTOFF)


def synergy_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Which pair synergies are more than chance."""
    return reports.synergy_significance(matches_in(spark, folder), heroes_in(spark, folder))


def heroes_as_played(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of each hero under the name and attributes it had at the time."""
    return reports.heroes_as_played(matches_in(spark, folder), snapshots_in(spark, folder))


def win_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each hero's win rate changed for good."""
    return shifts.win_rate_shifts(matches_in(spark, folder), heroes_in(spark, folder))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical length of each hero's won and lost matches by month, from stored daily summaries."""
    store = TableStore(spark, scratch_dir(spark, "durations"))
    store.append("duration_summaries", durations.duration_summaries(matches_in(spark, folder), heroes_in(spark, folder)))
    monthly = store.read("duration_summaries", durations.SUMMARY_SCHEMA).withColumn("month", F.trunc("day", "month"))
    return durations.duration_quantiles(monthly, "month")


def frequent_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of three and more heroes that one in a thousand matches have on one team."""
    return groups.frequent_groups(matches_in(spark, folder), heroes_in(spark, folder))


def shared_hero_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names held by more than one hero id."""
    return roster.shared_hero_names(heroes_in(spark, folder))


def roster_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How the latest roster snapshot differs from the stored roster."""
    return roster.roster_diff(heroes_in(spark, folder), roster.latest_snapshot(snapshots_in(spark, folder)))


def snapshot_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated ids per roster snapshot."""
    return roster.snapshot_key_violations(snapshots_in(spark, folder))


def stored_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated match ids of the stored match table."""
    return quality.key_violations(matches_in(spark, folder), "match_id")


def unknown_hero_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids the roster does not know, with their match counts."""
    return quality.unknown_hero_ids(matches_in(spark, folder), heroes_in(spark, folder))


def team_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose teams break the usual five-distinct-known-ids shape."""
    return quality.team_anomalies(matches_in(spark, folder), heroes_in(spark, folder))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The load cursor: the largest stored match_id, 0 for an empty table."""
    return quality.high_water_mark(matches_in(spark, folder))


# The incremental load and the loader's table work.  Each job starts a fresh
# store under the checkpoint folder that reads the given tables in place.

def _store(spark: SparkSession, folder: str, label: str):
    return attach_store(
        spark, scratch_dir(spark, label), table_path(folder, "public_matches"), table_path(folder, "heroes")
    )


def _synced(spark: SparkSession, folder: str, label: str):
    store = _store(spark, folder, label)
    result = sync(store, responses_in(spark, folder))
    return store, result


def match_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed feed into the stored matches; the table afterwards."""
    store, _ = _synced(spark, folder, "match-sync")
    return store.read(MATCHES, MATCH_SCHEMA)


def sync_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the load did with each response: cursor, rows found and loaded, status."""
    store, _ = _synced(spark, folder, "sync-log")
    return read_sync_log(store).select("response_id", "landed_at", "cursor", "matches", "loaded", "status")


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying feed rows never stored because their key was behind the cursor."""
    store, result = _synced(spark, folder, "late-rows")
    return late_rows(result.plan, store.read(MATCHES, MATCH_SCHEMA))


def _after_sync(spark: SparkSession, folder: str, label: str):
    store, _ = _synced(spark, folder, label)
    return store.read(MATCHES, MATCH_SCHEMA), store.read(HEROES, HERO_SCHEMA)


def win_rate_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name win rates over the stored matches after the load."""
    return reports.hero_win_rate(*_after_sync(spark, folder, "win-rate-after-sync"))


def match_count_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name match counts over the stored matches after the load."""
    return reports.hero_match_count(*_after_sync(spark, folder, "count-after-sync"))


def synergy_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The default synergy report over the stored matches after the load."""
    matches, heroes = _after_sync(spark, folder, "synergy-after-sync")
    return reports.hero_synergy(matches, heroes, reports.DEFAULT_MIN_TOTAL)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the match and roster tables where absent; report their sizes."""
    return ensure_store_tables(_store(spark, folder, "ensure-tables"))


def hero_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored roster by the latest snapshot; the roster afterwards.

    An invalid snapshot is reported and leaves the roster as it was.
    """
    store = _store(spark, folder, "hero-refresh")
    try:
        refresh_heroes(store, roster.latest_snapshot(snapshots_in(spark, folder)))
    except KeyViolation as problem:
        log.warning("roster refresh failed: %s", problem)
    return store.read(HEROES, HERO_SCHEMA)


def hero_refresh_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a refresh from the broken snapshot 5; the roster is unchanged."""
    store = _store(spark, folder, "hero-refresh-invalid")
    try:
        refresh_heroes(store, roster.snapshot(snapshots_in(spark, folder), 5))
    except KeyViolation as problem:
        log.warning("roster refresh failed: %s", problem)
    else:
        log.warning("snapshot 5 had no key problem and replaced the roster")
    return store.read(HEROES, HERO_SCHEMA)


def hero_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every snapshot in order, skipping invalid ones; one row per snapshot."""
    store = _store(spark, folder, "hero-refresh-replay")
    outcomes = replay_snapshots(store, snapshots_in(spark, folder))
    return spark.createDataFrame(
        [(o.snapshot_id, o.accepted, o.heroes) for o in outcomes], "snapshot_id int, accepted boolean, heroes long"
    )


def load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, roster refresh, match load; the two tables' sizes afterwards."""
    store = _store(spark, folder, "load-run")
    run_loader(store, snapshots_in(spark, folder), responses_in(spark, folder))
    return table_sizes(store)


def report_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name win rates on the refreshed roster after a full loader run."""
    store = _store(spark, folder, "report-after-load")
    run_loader(store, snapshots_in(spark, folder), responses_in(spark, folder))
    return reports.hero_win_rate(store.read(MATCHES, MATCH_SCHEMA), store.read(HEROES, HERO_SCHEMA))


def daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The loader once for each day on which responses landed; what each run did."""
    return run_daily_loads(_store(spark, folder, "daily-loads"), snapshots_in(spark, folder), responses_in(spark, folder))


def match_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late matches and corrections from the feed into the stored matches; the table afterwards."""
    store = _store(spark, folder, "match-reconcile")
    reconcile(store, responses_in(spark, folder))
    return store.read(MATCHES, MATCH_SCHEMA)


# The landed feed.

def response_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed match rows of every usable response, with response and position."""
    return feed.response_rows(responses_in(spark, folder))


def response_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without a usable rows array, with the reason."""
    return feed.response_errors(responses_in(spark, folder))


def duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response ids landed more than once and whether the copies are identical."""
    return feed.duplicate_responses(responses_in(spark, folder))


def qualifying_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of the lobby type and game mode the loader keeps."""
    return feed.qualifying_rows(feed.response_rows(responses_in(spark, folder))).select(
        "response_id", "position", "match_id", "radiant_win", "radiant_team", "dire_team"
    )


def feed_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null, repeated and already stored keys among qualifying feed rows."""
    return feedchecks.feed_key_violations(responses_in(spark, folder), matches_in(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What kinds of value each field of the feed's matches holds."""
    return feedchecks.feed_field_profile(responses_in(spark, folder))


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that restate a stored match with different values."""
    return feedchecks.feed_corrections(responses_in(spark, folder), matches_in(spark, folder))


def feed_page(spark: SparkSession, folder: str) -> DataFrame:
    """The next page the loader would fetch: 100,000 smallest new keys."""
    return feedchecks.feed_page(responses_in(spark, folder), matches_in(spark, folder))


def feed_paging(spark: SparkSession, folder: str) -> DataFrame:
    """Successive keyset pages over the feed from the stored maximum."""
    return feedchecks.feed_paging(
        responses_in(spark, folder), matches_in(spark, folder), partitions=spark.sparkContext.defaultParallelism
    )


def match_sync_paged(spark: SparkSession, folder: str) -> DataFrame:
    """The catch-up loop, page by page; the stored table afterwards."""
    store = _store(spark, folder, "match-sync-paged")
    try:
        feedchecks.paged_sync(store, responses_in(spark, folder), scratch_dir(spark, "paged-feed"))
    except KeyViolation as problem:
        log.warning("paged load stopped: %s", problem)
    return store.read(MATCHES, MATCH_SCHEMA)
