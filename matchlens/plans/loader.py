"""The loader's table work: create tables, refresh the roster, run a load.

The roster refresh validates the snapshot's keys on the rows as written before
publishing them, so readers see either the old roster or the new one, never an
empty or partial one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.roster import key_problems, snapshot
from matchlens.plans.sync import MATCHES, SYNC_LOG, SyncResult, plan_sync, store_cursor, sync
from matchlens.schemas import HERO_COLUMNS, HERO_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA, SYNC_LOG_SCHEMA
from matchlens.sources.store import KeyViolation, TableStore

HEROES = "heroes"

DECLARED = {MATCHES: MATCH_SCHEMA, HEROES: HERO_SCHEMA}


def ensure_tables(store: TableStore) -> DataFrame:
    """Create the match and roster tables empty where absent.

    Returns ``(table, row_count, columns)`` for both tables afterwards.
    """
    for name, schema in DECLARED.items():
        store.ensure(name, schema)
    spark = store.spark
    rows = []
    for name, schema in DECLARED.items():
        count = store.read(name, schema).count()
        rows.append((name, count, len(schema.fields)))
    return spark.createDataFrame(rows, "table string, row_count long, columns int")


def seed_store(spark: SparkSession, root: str, matches: DataFrame, heroes: DataFrame) -> TableStore:
    """A store at ``root`` whose tables start as copies of the given ones."""
    store = TableStore(spark, root)
    store.replace(MATCHES, matches.select(*[f.name for f in MATCH_SCHEMA.fields]))
    store.replace(HEROES, heroes.select(*HERO_COLUMNS))
    return store


def attach_store(spark: SparkSession, root: str, matches_path: str, heroes_path: str) -> TableStore:
    """A store at ``root`` that starts from the Parquet tables at the given
    paths, read in place: the match history is not copied, and the inputs
    are never written to.  New matches and rosters are committed in the
    store beside them."""
    return TableStore(spark, root, {MATCHES: matches_path, HEROES: heroes_path})


def _check_roster(staged: DataFrame) -> None:
    problems = key_problems(staged, "id").limit(3).collect()
    if problems:
        detail = ", ".join(f"{p['reason']} id {p['id']} ({p['rows']} rows)" for p in problems)
        raise KeyViolation(f"roster snapshot rejected: {detail}")


def refresh_heroes(store: TableStore, new_roster: DataFrame) -> None:
    """Replace the stored roster by ``new_roster``, all or nothing.

    Raises :class:`KeyViolation` if the snapshot has a null id or an id in
    two rows; the stored roster is then unchanged.
    """
    store.replace(HEROES, new_roster.select(*HERO_COLUMNS), check=_check_roster)


@dataclass
class RefreshOutcome:
    snapshot_id: int
    accepted: bool
    heroes: int


def replay_snapshots(store: TableStore, snapshots: DataFrame) -> list[RefreshOutcome]:
    """Apply every snapshot in ascending ``snapshot_id``, skipping invalid ones.

    Validity of all snapshots is decided in one grouped pass; only accepted
    snapshots are written.
    """
    ids = [r[0] for r in snapshots.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    bad = {r[0] for r in key_problems(snapshots, "id", ["snapshot_id"]).select("snapshot_id").distinct().collect()}
    sizes = dict(snapshots.groupBy("snapshot_id").count().collect())
    outcomes = []
    current = store.read(HEROES, HERO_SCHEMA).count()
    for sid in ids:
        if sid in bad:
            outcomes.append(RefreshOutcome(sid, False, current))
            continue
        refresh_heroes(store, snapshot(snapshots, sid))
        current = sizes[sid]
        outcomes.append(RefreshOutcome(sid, True, current))
    return outcomes


@dataclass
class LoadRun:
    roster_refreshed: bool
    sync: SyncResult


def load_run(store: TableStore, snapshots: DataFrame, responses: DataFrame) -> LoadRun:
    """The loader's entry point: tables, roster refresh, then the match load.

    A rejected roster keeps the old one and the match load still runs.
    """
    for name, schema in DECLARED.items():
        store.ensure(name, schema)
    latest = snapshots.agg(F.max("snapshot_id")).first()[0]
    refreshed = False
    if latest is not None:
        try:
            refresh_heroes(store, snapshot(snapshots, latest))
            refreshed = True
        except KeyViolation:
            refreshed = False
    return LoadRun(refreshed, sync(store, responses))


def utc_day(moment: Column) -> Column:
    """Days from 1970-01-01 to a timestamp, in UTC whatever the session's time zone."""
    return F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")


def _rosters_by_day(store: TableStore, snapshots: DataFrame, days: list[int]) -> list[tuple[int | None, int]]:
    """For each day the snapshot that becomes the roster, if any, and the roster's size afterwards."""
    fetched = snapshots.groupBy("snapshot_id").agg(utc_day(F.min("fetched_at")).alias("day"), F.count(F.lit(1)).alias("heroes")).orderBy("snapshot_id").collect()
    invalid = {r[0] for r in key_problems(snapshots, "id", ["snapshot_id"]).select("snapshot_id").distinct().collect()}
    size, found = store.read(HEROES, HERO_SCHEMA).count(), []
    for day in days:
        latest = max((r for r in fetched if r.day <= day), key=lambda r: r.snapshot_id, default=None)
        accepted = latest is not None and latest.snapshot_id not in invalid
        size = latest.heroes if accepted else size
        found.append((latest.snapshot_id if accepted else None, size))
    return found


def daily_loads(store: TableStore, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """One loader run for each day on which responses landed (UTC), each from the tables that the run before left.

    A day's run first takes the latest roster snapshot fetched by then, unless
    its keys are invalid, and then loads the day's responses.  Returns, per day,
    ``run_date``, ``heroes`` (roster rows afterwards), ``cursor`` (before the
    run), ``loaded`` and ``matches`` (stored afterwards).

    Responses are taken in landing order in any case, so one pass over all of
    them plans every run; each run is then published as a load of its own.  If
    the job stops before, none is.
    """
    for name, schema in {**DECLARED, SYNC_LOG: SYNC_LOG_SCHEMA}.items():
        store.ensure(name, schema)
    fresh = responses.join(store.read(SYNC_LOG, SYNC_LOG_SCHEMA).select("response_id"), "response_id", "left_anti")
    matches = store.read(MATCHES, MATCH_SCHEMA).count()
    plan = plan_sync(fresh, store_cursor(store))
    log = plan.log().withColumn("day", utc_day(F.col("landed_at"))).checkpoint(eager=True)
    runs = log.groupBy("day").agg(F.min("cursor").alias("cursor"), F.sum("loaded").alias("loaded")).orderBy("day").collect()
    rosters = _rosters_by_day(store, snapshots, [r.day for r in runs])

    taken = store.spark.createDataFrame([(r.day, s) for r, (s, _) in zip(runs, rosters, strict=True) if s is not None], "day int, snapshot_id int")
    new = plan.new_rows().join(log.select("response_id", "day"), "response_id")
    store.publish_series({
        HEROES: snapshots.join(F.broadcast(taken), "snapshot_id").select("day", *HERO_COLUMNS),
        MATCHES: new.select("day", *MATCH_COLUMNS),
        SYNC_LOG: log,
    }, "day", whole=[HEROES])
    report = []
    for run, (_, heroes) in zip(runs, rosters, strict=True):
        matches += run.loaded
        report.append((date(1970, 1, 1) + timedelta(run.day), heroes, run.cursor, run.loaded, matches))
    return store.spark.createDataFrame(report, "run_date date, heroes long, cursor long, loaded long, matches long")


def table_sizes(store: TableStore) -> DataFrame:
    """``(table, row_count)`` for the roster and the match table."""
    rows = [(name, store.read(name, schema).count()) for name, schema in ((HEROES, HERO_SCHEMA), (MATCHES, MATCH_SCHEMA))]
    return store.spark.createDataFrame(rows, "table string, row_count long")


def sync_log(store: TableStore) -> DataFrame:
    """The store's per-response load record."""
    return store.read(SYNC_LOG, SYNC_LOG_SCHEMA)
