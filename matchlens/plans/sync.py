"""The incremental match load: landed responses into the stored match table.

Semantics, per response in landing order (``landed_at``, then
``response_id``), each landed response once:

* a body without a ``rows`` array is rejected and changes nothing;
* the cursor is the largest stored ``match_id`` when the response is taken;
* the response's new rows are its qualifying matches (one lobby type and game
  mode) with a key above the cursor, so null, late and already stored keys are
  never loaded;
* if two new rows share a key, or a value cannot be read as its type, the
  response loads nothing; otherwise all its new rows are appended.

Plan: parse each response once and explode its elements (map-side, whole-stage
code), summarise each response with two aggregates over key columns only, run
the cursor as a parallel scan over the summaries
(:mod:`matchlens.operators.cursor`), then join each element to its response's
outcome and keep the qualifying keys above that response's own cursor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.cursor import ALWAYS, LOADED, NEVER, scan
from matchlens.schemas import MATCH_COLUMNS, MATCH_SCHEMA, SYNC_LOG_SCHEMA
from matchlens.sources.feed import DEFAULT_GAME_MODE, DEFAULT_LOBBY_TYPE, META_COLUMNS, exploded, parsed_responses, qualifies
from matchlens.sources.store import TableStore

MATCHES = "public_matches"
SYNC_LOG = "sync_log"


def response_steps(meta: DataFrame, elems: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE,
                   game_mode: int = DEFAULT_GAME_MODE) -> DataFrame:
    """One summary per response for the cursor scan.

    ``top`` is the largest qualifying key; ``guard`` the largest qualifying
    key given twice (``ALWAYS`` when a value is unreadable, ``NEVER`` when
    nothing blocks the response).  Both aggregates group by ``response_id``
    first and aggregate partially before their one exchange of small key
    columns.
    """
    per_key = elems.groupBy("response_id", "match_id").agg(
        F.count_if(qualifies(lobby_type, game_mode)).alias("_q"),
        F.bool_or("bad").alias("_bad"),
    )
    keyed = F.col("match_id").isNotNull()
    per_response = per_key.groupBy("response_id").agg(
        F.max(F.when(keyed & (F.col("_q") > 0), F.col("match_id"))).alias("top"),
        F.max(F.when(keyed & (F.col("_q") > 1), F.col("match_id"))).alias("_dup"),
        F.bool_or("_bad").alias("_bad"),
    )
    return meta.join(per_response, "response_id", "left").select(
        "response_id",
        "landed_at",
        F.col("reason").isNull().alias("usable"),
        "top",
        F.when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit(ALWAYS))
        .otherwise(F.coalesce(F.col("_dup"), F.lit(NEVER)))
        .cast("long")
        .alias("guard"),
        F.col("reason").alias("why"),
    )


def high_water_mark(matches: DataFrame) -> int:
    """The largest stored key, 0 for an empty table."""
    return int(matches.agg(F.coalesce(F.max("match_id"), F.lit(0).cast("long"))).first()[0])


def store_cursor(store: TableStore) -> int:
    """The load cursor of a store's match table, 0 if that is empty."""
    return store.top(MATCHES) or 0


@dataclass
class SyncPlan:
    """A planned load: per-response ``outcomes`` (with the ``cursor`` each
    saw) and the typed ``elements`` of every usable response."""

    meta: DataFrame
    elements: DataFrame
    outcomes: DataFrame
    lobby_type: int = DEFAULT_LOBBY_TYPE
    game_mode: int = DEFAULT_GAME_MODE

    def new_rows(self) -> DataFrame:
        """The match rows the load appends: qualifying rows of loaded
        responses with a key above their response's cursor."""
        loaded = self.outcomes.where(F.col("status") == F.lit(LOADED)).select("response_id", "cursor")
        return self.elements.join(loaded, "response_id").where(
            qualifies(self.lobby_type, self.game_mode) & (F.col("match_id") > F.col("cursor"))
        )

    def log(self) -> DataFrame:
        """One sync log row per response."""
        counts = self.new_rows().groupBy("response_id").agg(F.count(F.lit(1)).alias("_n"))
        return (
            self.meta.join(self.outcomes.withColumnRenamed("reason", "why"), "response_id")
            .join(counts, "response_id", "left")
            .select(
                "response_id",
                "landed_at",
                "cursor",
                "matches",
                F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("loaded"),
                "status",
                F.coalesce(F.col("reason"), F.col("why")).alias("reason"),
            )
        )


def plan_sync(responses: DataFrame, start: int, lobby_type: int = DEFAULT_LOBBY_TYPE,
              game_mode: int = DEFAULT_GAME_MODE) -> SyncPlan:
    """Parse ``responses`` once, run the cursor from ``start`` and return the
    plan.  The parsed elements are checkpointed so the rows that are checked
    are the rows that are written."""
    rows = exploded(parsed_responses(responses)).checkpoint(eager=True)
    # Each response has one row that is its first element or stands for none.
    meta = rows.where(F.coalesce("position", F.lit(0)) == 0).select(*META_COLUMNS)
    elems = rows.where(F.col("position").isNotNull()).drop(*META_COLUMNS[1:])
    outcomes = scan(response_steps(meta, elems, lobby_type, game_mode), start).checkpoint(eager=True)
    return SyncPlan(meta, elems, outcomes, lobby_type, game_mode)


@dataclass
class SyncResult:
    start: int
    plan: SyncPlan


def sync(store: TableStore, responses: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE,
         game_mode: int = DEFAULT_GAME_MODE, run_tag: str | None = None) -> SyncResult:
    """Load ``responses`` into the store's match table and log each one.

    Responses already in the store's sync log are skipped, so a rerun over
    the same responses adds nothing.  The new matches and the log entries are
    published together: a run that stops before has changed nothing, and the
    next one ends as if there had been no stop.  A ``run_tag`` published
    before is not written again.
    """
    store.ensure(MATCHES, MATCH_SCHEMA)
    store.ensure(SYNC_LOG, SYNC_LOG_SCHEMA)
    done = store.read(SYNC_LOG, SYNC_LOG_SCHEMA).select("response_id")
    fresh = responses.join(done, "response_id", "left_anti")
    start = store_cursor(store)
    plan = plan_sync(fresh, start, lobby_type, game_mode)
    store.publish({MATCHES: plan.new_rows().select(*MATCH_COLUMNS), SYNC_LOG: plan.log()}, run_tag)
    return SyncResult(start, plan)


def sync_rows(store: TableStore, rows: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE,
              game_mode: int = DEFAULT_GAME_MODE) -> int:
    """Append the qualifying ``rows`` above the stored maximum, all or nothing.

    The form of the load for a feed that is already a table of match rows.
    The batch's keys are checked on the staged copy (no null, none twice,
    none stored); a violation raises and writes nothing.  Returns the number
    of rows appended.
    """
    store.ensure(MATCHES, MATCH_SCHEMA)
    cursor = store_cursor(store)
    new = rows.where(qualifies(lobby_type, game_mode) & (F.col("match_id") > F.lit(cursor))).select(*MATCH_COLUMNS)
    staged = new.checkpoint(eager=True)
    count = staged.count()
    if count:
        store.append(MATCHES, staged, key="match_id")
    return count


def stored_among(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``match_id`` values of ``keys`` that ``stored`` holds.

    Written as a semi-join of the stored table *onto* the keys, so the small
    key set is the build side and the stored table is only scanned.
    """
    return stored.select("match_id").join(keys.select("match_id").distinct(), "match_id", "left_semi")


def late_rows(plan: SyncPlan, stored_after: DataFrame) -> DataFrame:
    """Qualifying rows of usable responses whose key was at or below the
    cursor their response saw and that never reached the table.

    Columns ``(response_id, position, match_id, cursor)``.  The table after
    the run contains the table before it, so one check covers both.
    """
    late = (
        plan.elements.where(qualifies(plan.lobby_type, plan.game_mode) & F.col("match_id").isNotNull())
        .join(plan.outcomes.select("response_id", "cursor"), "response_id")
        .where(F.col("match_id") <= F.col("cursor"))
        .select("response_id", "position", "match_id", "cursor")
    )
    return late.join(stored_among(stored_after, late), "match_id", "left_anti").select(
        "response_id", "position", "match_id", "cursor"
    )
