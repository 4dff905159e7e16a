"""Bring the stored matches up to date with everything the feed ever said.

The incremental load only looks ahead: it passes over late matches and ignores
corrections.  Reconciling takes all landed responses again and lets the last
one that mentions a match decide about it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.storage import discard, written
from matchlens.operators.bounded import at_most
from matchlens.plans.sync import MATCHES
from matchlens.schemas import MATCH_COLUMNS, MATCH_SCHEMA
from matchlens.sources.feed import DEFAULT_GAME_MODE, DEFAULT_LOBBY_TYPE, exploded, parsed_responses, qualifies, sound_rows
from matchlens.sources.store import TableStore

SET_ASIDE, UNUSABLE = "conflicting_rows", "unusable_responses"
# Keys that may be sent to every task, 8 bytes each.
MOST_KEYS = 1_000_000


def last_said(rows: DataFrame) -> DataFrame:
    """For each match of the feed the response that landed last with it, and whether its rows there ``agree``; ``row`` is one of them."""
    # Dealt by match, rows move once for both groupings.
    dealt = rows.select("landed_at", "response_id", *MATCH_COLUMNS).repartition("match_id")
    row = F.struct(*MATCH_COLUMNS)
    per_response = dealt.groupBy("match_id", "landed_at", "response_id").agg(F.min(row).alias("row"), F.max(row).alias("other"))
    last = per_response.groupBy("match_id").agg(F.max(F.struct("landed_at", "response_id", "row", "other")).alias("last"))
    return last.select("match_id", "last.response_id", "last.row", F.col("last.row").eqNullSafe(F.col("last.other")).alias("agree"))


def _merged(stored: DataFrame, agreed: DataFrame) -> DataFrame:
    """Stored matches with what the feed says of them, and new ones: the match as ``now``, and whether it ``differs`` from the stored one.

    Each stored match moves once.
    """
    before = stored.select("match_id", F.struct(*MATCH_COLUMNS).alias("before"))
    said = agreed.select("match_id", "row")
    both = before.join(said, "match_id", "full_outer")
    return both.select(F.coalesce("row", "before").alias("now"), (F.col("row").isNotNull() & ~F.col("row").eqNullSafe(F.col("before"))).alias("differs"))


def reconcile(store: TableStore, responses: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE, game_mode: int = DEFAULT_GAME_MODE) -> int:
    """Merge all landed ``responses`` into the stored matches in one load; returns how many matches were added or changed.

    A match takes the qualifying row that its last response (by landing time,
    then id) gives for it, as a whole.  If that response gives several that
    differ, the stored match stays and the rows go to ``conflicting_rows``.  A
    response that can't be used is listed in ``unusable_responses`` with the
    reason: ``invalid``, ``no_rows`` or ``unreadable``.  Both tables are
    replaced by each run.  If nothing differs, the matches aren't written again,
    so a second run changes nothing.
    """
    store.ensure(MATCHES, MATCH_SCHEMA)
    feed = written(exploded(parsed_responses(responses)).drop("after_id", "page_size", "matches"), "feed")
    rows = sound_rows(feed).where(qualifies(lobby_type, game_mode) & F.col("match_id").isNotNull())
    said = written(last_said(rows), "said")
    stored = store.read(MATCHES, MATCH_SCHEMA)

    agreed = said.where("agree")
    few = at_most(agreed, MOST_KEYS)
    if few:
        keys = F.broadcast(agreed.select("match_id"))
        before = stored.join(keys, "match_id", "left_semi").select("match_id", F.struct(*MATCH_COLUMNS).alias("before"))
        changed = agreed.join(before, "match_id", "left").where(~F.col("row").eqNullSafe(F.col("before"))).select("row.*").checkpoint(eager=True)
        n = changed.count()
    else:
        merged = written(_merged(stored, agreed), "merged")
        n = merged.where("differs").count()

    conflicts = said.where("not agree").select("match_id", "response_id")
    reason = F.coalesce("reason", F.when(F.col("bad"), F.lit("unreadable")))
    changes = {
        SET_ASIDE: rows.join(conflicts, ["match_id", "response_id"], "left_semi").select("response_id", "landed_at", "position", *MATCH_COLUMNS),
        UNUSABLE: feed.select("response_id", "landed_at", reason.alias("reason")).where("reason is not null").distinct(),
    }
    if n and few:
        kept = stored.join(F.broadcast(changed.select("match_id")), "match_id", "left_anti")
        changes[MATCHES] = kept.select(*MATCH_COLUMNS).unionByName(changed)
    elif n:
        changes[MATCHES] = merged.select("now.*")
    store.publish(changes, whole=list(changes))
    discard(feed, said)
    if not few:
        discard(merged)
    return n
