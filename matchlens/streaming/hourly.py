"""Win rate per hero and hour of play, kept while the feed streams in.

The stream's state holds one row per match: the first the feed gave for it.
Each batch stores the matches that are new or whose first row changed, and the
report is counted from these.  An hour closes a week after its end; rows that
land later are ignored, and its matches leave the state soon after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlens.functions.rates import win_percent
from matchlens.operators.appearances import member_outcomes
from matchlens.operators.bounded import roster_side
from matchlens.operators.stats import outcome_counts
from matchlens.schemas import RESPONSE_SCHEMA
from matchlens.sources.feed import DEFAULT_GAME_MODE, DEFAULT_LOBBY_TYPE, qualifies, sound_responses, typed_elements
from matchlens.sources.store import TableStore
from matchlens.streaming.batches import run_batches

FIRST_ROWS = "hourly_matches"
FIRST_SCHEMA = "hour long, match_id long, first struct<landed: long, response_id: long, position: int, radiant_win: boolean, radiant_team: array<int>, dire_team: array<int>>"
HOUR = 3_600
OPEN_HOURS = 7 * 24
# How much out of landing order responses may reach the stream.
DISORDER_HOURS = 24


def first_rows(responses: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE, game_mode: int = DEFAULT_GAME_MODE) -> DataFrame:
    """``(hour, match_id, first)``: the first row of each match in each hour (seconds since 1970), of a stream or a table."""
    rows = typed_elements(sound_responses(responses)).where(qualifies(lobby_type, game_mode) & F.col("match_id").isNotNull() & F.col("start_time").isNotNull())
    landed, hour = F.unix_micros("landed_at"), F.floor(F.col("start_time") / HOUR) * HOUR
    rows = rows.withColumns({"landed": landed, "hour": hour}).where(F.col("landed") < (F.col("hour") + (1 + OPEN_HOURS) * HOUR) * 1_000_000)
    # A start after the landing must not close the hours before it.
    seen = F.timestamp_seconds(F.least("hour", F.floor(F.col("landed") / (HOUR * 1_000_000)) * HOUR))
    timed = rows.withColumn("seen", seen).withWatermark("seen", f"{1 + OPEN_HOURS + DISORDER_HOURS} hours")
    first = F.min(F.struct("landed", "response_id", "position", "radiant_win", "radiant_team", "dire_team")).alias("first")
    return timed.groupBy("seen", "hour", "match_id").agg(first).select("hour", "match_id", "first")


def stream_hours(spark: SparkSession, landing: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Take in the responses that have landed in ``landing``, then stop.

    Restarted with the same ``checkpoint`` it goes on where it stopped; a batch
    that is repeated after a crash isn't stored twice.
    """
    responses = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
    return run_batches(first_rows(responses), checkpoint, lambda batch, tag: store.publish({FIRST_ROWS: batch}, tag), mode="update")


def hourly_win_rate(store: TableStore, heroes: DataFrame) -> DataFrame:
    """``(hour, id, wins, total, win_rate)`` for each known hero that played in an hour, from what the stream has stored."""
    matches = store.read(FIRST_ROWS, FIRST_SCHEMA).groupBy("hour", "match_id").agg(F.min("first").alias("first"))
    hours = matches.select(F.col("hour").alias("match_id"), "first.radiant_win", "first.radiant_team", "first.dire_team")
    counts = outcome_counts(member_outcomes(hours).withColumnRenamed("match_id", "hour"), "hour", "id")
    known = counts.join(roster_side(heroes.select("id")), "id", "left_semi")
    return known.select(F.timestamp_seconds("hour").alias("hour"), "id", "wins", "total", win_percent("wins", "total").alias("win_rate"))
