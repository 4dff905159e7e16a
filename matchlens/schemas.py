"""Declared schemas of the stored tables and of the landed feed.

Nothing in the library infers a schema: every read binds columns by name to
one of these types, so a file with unexpected types fails loudly instead of
silently changing the meaning of a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HERO_IDS = ArrayType(IntegerType(), containsNull=True)

# One row per match; match_id is the primary key and the load cursor.
MATCH_SCHEMA = StructType(
    [
        StructField("match_id", LongType(), True),
        StructField("radiant_win", BooleanType(), True),
        StructField("start_time", IntegerType(), True),
        StructField("duration", IntegerType(), True),
        StructField("lobby_type", IntegerType(), True),
        StructField("game_mode", IntegerType(), True),
        StructField("avg_rank_tier", DoubleType(), True),
        StructField("num_rank_tier", IntegerType(), True),
        StructField("radiant_team", HERO_IDS, True),
        StructField("dire_team", HERO_IDS, True),
    ]
)
MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]
MATCH_VALUE_COLUMNS = MATCH_COLUMNS[1:]

# One row per hero; id is the primary key, localized_name the report label.
HERO_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("name", StringType(), True),
        StructField("localized_name", StringType(), True),
        StructField("primary_attr", StringType(), True),
        StructField("attack_type", StringType(), True),
    ]
)
HERO_COLUMNS = [f.name for f in HERO_SCHEMA.fields]

# Whole roster responses as fetched, one snapshot per snapshot_id.
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
    + HERO_SCHEMA.fields
)

# Landed feed responses: the raw JSON body plus landing metadata.
RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("after_id", LongType(), True),
        StructField("page_size", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

# How one element of a response's ``rows`` array is first read: every scalar
# as text, so that a quoted integer or an unreadable value is seen and typed
# by the library instead of being turned into null by the JSON reader.
RAW_MATCH_SCHEMA = StructType(
    [StructField(f.name, StringType(), True) for f in MATCH_SCHEMA.fields[:8]]
    + [
        StructField("radiant_team", ArrayType(StringType(), True), True),
        StructField("dire_team", ArrayType(StringType(), True), True),
    ]
)

# The response envelope: only ``rows`` carries data.  ``rows`` is read as text
# first so that a body whose ``rows`` is not an array can be told apart from
# one without ``rows``.
ENVELOPE_SCHEMA = StructType([StructField("rows", StringType(), True)])

# Record of what the incremental load did with each response.
SYNC_LOG_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("cursor", LongType(), True),
        StructField("matches", LongType(), True),
        StructField("loaded", LongType(), True),
        StructField("status", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)

# Report columns, shared by the several forms of each report.
NAME_COUNT_COLUMNS = ["localized_name", "Count"]
NAME_RATE_COLUMNS = ["localized_name", "Wins", "Losses", "Total", "Win_Rate"]
SYNERGY_RATE_COLUMNS = [
    "pair_win_rate",
    "hero1_win_rate",
    "hero2_win_rate",
    "expected_win_rate",
    "synergy",
    "total",
]
