"""Checks on the stored match table: keys, cursor, team shapes, unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.teams import members
from matchlens.operators.bounded import ROSTER_LIMIT, collect_if_small
from matchlens.operators.roster import key_problems
from matchlens.operators.stats import id_match_counts


def key_violations(rows: DataFrame, key: str) -> DataFrame:
    """``(key, reason, rows)``: a ``'null'`` row if some keys are null, and a
    ``'repeated'`` row per key held by more than one row."""
    return key_problems(rows, key).select(key, "reason", "rows")


def batch_key_violations(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``(key, reason, rows)`` for the problems that would make appending
    ``batch`` to ``stored`` break the key: ``'null'`` keys, keys ``'repeated'``
    within the batch, and keys already ``'stored'``.  ``rows`` counts the
    batch rows with that key.

    The batch is counted per key first, once for all three checks (calling this
    runs that job); the stored table is only scanned on
    its key column and semi-joined onto the batch's keys, so the small side
    is the build side.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    nulls = counts.where(F.col(key).isNull()).select(key, F.lit("null").alias("reason"), "rows")
    repeated = counts.where(F.col(key).isNotNull() & (F.col("rows") > 1)).select(
        key, F.lit("repeated").alias("reason"), "rows"
    )
    present = counts.where(F.col(key).isNotNull())
    hits = stored.select(key).join(present.select(key), key, "left_semi")
    already = present.join(hits, key, "left_semi").select(key, F.lit("stored").alias("reason"), "rows")
    return nulls.unionByName(repeated).unionByName(already)


def high_water_mark(matches: DataFrame) -> DataFrame:
    """One row, ``max_match_id``: the largest stored key, 0 when empty."""
    return matches.agg(F.coalesce(F.max("match_id"), F.lit(0).cast("long")).alias("max_match_id"))


def unknown_hero_ids(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id, matches)`` for team ids missing from the roster.

    Counts are aggregated per id first, so the anti-join sees one row per id.
    """
    return id_match_counts(matches).join(heroes.select("id"), "id", "left_anti").select("id", "matches")


def _shape_flags(matches: DataFrame) -> DataFrame:
    r, d = F.col("radiant_team"), F.col("dire_team")
    mr, md = members(r), members(d)

    def has_null(team):
        return F.coalesce(F.size(team) != F.size(F.array_compact(team)), F.lit(False))

    def repeats(team):
        present = F.array_compact(team)
        return F.coalesce(F.size(present) != F.size(F.array_distinct(present)), F.lit(False))

    def odd(team):
        return F.coalesce(F.size(team) != F.lit(5), F.lit(False)) & team.isNotNull()

    return matches.select(
        "match_id",
        (r.isNull() | d.isNull()).alias("null_team"),
        (has_null(r) | has_null(d)).alias("null_element"),
        (repeats(r) | repeats(d)).alias("repeated_id"),
        (F.size(F.array_intersect(mr, md)) > 0).alias("both_sides"),
        F.array_union(mr, md).alias("_ids"),
        (odd(r) | odd(d)).alias("odd_size"),
    )


FLAGS = ["null_team", "null_element", "repeated_id", "both_sides", "unknown_id", "odd_size"]


def team_anomalies(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Matches whose teams are null, hold nulls, repeat or share an id, hold an
    id the roster lacks, or do not have five entries.

    With a roster of checked size the known ids are inlined as an array and
    each match is tested on its own, without a shuffle.  A larger roster goes
    through an explode, a join and a per-match aggregate instead.
    """
    flags = _shape_flags(matches)
    rows = collect_if_small(heroes.where(F.col("id").isNotNull()).select("id").distinct(), ROSTER_LIMIT)
    if rows is not None:
        known = F.array(*[F.lit(r["id"]) for r in rows]).cast("array<int>") if rows else F.array().cast("array<int>")
        flagged = flags.withColumn("unknown_id", F.size(F.array_except("_ids", known)) > 0)
    else:
        ids = heroes.select(F.col("id").alias("_id"), F.lit(True).alias("_known")).distinct()
        unknown = (
            flags.select("match_id", F.explode("_ids").alias("_id"))
            .join(ids, "_id", "left")
            .where(F.col("_known").isNull())
            .select("match_id")
            .distinct()
            .withColumn("unknown_id", F.lit(True))
        )
        flagged = flags.join(unknown, "match_id", "left").withColumn(
            "unknown_id", F.coalesce(F.col("unknown_id"), F.lit(False))
        )
    any_flag = F.lit(False)
    for f in FLAGS:
        any_flag = any_flag | F.col(f)
    return flagged.where(any_flag).select("match_id", *FLAGS)
