"""Bridges from matches to heroes and to teammate pairs.

A match row carries its teams as arrays; there is no bridge table.  These
operators derive the bridge with ``explode`` over set-normalised teams, which
is a per-row generator: no shuffle, no nested-loop join, and the work per match
is bounded by the size of its teams.  Joins against the roster are equi-joins
on the hero id, which Spark broadcasts when the roster is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.teams import contains, members, winners
from matchlens.operators.bounded import roster_side


def team_sets(matches: DataFrame) -> DataFrame:
    """``match_id``, ``radiant_win`` and the two member sets ``r`` and ``d``."""
    return matches.select(
        "match_id",
        "radiant_win",
        members("radiant_team").alias("r"),
        members("dire_team").alias("d"),
    )


def member_ids(matches: DataFrame) -> DataFrame:
    """One row per match and id on either team, known to the roster or not."""
    t = team_sets(matches)
    return t.select("match_id", F.explode(F.array_union("r", "d")).alias("id"))


def member_outcomes(matches: DataFrame) -> DataFrame:
    """``member_ids`` plus ``win``: the id is on the side that won.

    A null result is a loss for everyone; an id on both sides wins whenever
    the result is known.
    """
    t = team_sets(matches).select(
        "match_id", F.array_union("r", "d").alias("ids"), winners("radiant_win", "r", "d").alias("w")
    )
    return t.select("match_id", "w", F.explode("ids").alias("id")).select(
        "match_id", "id", F.array_contains("w", F.col("id")).alias("win")
    )


def _side_pairs(matches: DataFrame, diagonal: bool) -> DataFrame:
    sides = team_sets(matches).select(
        "match_id",
        winners("radiant_win", "r", "d").alias("w"),
        "r",
        F.posexplode(F.array("r", "d")).alias("side", "team"),
    )
    firsts = sides.select("match_id", "w", "r", "side", "team", F.explode("team").alias("id1"))
    ordered = (F.col("id1") <= F.col("id2")) if diagonal else (F.col("id1") < F.col("id2"))
    pairs = firsts.select("match_id", "w", "r", "side", "id1", F.explode("team").alias("id2")).where(ordered)
    fresh = (F.col("side") == 0) | ~(F.array_contains("r", F.col("id1")) & F.array_contains("r", F.col("id2")))
    return pairs.where(fresh).select("match_id", "id1", "id2", F.array_contains("w", F.col("id1")).alias("win"))


def pair_outcomes(matches: DataFrame) -> DataFrame:
    """One row per match and teammate pair ``id1 < id2``, with ``win``.

    Each side's member set is exploded twice and ``id1 < id2`` kept; a dire
    pair whose two members are also both radiant was already counted from the
    radiant side, so a pair together on both sides counts once and opponents
    never pair.  The pair's result is the result of ``id1``.  Generators and
    filters here compile into whole-stage code; the work per match is bounded
    by its team sizes.
    """
    return _side_pairs(matches, diagonal=False)


def team_outcomes(matches: DataFrame) -> DataFrame:
    """:func:`pair_outcomes` plus the diagonal ``id1 == id2``: one row per
    hero appearance, by the same rule (a hero on both sides once).

    One scan and one generator then feed both the per-hero and the per-pair
    counts of the synergy report.
    """
    return _side_pairs(matches, diagonal=True)


def opponent_outcomes(matches: DataFrame) -> DataFrame:
    """One row per match, hero and opponent: ``id`` played on one side only,
    ``opponent`` on the other side only; ``win`` is whether ``id``'s side won.

    A hero listed on both sides has no opponents in that match.  Each side
    is exploded against the other (at most team size squared rows per match).
    """
    t = team_sets(matches).select(
        "match_id",
        "radiant_win",
        F.array_except("r", "d").alias("ro"),
        F.array_except("d", "r").alias("do"),
    )
    sides = t.select(
        "match_id",
        F.explode(
            F.array(
                F.struct(F.col("ro").alias("mine"), F.col("do").alias("theirs"), F.col("radiant_win").alias("won")),
                F.struct(F.col("do").alias("mine"), F.col("ro").alias("theirs"), (~F.col("radiant_win")).alias("won")),
            )
        ).alias("s"),
    )
    mine = sides.select("match_id", F.col("s.theirs").alias("theirs"), F.col("s.won").alias("won"),
                        F.explode("s.mine").alias("id"))
    return mine.select("match_id", "id", F.explode("theirs").alias("opponent"),
                       F.coalesce(F.col("won"), F.lit(False)).alias("win"))


def _label(win: str = "win"):
    return F.when(F.col(win), F.lit("Win")).otherwise(F.lit("Loss"))


def hero_appearances(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(match_id, id, localized_name)``: one row per known hero in a match."""
    return member_ids(matches).join(roster_side(heroes.select("id", "localized_name")), "id").select(
        "match_id", "id", "localized_name"
    )


def hero_results(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Each hero appearance labelled ``Win`` or ``Loss``."""
    return member_outcomes(matches).join(roster_side(heroes.select("id", "localized_name")), "id").select(
        "match_id", "id", "localized_name", _label().alias("result")
    )


def _known_pairs(pairs: DataFrame, heroes: DataFrame) -> DataFrame:
    ids = roster_side(heroes.select("id"))
    return pairs.join(ids.withColumnRenamed("id", "id1"), "id1", "left_semi").join(
        ids.withColumnRenamed("id", "id2"), "id2", "left_semi"
    )


def pair_appearances(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(match_id, id1, id2)``: teammate pairs of known heroes, smaller id first."""
    return _known_pairs(pair_outcomes(matches), heroes).select("match_id", "id1", "id2")


def pair_results(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Each teammate pair's match labelled by the result of its smaller id."""
    return _known_pairs(pair_outcomes(matches), heroes).select(
        "match_id", "id1", "id2", _label().alias("result")
    )


def matches_with_hero(matches: DataFrame, hero_id: int) -> DataFrame:
    """Matches in which ``hero_id`` played, its side(s) and whether it won.

    Works on the raw teams; the roster is not consulted.
    """
    on_r = contains("radiant_team", F.lit(hero_id))
    on_d = contains("dire_team", F.lit(hero_id))
    won = (F.coalesce(F.col("radiant_win"), F.lit(False)) & on_r) | (
        F.coalesce(~F.col("radiant_win"), F.lit(False)) & on_d
    )
    return (
        matches.select("match_id", on_r.alias("on_radiant"), on_d.alias("on_dire"), won.alias("won"))
        .where(F.col("on_radiant") | F.col("on_dire"))
    )
