"""Groups of three and more heroes that often play on one team.

A group can't be frequent unless its parts are, so groups grow by one hero at a
time and only from frequent ones.  Every frequent group takes up a fixed share
of the matches, which bounds how many there can be, however many matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.rates import win_percent
from matchlens.functions.teams import members, winners
from matchlens.operators.bounded import roster_side
from matchlens.operators.stats import hero_rates_by_id, outcome_counts


def frequent_groups(matches: DataFrame, heroes: DataFrame, one_in: int = 1_000, smallest: int = 3) -> DataFrame:
    """``(members, size, total, win_rate, expected_win_rate, synergy)`` of groups of at least ``smallest`` known heroes.

    A group is listed if more than one in ``one_in`` of all matches have it on
    one team; further teammates don't matter.  It counts once per match and wins
    if its smallest id does.  ``expected_win_rate`` is the mean of its members'
    own rates, and ``synergy`` how far the group lies above it.
    """
    least = matches.count() / one_in
    r, d = members("radiant_team"), members("dire_team")
    teams = matches.select(winners("radiant_win", r, d).alias("winners"), F.array_intersect(r, d).alias("shared"), F.posexplode(F.array(r, d)).alias("side", "team"))
    # A group is its start, by number, and its last hero; so rows stay small.  One together on both sides is counted for the radiant one.
    grown = teams.select("shared", "team", F.lit(0).cast("long").alias("start"), (F.col("side") == 1).alias("again"), F.explode("team").alias("next"), F.array_contains("winners", F.col("next")).alias("win"))
    known, levels = heroes.select(F.col("id").alias("next")), []
    starts = heroes.sparkSession.createDataFrame([(0, [])], "number long, before array<int>")
    while True:
        grown = grown.join(roster_side(known), "next", "left_semi").withColumn("again", F.col("again") & F.array_contains("shared", F.col("next")))
        counts = outcome_counts(grown.where("not again"), "start", "next").where(F.col("total") > least)
        numbered = counts.withColumn("number", F.monotonically_increasing_id()).join(roster_side(starts.withColumnRenamed("number", "start")), "start")
        frequent = numbered.select("start", "next", "number", F.concat("before", F.array("next")).alias("group"), "wins", "total").checkpoint(eager=True)
        if frequent.isEmpty():
            break
        levels.append(frequent.select("group", "wins", "total"))
        if len(levels) == 1:
            known = frequent.select("next")
        starts = frequent.select("number", F.col("group").alias("before"))
        kept = grown.join(roster_side(frequent.select("start", "next", "number")), ["start", "next"])
        longer = kept.select("shared", "team", F.col("number").alias("start"), "again", F.col("next").alias("last"), "win", F.explode("team").alias("next"))
        grown = longer.where("next > last").drop("last")

    schema = "group array<int>, wins long, total long"
    listed = reduce(DataFrame.unionByName, levels[smallest - 1 :], heroes.sparkSession.createDataFrame([], schema))
    rates = roster_side(hero_rates_by_id(matches, heroes).withColumnRenamed("win_rate", "rate"))
    expected = listed.select("group", "wins", "total", F.explode("group").alias("id")).join(rates, "id").groupBy("group", "wins", "total").agg(F.avg("rate").alias("expected_win_rate"))
    rated = expected.withColumn("win_rate", win_percent("wins", "total"))
    synergy = F.round(F.col("win_rate") - F.col("expected_win_rate"), 6).alias("synergy")
    return rated.select(F.array_join("group", ",").alias("members"), F.size("group").alias("size"), "total", "win_rate", "expected_win_rate", synergy)
