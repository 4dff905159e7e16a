"""Counts, rates and the synergy assembly.

Every aggregate runs *before* the roster is joined: the explode feeds a hash
aggregate whose partial (map-side) step collapses each task's rows to one row
per hero id or per pair, so a hero that sits in most matches costs nothing
extra in the shuffle.  The roster join then works on at most one row per id or
pair, and name-level reports re-aggregate those few rows by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.rates import expected_rate, synergy, win_percent
from matchlens.operators.appearances import member_ids, member_outcomes, opponent_outcomes, pair_outcomes, team_outcomes


def _names(heroes: DataFrame) -> DataFrame:
    return heroes.select("id", "localized_name")


def count_by(rows: DataFrame, *keys: str, name: str = "total") -> DataFrame:
    """``(keys..., total)``: rows per group."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def outcome_counts(rows: DataFrame, *keys: str, win: str = "win") -> DataFrame:
    """``(keys..., wins, total)`` in one pass; losses are ``total - wins``."""
    return rows.groupBy(*keys).agg(F.count_if(F.col(win)).alias("wins"), F.count(F.lit(1)).alias("total"))


def id_match_counts(matches: DataFrame) -> DataFrame:
    """``(id, matches)`` for every id on a team, known to the roster or not."""
    return count_by(member_ids(matches), "id", name="matches")


def hero_match_count_by_id(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id, localized_name, matches)`` per known hero that played."""
    return id_match_counts(matches).join(_names(heroes), "id").select("id", "localized_name", "matches")


def hero_match_count(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(localized_name, Count)``: appearances per display name.

    Ids sharing a name add up; names are compared exactly.
    """
    return (
        hero_match_count_by_id(matches, heroes)
        .groupBy("localized_name")
        .agg(F.sum("matches").alias("Count"))
    )


def id_outcome_counts(matches: DataFrame) -> DataFrame:
    """``(id, wins, total)`` for every id on a team, known or not."""
    return outcome_counts(member_outcomes(matches), "id")


def hero_outcome_counts(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id, localized_name, wins, losses, total)`` per known hero that played."""
    return id_outcome_counts(matches).join(_names(heroes), "id").select(
        "id",
        "localized_name",
        "wins",
        (F.col("total") - F.col("wins")).alias("losses"),
        "total",
    )


def hero_rates_by_id(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id, win_rate)``: rounded win percentage per known hero id."""
    return hero_outcome_counts(matches, heroes).select("id", win_percent("wins", "total").alias("win_rate"))


def hero_win_rate(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(localized_name, Wins, Losses, Total, Win_Rate)``, best first.

    Counts are summed per name before the rate is taken, so ids sharing a
    name merge.  Ties in ``Win_Rate`` are broken by name.
    """
    by_name = (
        hero_outcome_counts(matches, heroes)
        .groupBy("localized_name")
        .agg(F.sum("wins").alias("Wins"), F.sum("losses").alias("Losses"), F.sum("total").alias("Total"))
    )
    return by_name.select(
        "localized_name", "Wins", "Losses", "Total", win_percent("Wins", "Total").alias("Win_Rate")
    ).orderBy(F.desc("Win_Rate"), F.asc("localized_name"))


def pair_outcome_counts(matches: DataFrame) -> DataFrame:
    """``(id1, id2, wins, total)`` for every teammate pair, known or not."""
    return outcome_counts(pair_outcomes(matches), "id1", "id2")


def known_pairs(pairs: DataFrame, heroes: DataFrame) -> DataFrame:
    """Keep pairs whose two ids are both in the roster."""
    ids = heroes.select("id")
    return pairs.join(ids.withColumnRenamed("id", "id1"), "id1", "left_semi").join(
        ids.withColumnRenamed("id", "id2"), "id2", "left_semi"
    )


def pair_match_count(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id1, id2, total)``: matches each known pair played on one team."""
    return known_pairs(pair_outcome_counts(matches), heroes).select("id1", "id2", "total")


def pair_rates(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id1, id2, win_rate, total)`` for every known teammate pair."""
    return known_pairs(pair_outcome_counts(matches), heroes).select(
        "id1", "id2", win_percent("wins", "total").alias("win_rate"), "total"
    )


def min_support(pairs: DataFrame, min_total: int) -> DataFrame:
    """Pairs with strictly more than ``min_total`` matches."""
    return pairs.where(F.col("total") > F.lit(min_total))


def pairs_above_threshold(matches: DataFrame, heroes: DataFrame, min_total: int = 10_000) -> DataFrame:
    """``(id1, id2, total)`` of known pairs with more than ``min_total`` matches."""
    return min_support(pair_match_count(matches, heroes), min_total)


def hero_match_count_from_counts(id_counts: DataFrame, heroes: DataFrame) -> DataFrame:
    """``hero_match_count`` from per-id ``(id, total)`` partial counts, which
    may hold several rows per id (one per increment)."""
    per_id = id_counts.groupBy("id").agg(F.sum("total").alias("total"))
    return per_id.join(_names(heroes), "id").groupBy("localized_name").agg(F.sum("total").alias("Count"))


def hero_win_rate_from_counts(id_counts: DataFrame, heroes: DataFrame) -> DataFrame:
    """``hero_win_rate`` from per-id ``(id, wins, total)`` partial counts.

    Rates come from the summed counts, never from averaged rates.
    """
    per_id = id_counts.groupBy("id").agg(F.sum("wins").alias("wins"), F.sum("total").alias("total"))
    by_name = per_id.join(_names(heroes), "id").groupBy("localized_name").agg(
        F.sum("wins").alias("Wins"), F.sum("total").alias("Total")
    )
    return by_name.select(
        "localized_name",
        "Wins",
        (F.col("Total") - F.col("Wins")).alias("Losses"),
        "Total",
        win_percent("Wins", "Total").alias("Win_Rate"),
    ).orderBy(F.desc("Win_Rate"), F.asc("localized_name"))


def synergy_from_counts(id_counts: DataFrame, pair_counts: DataFrame, heroes: DataFrame,
                        min_total: int) -> DataFrame:
    """Synergy rows keyed by ids from per-id ``(id, wins, total)`` and per-pair
    ``(id1, id2, wins, total)`` counts (several rows per key allowed).

    Hero rates use every match counted, pair rates only the pairs above the
    threshold; both members of a pair must be in the roster.
    """
    per_id = id_counts.groupBy("id").agg(F.sum("wins").alias("wins"), F.sum("total").alias("total"))
    hero_rates = per_id.join(_names(heroes), "id").select(
        "id", "localized_name", win_percent("wins", "total").alias("rate")
    )
    per_pair = pair_counts.groupBy("id1", "id2").agg(F.sum("wins").alias("wins"), F.sum("total").alias("total"))
    pairs = min_support(per_pair, min_total).select(
        "id1", "id2", win_percent("wins", "total").alias("pair_win_rate"), "total"
    )
    h1 = hero_rates.select(F.col("id").alias("id1"), F.col("localized_name").alias("hero1"), F.col("rate").alias("hero1_win_rate"))
    h2 = hero_rates.select(F.col("id").alias("id2"), F.col("localized_name").alias("hero2"), F.col("rate").alias("hero2_win_rate"))
    joined = pairs.join(h1, "id1").join(h2, "id2")
    return joined.select(
        "id1",
        "id2",
        "hero1",
        "hero2",
        "pair_win_rate",
        "hero1_win_rate",
        "hero2_win_rate",
        expected_rate("hero1_win_rate", "hero2_win_rate").alias("expected_win_rate"),
        synergy("pair_win_rate", "hero1_win_rate", "hero2_win_rate").alias("synergy"),
        "total",
    )


def single_and_pair_counts(matches: DataFrame, hero_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(id, wins, total)`` per hero and ``(id1, id2, wins, total)`` per pair, or only per pair with ``hero_id``.

    Both come from one aggregate over :func:`team_outcomes`: its diagonal rows
    are the hero counts, the rest the pair counts.  The aggregate (at most one
    row per id or pair) is checkpointed so that both branches read it:
    otherwise the optimizer pushes each branch's filter below the aggregate and
    the match table is scanned and exploded twice.  Calling this runs that one
    aggregation job.
    """
    outcomes = team_outcomes(matches)
    if hero_id is not None:
        outcomes = outcomes.where((F.col("id1") == F.col("id2")) | (F.col("id1") == hero_id) | (F.col("id2") == hero_id))
    counts = outcome_counts(outcomes, "id1", "id2").checkpoint(eager=True)
    id_counts = counts.where(F.col("id1") == F.col("id2")).select(F.col("id1").alias("id"), "wins", "total")
    return id_counts, counts.where(F.col("id1") < F.col("id2"))


def synergy_by_id(matches: DataFrame, heroes: DataFrame, min_total: int) -> DataFrame:
    """Synergy rows keyed by ids, before names are attached."""
    return synergy_from_counts(*single_and_pair_counts(matches), heroes, min_total)


def synergy_by_month(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """:func:`synergy_by_id` without a threshold for each month, ``month`` being its first day (UTC).

    The month takes the place of the match id in the outcomes, so one
    aggregate counts heroes and pairs of all months.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("start_time") / 86_400).cast("int"))
    dated = matches.where(F.col("start_time").isNotNull()).withColumn("match_id", F.trunc(day, "month"))
    counts = outcome_counts(team_outcomes(dated).withColumnRenamed("match_id", "month"), "month", "id1", "id2").checkpoint(eager=True)
    known = counts.join(heroes.select(F.col("id").alias("id1")), "id1", "left_semi").join(heroes.select(F.col("id").alias("id2")), "id2", "left_semi")
    rated = known.select("month", "id1", "id2", win_percent("wins", "total").alias("pair_win_rate"), "total")
    single = rated.where("id1 = id2")
    h1 = single.select("month", "id1", F.col("pair_win_rate").alias("hero1_win_rate"))
    h2 = single.select("month", "id2", F.col("pair_win_rate").alias("hero2_win_rate"))
    pairs = rated.where("id1 < id2").join(h1, ["month", "id1"]).join(h2, ["month", "id2"])
    return pairs.withColumn("expected_win_rate", expected_rate("hero1_win_rate", "hero2_win_rate")).withColumn(
        "synergy", synergy("pair_win_rate", "hero1_win_rate", "hero2_win_rate")
    )


def hero_matchups(matches: DataFrame, heroes: DataFrame, min_total: int = 0) -> DataFrame:
    """``(id, opponent, wins, total, win_rate)``: how each known hero did
    against each known opponent it faced, for pairs of more than
    ``min_total`` matches.  Counted per id pair, then kept to roster ids."""
    counts = min_support(outcome_counts(opponent_outcomes(matches), "id", "opponent"), min_total)
    ids = heroes.select("id")
    known = counts.join(ids, "id", "left_semi").join(ids.withColumnRenamed("id", "opponent"), "opponent", "left_semi")
    return known.select("id", "opponent", "wins", "total", win_percent("wins", "total").alias("win_rate"))
