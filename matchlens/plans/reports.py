"""End-to-end reports over a match table and a roster.

Each report is a DataFrame plan: scan, explode, partial aggregate, a small
shuffle, then joins on at most one row per hero id or pair.  Nothing is
collected; the caller decides whether to show, write or collect the result.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchlens.functions.rates import win_percent
from matchlens.functions.teams import members
from matchlens.operators import roster as rosters
from matchlens.operators import stats
from matchlens.operators.appearances import member_outcomes
from matchlens.operators.bounded import roster_side
from matchlens.operators.ranking import smallest_rows
from matchlens.schemas import HERO_COLUMNS

DEFAULT_MIN_TOTAL = 10_000
DEFAULT_LOBBY_TYPE = 7
DEFAULT_GAME_MODE = 22

hero_match_count = stats.hero_match_count
hero_match_count_by_id = stats.hero_match_count_by_id
hero_win_rate = stats.hero_win_rate
hero_outcome_counts = stats.hero_outcome_counts
hero_rates_by_id = stats.hero_rates_by_id
pair_match_count = stats.pair_match_count
pair_rates = stats.pair_rates
pairs_above_threshold = stats.pairs_above_threshold

SYNERGY_VALUES = [
    "pair_win_rate",
    "hero1_win_rate",
    "hero2_win_rate",
    "expected_win_rate",
    "synergy",
    "total",
]


def hero_synergy(matches: DataFrame, heroes: DataFrame, min_total: int = DEFAULT_MIN_TOTAL) -> DataFrame:
    """Teammate pairs with more than ``min_total`` matches, by display name.

    ``synergy`` is how far the pair's win rate lies above the mean of its two
    heroes' rates.  Sorted by synergy, best first; ties by ids.
    """
    rows = stats.synergy_by_id(matches, heroes, min_total)
    return rows.orderBy(F.desc("synergy"), "id1", "id2").select("hero1", "hero2", *SYNERGY_VALUES)


def hero_synergy_ids(matches: DataFrame, heroes: DataFrame, min_total: int = 100) -> DataFrame:
    """The synergy report keyed by hero ids instead of names."""
    rows = stats.synergy_by_id(matches, heroes, min_total)
    return rows.orderBy(F.desc("synergy"), "id1", "id2").select("id1", "id2", *SYNERGY_VALUES)


def synergy_with_hero(matches: DataFrame, heroes: DataFrame, hero_id: int, min_total: int = 0) -> DataFrame:
    """Synergy of every teammate of ``hero_id``, reported by partner.

    The pair's result follows its smaller id, exactly as in the full report.
    Only pairs with the hero are counted.
    """
    rows = stats.synergy_from_counts(*stats.single_and_pair_counts(matches, hero_id), heroes, min_total)
    mine = F.col("id1") == hero_id
    return rows.select(
        F.when(mine, F.col("id2")).otherwise(F.col("id1")).alias("partner"),
        F.when(mine, F.col("hero2")).otherwise(F.col("hero1")).alias("partner_name"),
        "pair_win_rate",
        F.when(mine, F.col("hero1_win_rate")).otherwise(F.col("hero2_win_rate")).alias("hero_win_rate"),
        F.when(mine, F.col("hero2_win_rate")).otherwise(F.col("hero1_win_rate")).alias("partner_win_rate"),
        "expected_win_rate",
        "synergy",
        "total",
    ).orderBy(F.desc("synergy"), "partner")


def match_subset(matches: DataFrame, predicate=None, limit: int | None = None) -> DataFrame:
    """The one place a report's input is narrowed: rows meeting ``predicate``
    (a Column or SQL text), then the ``limit`` smallest ``match_id`` values.

    Hero and pair rates are both computed from the result, so both see the
    same matches.  With neither argument the input passes through.
    """
    subset = matches if predicate is None else matches.where(predicate)
    return subset if limit is None else first_matches(subset, limit)


def first_matches(matches: DataFrame, n: int) -> DataFrame:
    """The ``n`` stored matches with the smallest ``match_id``.

    Resolved to a key-range predicate (see :mod:`matchlens.operators.ranking`),
    so both branches of a report scan the same rows with a pushed filter.
    """
    return smallest_rows(matches, "match_id", n)


def sample_matches(matches: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each match whole with probability ``fraction``, by a seeded hash of
    its id: the same matches however the table is split."""
    return matches.where(F.xxhash64(F.lit(seed), F.col("match_id")) / F.lit(2.0**64) + 0.5 < fraction)


def synergy_high_tier(matches: DataFrame, heroes: DataFrame, min_tier: float = 60.0) -> DataFrame:
    """Synergy of all pairs over the matches whose players' mean tier is at least
    ``min_tier``; ``supported`` marks pairs above the full report's threshold."""
    tier = F.col("avg_rank_tier")
    rows = stats.synergy_by_id(match_subset(matches, (tier >= min_tier) & ~F.isnan(tier)), heroes, 0)
    supported = (F.col("total") > DEFAULT_MIN_TOTAL).alias("supported")
    return rows.orderBy(F.desc("synergy"), "id1", "id2").select("id1", "id2", "hero1", "hero2", *SYNERGY_VALUES, supported)


def pair_trend(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Synergy of every pair in each calendar month (UTC) of ``start_time``, each month on its own."""
    return stats.synergy_by_month(matches, heroes).select("id1", "id2", "month", *SYNERGY_VALUES)


def hero_win_rate_sample(matches: DataFrame, heroes: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Approximate per-name win rates from a whole-match sample."""
    return hero_win_rate(sample_matches(matches, fraction, seed), heroes)


def synergy_sample(matches: DataFrame, heroes: DataFrame, fraction: float = 0.1, seed: int = 17,
                   min_total: int | None = None) -> DataFrame:
    """Approximate synergy from a whole-match sample.

    Hero and pair rates come from the same sample.  The default threshold is
    the full report's, scaled by the fraction, so it selects about the same
    pairs as the exact report would.
    """
    if min_total is None:
        min_total = int(DEFAULT_MIN_TOTAL * fraction)
    sampled = sample_matches(matches, fraction, seed)
    return hero_synergy(sampled, heroes, min_total)


def synergy_backtest(matches: DataFrame, heroes: DataFrame, cutoff: int, min_total: int = 100) -> DataFrame:
    """How often the side favoured by synergy won: ``(band, matches, favoured_wins, win_rate)``.

    Synergies are measured on the matches that started before ``cutoff``
    (seconds since 1970), for pairs with more than ``min_total`` of them.  The
    decided matches from then on are scored: a side gets the sum over its pairs,
    and the side with more is favoured.  ``band`` is the lead in whole points;
    matches without a lead are left out.
    """
    # Synergies have three decimals at most; whole thousandths add up exactly.
    known = stats.synergy_by_id(matches.where(F.col("start_time") < cutoff), heroes, min_total)
    known = known.select("id1", "id2", F.round(F.col("synergy") * 1000).cast("long").alias("points")).where("points != 0").checkpoint(eager=True)
    sides = matches.where((F.col("start_time") >= cutoff) & F.col("radiant_win").isNotNull()).select(
        "match_id", "radiant_win", F.posexplode(F.array(members("radiant_team"), members("dire_team"))).alias("side", "team")
    )
    pairs = sides.withColumn("id1", F.explode("team")).withColumn("id2", F.explode("team")).where("id1 < id2")
    points = F.when(F.col("side") == 0, F.col("points")).otherwise(-F.col("points"))
    scored = pairs.join(roster_side(known), ["id1", "id2"]).groupBy("match_id", "radiant_win").agg(F.sum(points).alias("lead")).where("lead != 0")
    won = (F.col("lead") > 0) == F.col("radiant_win")
    bands = scored.groupBy(F.floor(F.abs("lead") / 1000).cast("int").alias("band")).agg(F.count(F.lit(1)).alias("matches"), F.count_if(won).alias("favoured_wins"))
    return bands.select("*", win_percent("favoured_wins", "matches").alias("win_rate"))


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value is at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


def synergy_significance(matches: DataFrame, heroes: DataFrame, level: float = 0.05) -> DataFrame:
    """Which pairs win more or less often than their members' rates suggest, beyond chance.

    Returns ``(id1, id2, wins, total, synergy, z, q_value, significant)``.  ``z``
    compares the pair's wins with those expected, in standard deviations.  As
    thousands of pairs are tested at once, ``q_value`` is the share of false
    alarms to expect among all pairs that stand out at least as much (Benjamini
    and Hochberg); a pair is significant up to ``level``.
    """
    ids, pairs = stats.single_and_pair_counts(matches)
    rows = stats.synergy_from_counts(ids, pairs, heroes, 0).join(pairs.select("id1", "id2", "wins"), ["id1", "id2"])
    e = F.col("expected_win_rate") / 100
    z = (F.col("wins") - F.col("total") * e) / F.sqrt(F.col("total") * e * (1 - e))
    rows = rows.withColumn("z", F.when((e > 0) & (e < 1), z).otherwise(0.0)).withColumn("p", _two_sided("z")).checkpoint(eager=True)
    # There is a row for each pair of the roster at most, so one task can rank them.
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy("p", "id1", "id2")))
    q = F.min(F.least(F.col("p") * rows.count() / F.col("rank"), F.lit(1.0))).over(Window.orderBy(F.desc("rank")))
    return ranked.withColumn("q_value", q).select("id1", "id2", "wins", "total", "synergy", F.round("z", 4).alias("z"), "q_value", (F.col("q_value") <= level).alias("significant"))


def heroes_as_played(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Win rate of each hero under the name and attributes it had when the match was played.

    Returns ``id``, the roster columns, ``wins``, ``total`` and ``win_rate``.
    A hero counts under its state in the latest snapshot at or before the start
    of the match that lists it with one state; before that it doesn't count.

    Matches are first counted per hero and period between two snapshots, and
    states are looked up for these few counts.
    """
    periods, states = rosters.roster_periods(snapshots)
    day = F.floor(F.col("start_time") / rosters.DAY)
    # Any day after the last snapshot falls into the last period.
    last = periods.agg(F.max("day")).first()[0]
    started = matches.where("start_time is not null").withColumn("day", F.least(day, F.lit(last)))
    dated = started.join(roster_side(periods), "day").where("start_time >= begin and start_time < end")
    counts = stats.outcome_counts(member_outcomes(dated.withColumn("match_id", F.col("period"))).withColumnRenamed("match_id", "period"), "period", "id")
    found = counts.join(states, ["id", "period"]).groupBy(*HERO_COLUMNS).agg(F.sum("wins").alias("wins"), F.sum("total").alias("total"))
    return found.select("*", win_percent("wins", "total").alias("win_rate"))
