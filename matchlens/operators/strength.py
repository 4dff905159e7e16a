"""How much each hero adds to its team's odds, its teammates and opponents allowed for.

A logistic regression over all matches with one strength per hero, fitted by
Newton's method.  Each step is one pass over the matches: tasks multiply their
matches out into sums for every hero and pair of heroes, Spark adds these up, and
the driver solves a system with one equation per hero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.teams import members
from matchlens.operators.bounded import collect_if_small
from matchlens.operators.stats import hero_match_count_by_id

# The sums hold a number for every pair of heroes.
MOST_HEROES = 3_000
LOSS = -1


def _design(batch: pa.RecordBatch, ids: np.ndarray) -> np.ndarray:
    """A row per match: 1, then 1 for each radiant hero and -1 for each dire one; unknown ids are left out."""
    out = np.zeros((batch.num_rows, 1 + len(ids)))
    out[:, 0] = 1
    for column, sign in ((batch.column(1), 1), (batch.column(2), -1)):
        team, match = column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(ids, team), len(ids) - 1)
        known = ids[at] == team
        np.add.at(out, (match[known], 1 + at[known]), sign)
    return out


def _sums(sides: DataFrame, ids: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The negative log-likelihood at ``weights``, its gradient and its second derivatives."""
    size = len(weights)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            rows, won = _design(batch, ids), batch.column(0).to_numpy(zero_copy_only=False).astype(float)
            lean = rows @ weights
            chance = 0.5 + 0.5 * np.tanh(lean / 2)
            loss += np.logaddexp(0, lean * (1 - 2 * won)).sum()
            slope += rows.T @ (chance - won)
            curve += (rows * (chance * (1 - chance))[:, None]).T @ rows
        i, j = np.nonzero(np.triu(curve))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([[LOSS], np.arange(size), i])),
            pa.array(np.concatenate([[LOSS], np.full(size, LOSS), j])),
            pa.array(np.concatenate([[loss], slope, curve[i, j]])),
        ], ["i", "j", "value"])

    total = sides.mapInArrow(summed, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (total[c].to_numpy() for c in ("i", "j", "value"))
    slope, curve = np.zeros(size), np.zeros((size, size))
    single, pair = (i != LOSS) & (j == LOSS), j != LOSS
    slope[i[single]] = value[single]
    curve[i[pair], j[pair]] = curve[j[pair], i[pair]] = value[pair]
    return float(value[i == LOSS].sum()), slope, curve


def fitted_strengths(matches: DataFrame, ids: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The strength of each of the ascending hero ``ids`` that makes the results of ``matches`` likeliest.

    The log-odds of a radiant win are a constant plus the strengths of the
    radiant heroes minus those of the dire ones.  Half the squared strengths
    count against the likelihood, so a hero with few matches stays near 0.
    """
    r, d = members("radiant_team"), members("dire_team")
    sides = matches.where("radiant_win is not null").select("radiant_win", F.array_except(r, d).alias("r"), F.array_except(d, r).alias("d")).checkpoint(eager=True)
    if sides.select("radiant_win").distinct().count() < 2:
        # One side always wins: the constant explains everything.
        return np.zeros(len(ids))
    weights, last, loss_before = np.zeros(1 + len(ids)), None, np.inf
    penalty = np.append(0.0, np.ones(len(ids)))
    while True:
        loss, slope, curve = _sums(sides, ids, weights)
        loss += (penalty * weights**2).sum() / 2
        if loss > loss_before * (1 + 1e-12):
            weights = (weights + last) / 2
            continue
        step = np.linalg.solve(curve + np.diag(penalty), slope + penalty * weights)
        last, loss_before, weights = weights, loss, weights - step
        if np.abs(step).max() < tolerance:
            return weights[1:]


def hero_strength(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(id, localized_name, matches, odds)`` for each known hero in a match with a result.

    ``odds`` is the factor by which the hero changes its team's odds of winning
    compared with the mean hero listed.  A hero on both sides of a match cancels
    out there but has played it.
    """
    decided = matches.where("radiant_win is not null")
    known = collect_if_small(heroes.where("id is not null").select("id").distinct(), MOST_HEROES)
    if known is None:
        raise ValueError(f"more than {MOST_HEROES} heroes")
    played = hero_match_count_by_id(decided, heroes)
    ids = np.array(sorted(r.id for r in known), np.int64)
    strengths = fitted_strengths(decided, ids) if len(ids) else np.zeros(0)
    fitted = heroes.sparkSession.createDataFrame(list(zip(ids.tolist(), strengths.tolist(), strict=True)), "id int, strength double")
    rows = played.join(F.broadcast(fitted), "id").checkpoint(eager=True)
    mean = rows.agg(F.avg("strength")).first()[0]
    return rows.select("id", "localized_name", "matches", F.exp(F.col("strength") - F.lit(mean)).alias("odds"))
