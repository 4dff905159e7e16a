"""Find when a hero's win rate changed for good.

A hero's matches in time order are divided where the running number of wins
strays furthest from an even spread, as long as it strays too far for chance,
and the parts again.  The matches are kept in blocks with the wins before each,
so every round looks at all blocks of all heroes side by side and brings back one
row for each stretch; a hero in most matches is just one with more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.rates import win_percent
from matchlens.operators.appearances import member_outcomes
from matchlens.operators.bounded import roster_side

BLOCK = 100_000
NAMES = ["id", "part", "block", "n", "won", "wins", "times", "matches"]
SCHEMA = "id int, part int, block int, n long, won long, wins binary, times binary, matches binary"


class Stretch(NamedTuple):
    """Matches ``start`` up to ``end`` of a hero, counted in time order, and its wins before each of the two."""

    id: int
    start: int
    end: int
    wins_before: int
    wins_up_to: int

    def splits(self, stray: int) -> bool:
        n, wins = self.end - self.start, self.wins_up_to - self.wins_before
        return stray * stray > 4 * n * wins * (n - wins)


def _blocks(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Each hero's matches in time order, ``BLOCK`` at a time, with how many matches and wins come before."""
    timed = matches.where("start_time is not null").withColumn("match_id", F.struct("start_time", "match_id"))
    played = member_outcomes(timed).join(roster_side(heroes.select("id")), "id", "left_semi").select("id", "match_id.start_time", "match_id.match_id", "win")
    order = ["id", "start_time", "match_id"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, 0

        def block(rows: pa.Table) -> pa.RecordBatch:
            wins = rows["win"].to_numpy().astype(np.uint8)
            values = [rows["id"][0].as_py(), rows["part"][0].as_py(), number, len(rows), int(wins.sum()), wins.tobytes(), rows["start_time"].to_numpy().tobytes(), rows["match_id"].to_numpy().tobytes()]
            types = [pa.int32()] * 3 + [pa.int64()] * 2 + [pa.binary()] * 3
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], NAMES)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            ids = rows["id"].to_numpy()
            for begin, end in zip([0, *(np.flatnonzero(np.diff(ids)) + 1)], [*(np.flatnonzero(np.diff(ids)) + 1), len(ids)], strict=True):
                piece = rows.slice(begin, end - begin)
                if held is not None and len(piece) and (held["id"][0] != piece["id"][0] or len(held) >= BLOCK):
                    yield block(held)
                    held, number = None, number + 1
                if len(piece):
                    held = piece if held is None else pa.concat_tables([held, piece])
        if held is not None:
            yield block(held)

    dealt = played.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    found = dealt.mapInArrow(blocks, SCHEMA).checkpoint(eager=True)
    before = Window.partitionBy("id").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.select("id", "part", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("at"), F.coalesce(F.sum("won").over(before), F.lit(0)).alias("before"))
    return found.join(offsets, ["id", "part", "block"]).select("id", "at", "before", "n", "won", "wins", "times", "matches").checkpoint(eager=True)


def _furthest(blocks: DataFrame, stretches: list[Stretch]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """For each stretch by hero and start: how far its wins stray at most, after which match first, and the hero's wins up to there."""
    by_id: dict[int, list[Stretch]] = {}
    for s in stretches:
        by_id.setdefault(s.id, []).append(s)

    def furthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, at, before, n, wins in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                total = before + np.cumsum(np.frombuffer(wins, np.uint8), dtype=np.int64)
                for s in by_id.get(id_, ()):
                    # A stretch may be split after any of its matches but the last.
                    low, high = max(s.start, at), min(s.end - 1, at + n)
                    if low < high:
                        here = total[low - at : high - at]
                        count = np.arange(low + 1, high + 1) - s.start
                        stray = np.abs((s.end - s.start) * (here - s.wins_before) - count * (s.wins_up_to - s.wins_before))
                        k = int(stray.argmax())
                        out.append((id_, s.start, int(stray[k]), low + k + 1, int(here[k])))
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "start", "stray", "after", "wins"])

    found = blocks.select("id", "at", "before", "n", "wins").mapInArrow(furthest, "id long, start long, stray long, after long, wins long")
    best = F.max(F.struct("stray", (-F.col("after")).alias("minus_after"), "wins")).alias("best")
    return {(r.id, r.start): (r.best.stray, -r.best.minus_after, r.best.wins) for r in found.groupBy("id", "start").agg(best).collect()}


def win_rate_shifts(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """The stretches of steady win rate of each known hero.

    Returns ``id``, ``stretch`` (from 1, in time order), ``first_match``,
    ``last_match``, ``since`` (start of the first match), ``total``, ``wins`` and
    ``win_rate``.  Matches without a start are left out; others count in order of
    start and id.
    """
    blocks = _blocks(matches, heroes)
    totals = blocks.groupBy("id").agg(F.sum("n").alias("n"), F.sum("won").alias("won")).collect()
    open_, final = [Stretch(r.id, 0, r.n, 0, r.won) for r in totals], []
    while open_:
        furthest, parts = _furthest(blocks, open_), []
        for s in open_:
            stray, after, wins = furthest.get((s.id, s.start), (0, 0, 0))
            if s.splits(stray):
                parts += [Stretch(s.id, s.start, after, s.wins_before, wins), Stretch(s.id, after, s.end, wins, s.wins_up_to)]
            else:
                final.append(s)
        open_ = parts

    spark, rows, last = blocks.sparkSession, [], None
    for s in sorted(final):
        last = (s.id, last[1] + 1 if last and last[0] == s.id else 1)
        rows.append((*last, s.start, s.end - 1, s.end - s.start, s.wins_up_to - s.wins_before))
    found = spark.createDataFrame(rows, "id int, stretch int, first long, last long, total long, wins long")

    ends: dict[int, set[int]] = {}
    for id_, _, first, last_, *_ in rows:
        ends.setdefault(id_, set()).update((first, last_))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, at, n, times, ids in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                here = sorted(k for k in ends.get(id_, ()) if at <= k < at + n)
                out += [(id_, k, int(np.frombuffer(times, np.int32)[k - at]), int(np.frombuffer(ids, np.int64)[k - at])) for k in here]
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "place", "time", "match"])

    places = blocks.select("id", "at", "n", "times", "matches").mapInArrow(looked_up, "id long, place long, time long, match long").checkpoint(eager=True)
    first = places.select("id", F.col("place").alias("first"), F.timestamp_seconds("time").alias("since"), F.col("match").alias("first_match"))
    last_one = places.select("id", F.col("place").alias("last"), F.col("match").alias("last_match"))
    joined = found.join(first, ["id", "first"]).join(last_one, ["id", "last"])
    return joined.select("id", "stretch", "first_match", "last_match", "since", "total", "wins", win_percent("wins", "total").alias("win_rate"))
