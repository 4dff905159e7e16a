"""How long matches last, from daily summaries that answer any period without the matches.

A summary is a KLL quantile sketch: its size is bounded whatever it covers, and
summaries of several days merge into one with the same bound on the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.appearances import member_outcomes
from matchlens.operators.bounded import roster_side

# Keeps the rank of a quantile within about 0.3 percentage points; a summary takes up to some 25 kB.
ACCURACY = 1_000
SUMMARY_SCHEMA = "day date, id int, result string, matches long, sketch binary"


def duration_summaries(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(day, id, result, matches, sketch)`` per UTC day of the start, known hero and result.

    Matches without a start or a duration are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("start_time") / 86_400).cast("int"))
    timed = matches.where("start_time is not null and duration is not null").withColumn("match_id", F.struct(day.alias("day"), "duration"))
    played = member_outcomes(timed).join(roster_side(heroes.select("id")), "id", "left_semi")
    result = F.when(F.col("win"), "Win").otherwise("Loss").alias("result")
    sketch = F.kll_sketch_agg_bigint(F.col("match_id.duration").cast("long"), F.lit(ACCURACY)).alias("sketch")
    return played.groupBy("match_id.day", "id", result).agg(F.count(F.lit(1)).alias("matches"), sketch)


def duration_quantiles(summaries: DataFrame, *period: str, shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """``matches`` and the quantiles ``p10``, ``p50``, ... of the duration per hero, result and ``period`` (columns of ``summaries``; none: all days)."""
    merged = summaries.groupBy("id", *period, "result").agg(F.sum("matches").alias("matches"), F.kll_merge_agg_bigint("sketch", F.lit(ACCURACY)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(p))).cast("int").alias(f"p{round(100 * p)}") for p in shares]
    return merged.select("id", *period, "result", "matches", *found)
