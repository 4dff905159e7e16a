"""Size checks for the few inputs that may be shipped whole to every task.

Only the roster is ever inlined into a plan, and only after counting it: a
dimension that outgrows the bound takes the join path instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROSTER_LIMIT = 20_000


def at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def collect_if_small(df: DataFrame, limit: int) -> list | None:
    """The rows of ``df`` when there are at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def roster_side(heroes: DataFrame, limit: int = ROSTER_LIMIT) -> DataFrame:
    """The roster marked for broadcast when it has at most ``limit`` rows.

    Joins of per-appearance rows against the roster then never shuffle on
    the hero id, whose values are heavily skewed (one hero can sit in most
    matches).  A larger roster is left to the planner, where adaptive skew
    handling splits hot keys.
    """
    return F.broadcast(heroes) if at_most(heroes, limit) else heroes
