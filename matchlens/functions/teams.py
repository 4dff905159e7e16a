"""Column expressions over the two team arrays of a match.

Every report treats a team as a *set*: its distinct non-null hero ids.  A null
team has no members.  These helpers stay inside Catalyst (higher-order array
functions), so they compile into whole-stage code and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.schemas import HERO_IDS


def no_ids() -> Column:
    """An empty ``array<int>``."""
    return F.array().cast(HERO_IDS)


def members(team: Column | str) -> Column:
    """Distinct non-null ids of a team; an empty array for a null team."""
    team = F.col(team) if isinstance(team, str) else team
    return F.array_distinct(F.array_compact(F.coalesce(team, no_ids())))


def winners(radiant_win: Column | str, radiant: Column | str, dire: Column | str) -> Column:
    """Members of the winning side; empty when the result is null.

    ``radiant`` and ``dire`` are member arrays (see :func:`members`).
    """
    rw = F.col(radiant_win) if isinstance(radiant_win, str) else radiant_win
    r = F.col(radiant) if isinstance(radiant, str) else radiant
    d = F.col(dire) if isinstance(dire, str) else dire
    return F.when(rw, r).when(~rw, d).otherwise(no_ids())


def contains(team: Column | str, hero_id: Column | int) -> Column:
    """Whether a raw team array holds ``hero_id``; false for a null team.

    ``array_contains`` answers null for a miss in an array that holds a null,
    so the answer is closed to false.
    """
    team = F.col(team) if isinstance(team, str) else team
    return F.coalesce(F.array_contains(team, hero_id), F.lit(False))
