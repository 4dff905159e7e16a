"""Scalar arithmetic of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def win_percent(wins: Column | str, total: Column | str) -> Column:
    """Win percentage from 0 to 100, rounded to two places.

    The percentage ``q = wins * 100 / total`` is taken in doubles, then
    ``round(q * 100) / 100`` with halves away from zero.  Rounding ``q * 100``
    to an integer rather than ``q`` to two places keeps 1,607 wins in 4,000 at
    40.17: ``round(q, 2)`` would round the decimal text of ``q`` and give 40.18.
    """
    q = _c(wins) * F.lit(100.0) / _c(total)
    return F.round(q * F.lit(100.0), 0) / F.lit(100.0)


def expected_rate(rate1: Column | str, rate2: Column | str) -> Column:
    """Unweighted mean of two already rounded hero rates."""
    return (_c(rate1) + _c(rate2)) / F.lit(2.0)


def synergy(pair_rate: Column | str, rate1: Column | str, rate2: Column | str) -> Column:
    """Pair rate minus the mean of its members' rates, in percentage points.

    Computed from the three rounded rates and not rounded again.
    """
    return _c(pair_rate) - expected_rate(rate1, rate2)
