"""Plan shape: no nested-loop or Cartesian joins, no Python in the reports,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from matchlens import jobs
from matchlens.plans import reports
from matchlens.sources.inputs import heroes_in, matches_in


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "hero_match_count", "hero_win_rate", "hero_synergy", "hero_synergy_ids", "synergy_with_hero",
    "pair_appearances", "pair_rates", "team_anomalies", "unknown_hero_ids", "hero_matchups",
    "synergy_backtest", "heroes_as_played",
])
def test_reports_stay_in_the_jvm(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(reports.hero_match_count(matches_in(spark, small), heroes_in(spark, small)))
    assert "ReadSchema: struct<radiant_team:array<int>,dire_team:array<int>>" in plan


def test_first_matches_become_a_pushed_range(spark, small):
    subset = reports.first_matches(matches_in(spark, small), 1000)
    plan = _plan(subset)
    assert "PushedFilters: [IsNotNull(match_id), LessThan" in plan or "LessThanOrEqual(match_id" in plan
    assert "TakeOrderedAndProject" not in plan
