"""Column expressions: team sets, pairs and rate arithmetic."""

from matchlens.functions.rates import expected_rate, synergy, win_percent
from matchlens.functions.teams import contains, members, no_ids, winners

__all__ = [
    "contains",
    "expected_rate",
    "members",
    "no_ids",
    "synergy",
    "win_percent",
    "winners",
]
