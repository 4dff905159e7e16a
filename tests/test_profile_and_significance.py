"""The feed's fields against the decoded text, and significance of synergies against a plain calculation."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import brute
import pytest

from matchlens import jobs
from matchlens.sources.inputs import heroes_in, matches_in
from matchlens.operators.stats import pair_rates

KINDS = {type(None): "null", bool: "boolean", int: "integer", float: "decimal", str: "string", list: "array", dict: "object"}


def profile(responses: list[dict]) -> dict:
    found = defaultdict(lambda: [0, set()])
    for r in responses:
        if brute.parse(r["body"])[0]:
            continue
        for m in json.loads(r["body"])["rows"]:
            if isinstance(m, dict):
                values = [(k, KINDS[type(v)]) for k, v in m.items()] + [(k, "absent") for k in brute.FIELDS if k not in m]
                values += [(f"{k}[]", KINDS[type(x)]) for k, v in m.items() if isinstance(v, list) for x in v]
                for key in values:
                    found[key][0] += 1
                    found[key][1].add((r["landed_at"].replace(tzinfo=None), r["response_id"]))
    return {key: (n, len(ids), min(ids)[0]) for key, (n, ids) in found.items()}


def test_significance_equals_a_plain_calculation(spark, small):
    rows = jobs.reports.hero_synergy_ids(matches_in(spark, small), heroes_in(spark, small), 0).collect()
    rates = {(r.id1, r.id2): r.win_rate for r in pair_rates(matches_in(spark, small), heroes_in(spark, small)).collect()}
    got = {(r.id1, r.id2): r for r in jobs.synergy_significance(spark, small).collect()}
    assert got.keys() == rates.keys()
    p = {}
    for r in rows:
        e, g = r.expected_win_rate / 100, got[r.id1, r.id2]
        assert (g.total, g.synergy) == (r.total, r.synergy)
        assert g.wins * 100 / g.total == pytest.approx(rates[r.id1, r.id2], abs=0.0051)
        z = (g.wins - g.total * e) / math.sqrt(g.total * e * (1 - e)) if 0 < e < 1 else 0
        assert g.z == pytest.approx(z, abs=1e-4)
        p[r.id1, r.id2] = math.erfc(abs(z) / math.sqrt(2))
    least = 1.0
    for rank, key in sorted(enumerate(sorted(p, key=p.get), 1), reverse=True):
        least = min(least, p[key] * len(p) / rank)
        assert got[key].q_value == pytest.approx(least, rel=1e-9)
        assert got[key].significant == (got[key].q_value <= 0.05)
