"""Plain-Python statements of the loader's semantics, one response at a time.

These are deliberately naive (a loop in landing order over json-decoded
bodies) so that the distributed plans can be checked against them.
"""

from __future__ import annotations

import json

import duckdb

FIELDS = ["match_id", "radiant_win", "start_time", "duration", "lobby_type", "game_mode",
          "avg_rank_tier", "num_rank_tier", "radiant_team", "dire_team"]


def load_table(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise ValueError(v)
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        return int(v.strip())
    if isinstance(v, float) and v.is_integer():
        return int(v)
    raise ValueError(v)


def _typed(el: dict) -> dict:
    out = {}
    for f in FIELDS:
        v = el.get(f)
        if f == "radiant_win":
            if v is not None and not isinstance(v, bool):
                raise ValueError(v)
            out[f] = v
        elif f == "avg_rank_tier":
            out[f] = None if v is None else float(v)
        elif f in ("radiant_team", "dire_team"):
            out[f] = None if v is None else [_int(x) for x in v]
        else:
            out[f] = _int(v)
    return out


def parse(body: str):
    """``(reason, rows)``: reason None for a usable body; rows typed, or
    ``'bad'`` if some value cannot be read."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "invalid", None
    if not isinstance(doc, dict) or not isinstance(doc.get("rows"), list):
        return "no_rows", None
    try:
        return None, [_typed(el) for el in doc["rows"]]
    except (ValueError, TypeError, AttributeError):
        return None, "bad"


def responses_in_order(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load_table(folder, "feed_responses"), key=lambda r: (r["landed_at"], r["response_id"])):
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        out.append(r)
    return out


def qualifies(m: dict, lobby_type: int = 7, game_mode: int = 22) -> bool:
    return m["lobby_type"] == lobby_type and m["game_mode"] == game_mode


def match_sync(folder: str, responses=None, stored=None):
    """Final stored rows (dict by match_id) and the log, per response."""
    stored = {m["match_id"]: {f: m[f] for f in FIELDS} for m in (stored if stored is not None else load_table(folder, "public_matches"))}
    cursor = max(stored, default=0)
    log = []
    for r in responses if responses is not None else responses_in_order(folder):
        reason, rows = parse(r["body"])
        entry = {"response_id": r["response_id"], "landed_at": r["landed_at"], "cursor": cursor,
                 "matches": None if reason else (None if rows == "bad" else len(rows)), "loaded": 0}
        if reason or rows == "bad":
            if rows == "bad":
                entry["matches"] = len(json.loads(r["body"])["rows"])
            entry["status"] = "rejected"
            log.append(entry)
            continue
        new = [m for m in rows if qualifies(m) and m["match_id"] is not None and m["match_id"] > cursor]
        keys = [m["match_id"] for m in new]
        if len(keys) != len(set(keys)):
            entry["status"] = "rejected"
        elif new:
            for m in new:
                stored[m["match_id"]] = m
            cursor = max(cursor, max(keys))
            entry["status"] = "loaded"
            entry["loaded"] = len(new)
        else:
            entry["status"] = "empty"
        log.append(entry)
    return stored, log


def response_rows(folder: str) -> list[dict]:
    out = []
    for r in responses_in_order(folder):
        reason, rows = parse(r["body"])
        if reason or rows == "bad":
            continue
        for pos, m in enumerate(rows):
            out.append({"response_id": r["response_id"], "position": pos, **m})
    return out


def response_errors(folder: str) -> list[tuple]:
    out = []
    for r in responses_in_order(folder):
        reason, _ = parse(r["body"])
        if reason:
            out.append((r["response_id"], r["landed_at"], reason))
    return out


def feed_key_violations(folder: str) -> list[tuple]:
    from collections import Counter

    stored = {m["match_id"] for m in load_table(folder, "public_matches")}
    c = Counter(m["match_id"] for m in response_rows(folder) if qualifies(m))
    out = []
    for k, n in c.items():
        if k is None:
            out.append((None, "null", n))
            continue
        if n > 1:
            out.append((k, "repeated", n))
        if k in stored:
            out.append((k, "stored", n))
    return out


def feed_corrections(folder: str) -> list[tuple]:
    stored = {m["match_id"]: m for m in load_table(folder, "public_matches")}
    out = []
    for m in response_rows(folder):
        s = stored.get(m["match_id"])
        if s is None:
            continue
        changed = [f for f in FIELDS[1:] if (list(s[f]) if isinstance(s[f], (list, tuple)) else s[f]) != m[f]]
        if changed:
            out.append((m["response_id"], m["position"], m["match_id"], changed))
    return out


def distinct_feed(folder: str) -> list[tuple]:
    seen = set()
    for m in response_rows(folder):
        if qualifies(m) and m["match_id"] is not None:
            seen.add(tuple(tuple(m[f]) if isinstance(m[f], list) else m[f] for f in FIELDS))
    return sorted(seen, key=lambda t: t[0])


def late_feed_rows(folder: str) -> list[tuple]:
    before = {m["match_id"] for m in load_table(folder, "public_matches")}
    after, log = match_sync(folder)
    cursor_of = {e["response_id"]: e["cursor"] for e in log}
    out = []
    for m in response_rows(folder):
        c = cursor_of[m["response_id"]]
        if qualifies(m) and m["match_id"] is not None and m["match_id"] <= c and m["match_id"] not in before and m["match_id"] not in after:
            out.append((m["response_id"], m["position"], m["match_id"], c))
    return out
