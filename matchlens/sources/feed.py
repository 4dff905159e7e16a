"""The landed feed: raw JSON responses turned into typed match rows.

A response body is ``{"rows": [match, ...]}``, possibly with other envelope
fields that carry no data.  Bodies are parsed once into Spark's VARIANT type
(``try_parse_json``), which keeps three cases apart that a plain JSON reader
blurs: a body that is not JSON at all, a JSON body without a ``rows`` array,
and an empty ``rows``.  Each element is then read *by field name* into the
declared match types; a quoted integer key is accepted, an absent field or a
JSON null is null, and a value that is present but cannot be read as its type
is flagged so the loader can reject the response instead of storing a null.

Everything here is per row (per response or per element); the only shuffle is
of response ids, to find responses landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.schemas import MATCH_SCHEMA

DEFAULT_LOBBY_TYPE = 7
DEFAULT_GAME_MODE = 22

_SQL_TYPES = {f.name: f.dataType.simpleString() for f in MATCH_SCHEMA.fields}
_TEAMS = ("radiant_team", "dire_team")
META_COLUMNS = ["response_id", "landed_at", "after_id", "page_size", "reason", "matches"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each response once: rows sharing a ``response_id`` are copies.

    Only the ids are shuffled to find repeats.  Responses landed once pass
    through an anti-join against the repeated ids (a broadcast when, as
    usual, few are repeated), and only the repeated ones are de-duplicated,
    so the raw bodies of the rest never cross the network.
    """
    repeated = (
        responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("response_id")
    )
    once = responses.join(repeated, "response_id", "left_anti")
    copies = responses.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"])
    return once.unionByName(copies)


def envelopes(responses: DataFrame) -> DataFrame:
    """Response metadata, ``reason`` and the raw ``rows`` array.

    ``reason`` is ``'invalid'`` when the body is not JSON, ``'no_rows'`` when
    it has no ``rows`` array, and null for a usable body.
    """
    v = F.try_parse_json(F.col("body"))
    return responses.select(
        "response_id", "landed_at", "after_id", "page_size", v.alias("_v")
    ).select(
        "response_id",
        "landed_at",
        "after_id",
        "page_size",
        F.try_variant_get("_v", "$.rows", "array<variant>").alias("_rows"),
        F.col("_v").isNull().alias("_invalid"),
    ).select(
        "response_id",
        "landed_at",
        "after_id",
        "page_size",
        F.when(F.col("_invalid"), F.lit("invalid")).when(F.col("_rows").isNull(), F.lit("no_rows")).alias("reason"),
        "_rows",
    )


def _present(e: Column, name: str) -> Column:
    raw = F.variant_get(e, f"$.{name}", "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def _typed_fields(e: Column) -> list[Column]:
    """The ten match columns of one ``rows`` element plus ``bad``.

    These are plain expressions over an exploded element, so they compile
    into whole-stage code (array lambdas would be interpreted per element).
    """
    fields, bad = [], F.lit(False)
    for name, sql_type in _SQL_TYPES.items():
        typed = F.try_variant_get(e, f"$.{name}", sql_type)
        fields.append(typed.alias(name))
        unreadable = _present(e, name) & typed.isNull()
        kind = F.schema_of_variant(F.variant_get(e, f"$.{name}", "variant"))
        if name in _TEAMS:
            # An element that cannot be read becomes null inside the array,
            # so compare the non-null counts of the raw and typed arrays.
            raw = F.try_variant_get(e, f"$.{name}", "array<variant>")
            raw_values = F.size(F.filter(raw, lambda x: ~F.is_variant_null(x)))
            typed_values = F.size(F.filter(typed, lambda x: x.isNotNull()))
            unreadable = unreadable | (typed.isNotNull() & (raw_values != typed_values))
            number = F.try_variant_get(e, f"$.{name}", "array<double>")
            unreadable = unreadable | (typed.isNotNull() & ~typed.cast("array<double>").eqNullSafe(number))
            # Elements are looked at one by one only where they aren't all integers.
            truth = F.exists(raw, lambda x: F.schema_of_variant(x) == "BOOLEAN")
            unreadable = unreadable | F.when(kind != "ARRAY<BIGINT>", truth)
        elif name == "radiant_win":
            unreadable = unreadable | (_present(e, name) & (kind != "BOOLEAN"))
        else:
            # A cast would turn true into 1.
            unreadable = unreadable | (kind == "BOOLEAN")
            if sql_type in ("int", "bigint"):
                # A fraction would be cut off: the number must not change.
                unreadable = unreadable | (typed.cast("double") != F.try_variant_get(e, f"$.{name}", "double"))
        bad = bad | F.coalesce(unreadable, F.lit(False))
    return fields + [bad.alias("bad")]


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with ``reason``, ``matches`` (the length of ``rows``,
    null for an unusable body) and the raw ``_rows`` variant array."""
    env = envelopes(distinct_responses(responses))
    return env.select(
        "response_id",
        "landed_at",
        "after_id",
        "page_size",
        "reason",
        F.when(F.col("_rows").isNotNull(), F.size("_rows")).cast("long").alias("matches"),
        "_rows",
    )


def typed_elements(responses: DataFrame) -> DataFrame:
    """The typed elements of each response's ``_rows``, with its metadata; per row, so also for a stream."""
    meta = [c for c in responses.columns if c != "_rows"]
    return responses.select(*meta, F.posexplode("_rows").alias("position", "_e")).select(*meta, "position", *_typed_fields(F.col("_e"))).drop("bad")


def sound_responses(responses: DataFrame) -> DataFrame:
    """Usable responses in which every value can be read, each looked at by itself, so also for a stream."""
    unreadable = F.exists("_rows", lambda e: _typed_fields(e)[-1])
    return envelopes(responses).where(F.col("reason").isNull() & ~unreadable).drop("reason")


def exploded(parsed: DataFrame) -> DataFrame:
    """One row per element of each response: the response's metadata, ``position``
    (0-based), the ten typed match columns and ``bad``.

    A response without elements has one row, whose ``position`` is null.
    """
    # The outer generator keeps the parse in a single projection: a filter
    # below would be rewritten into copies of the parse.
    return parsed.select(*META_COLUMNS, F.posexplode_outer("_rows").alias("position", "_e")).select(
        *META_COLUMNS, "position", *_typed_fields(F.col("_e"))
    )


def elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each usable response: ``response_id``,
    ``position`` (0-based), the ten typed match columns and ``bad``."""
    return exploded(parsed).where(F.col("position").isNotNull()).drop(*META_COLUMNS[1:])


def sound_rows(rows: DataFrame) -> DataFrame:
    """The element rows among ``rows`` (see :func:`exploded`) of responses in
    which every value can be read; the loader takes no others.

    ``rows`` is read twice, so checkpoint it if it parses the feed.
    """
    unsound = rows.where("bad").select("response_id").distinct()
    return rows.where(F.col("position").isNotNull()).join(unsound, "response_id", "left_anti").drop("bad")


def response_errors(responses: DataFrame) -> DataFrame:
    """``(response_id, landed_at, reason)`` for every unusable response."""
    return envelopes(distinct_responses(responses)).where(F.col("reason").isNotNull()).select(
        "response_id", "landed_at", "reason"
    )


def response_rows(responses: DataFrame) -> DataFrame:
    """Typed match rows of every usable response, with where each came from."""
    return elements(parsed_responses(responses)).drop("bad")


def qualifies(lobby_type: int = DEFAULT_LOBBY_TYPE, game_mode: int = DEFAULT_GAME_MODE,
              prefix: str = "") -> Column:
    """The load's mode filter; a null lobby type or game mode fails."""
    return F.coalesce(
        (F.col(f"{prefix}lobby_type") == F.lit(lobby_type)) & (F.col(f"{prefix}game_mode") == F.lit(game_mode)),
        F.lit(False),
    )


def qualifying_rows(rows: DataFrame, lobby_type: int = DEFAULT_LOBBY_TYPE,
                    game_mode: int = DEFAULT_GAME_MODE) -> DataFrame:
    """Feed rows of the one lobby type and game mode the loader keeps."""
    return rows.where(qualifies(lobby_type, game_mode))


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """``(response_id, copies, identical)`` for ids landed more than once.

    Only the ids are shuffled to find repeats; bodies are compared only for
    the repeated ids.
    """
    repeated = (
        responses.groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    row = F.struct("landed_at", "after_id", "page_size", "body")
    copies = responses.join(repeated.select("response_id"), "response_id", "left_semi")
    compared = copies.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return compared.select("response_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
