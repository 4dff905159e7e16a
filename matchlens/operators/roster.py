"""Roster checks, comparisons and the candidate pair set.

Rosters are dimension tables of a few hundred rows.  Operators that need the
whole roster in one place check its size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.schemas import HERO_COLUMNS

HERO_VALUE_COLUMNS = HERO_COLUMNS[1:]
DAY = 86_400


def snapshot(snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """The roster rows of one snapshot, as fetched."""
    return snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id)).select(*HERO_COLUMNS)


def latest_snapshot_id(snapshots: DataFrame) -> int | None:
    """The largest ``snapshot_id``, or None without snapshots."""
    return snapshots.agg(F.max("snapshot_id")).first()[0]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The roster rows of the snapshot with the largest ``snapshot_id``."""
    latest = latest_snapshot_id(snapshots)
    if latest is None:
        return snapshots.select(*HERO_COLUMNS).where(F.lit(False))
    return snapshot(snapshots, latest)


def key_problems(rows: DataFrame, key: str, groups: list[str] | None = None) -> DataFrame:
    """Null keys and keys held by more than one row, per group.

    One row per problem: ``reason`` ``'null'`` (key null) or ``'repeated'``,
    and ``rows``, how many rows hold that key.  An exactly repeated row counts
    twice.
    """
    groups = groups or []
    nulls = (
        rows.where(F.col(key).isNull())
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(*groups, F.lit(None).cast(rows.schema[key].dataType).alias(key), F.lit("null").alias("reason"), "rows")
    )
    repeated = (
        rows.where(F.col(key).isNotNull())
        .groupBy(*groups, key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(*groups, key, F.lit("repeated").alias("reason"), "rows")
    )
    return nulls.unionByName(repeated)


def snapshot_key_violations(snapshots: DataFrame) -> DataFrame:
    """``(snapshot_id, id, reason, rows)`` for every snapshot key problem."""
    return key_problems(snapshots, "id", ["snapshot_id"]).select("snapshot_id", "id", "reason", "rows")


def shared_hero_names(heroes: DataFrame) -> DataFrame:
    """``(localized_name, ids)``: names held by two or more roster rows."""
    return (
        heroes.where(F.col("localized_name").isNotNull())
        .groupBy("localized_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
        .select("localized_name", "ids")
    )


def hero_pairs(heroes: DataFrame, blocks: int = 16) -> DataFrame:
    """``(id1, id2, hero1, hero2)``: every unordered pair of roster rows.

    Ids are dealt into ``blocks`` and each two blocks meet under one join key,
    so the h(h-1)/2 rows for h heroes come from many tasks.
    """
    names = heroes.where(F.col("id").isNotNull()).select("id", "localized_name")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = names.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keyed = dealt.select("id", "localized_name", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    first = keyed.select("low", "high", F.col("own").alias("own1"), F.col("id").alias("id1"), F.col("localized_name").alias("hero1"))
    second = keyed.select("low", "high", F.col("own").alias("own2"), F.col("id").alias("id2"), F.col("localized_name").alias("hero2"))
    return first.join(second, ["low", "high"]).where("id1 < id2 and (low = high or own1 != own2)").select("id1", "id2", "hero1", "hero2")


def roster_history(snapshots: DataFrame) -> DataFrame:
    """``(id, snapshot_id, attribute, old_value, new_value)``: changes of each hero from snapshot to snapshot.

    A snapshot that gives an attribute of an id several values is passed over
    for it.  A value is compared with the latest one before it, also across
    snapshots that lack the hero; null is a value like any other.
    """
    attributes = F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in HERO_VALUE_COLUMNS)))
    values = snapshots.where(F.col("id").isNotNull()).select("id", "snapshot_id", attributes.alias("a")).select("id", "snapshot_id", "a.*").distinct()
    clear = values.groupBy("id", "snapshot_id", "attribute").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value")).where("n = 1")
    before = F.lag(F.struct("value")).over(Window.partitionBy("id", "attribute").orderBy("snapshot_id"))
    changes = clear.withColumn("old", before).where(F.col("old").isNotNull() & ~F.col("old.value").eqNullSafe(F.col("value")))
    return changes.select("id", "snapshot_id", "attribute", F.col("old.value").alias("old_value"), F.col("value").alias("new_value"))


def roster_periods(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The periods between snapshots, by day, and the state of each hero in each period.

    A period begins at the earliest ``fetched_at`` of a snapshot (of several at
    one time, the one with the largest id counts) and ends with the next one.
    The first table cuts periods at midnight UTC: ``day`` (since 1970), ``begin``
    and ``end`` in seconds, ``period``; so a time is looked up by its day.  The
    last day stands for all later ones.  The second has ``id``, ``period`` and
    the roster columns, from the latest snapshot up to then that gives the hero
    a single state.
    """
    in_order = Window.orderBy("at", "snapshot_id")
    fetched = snapshots.groupBy("snapshot_id").agg(F.min(F.unix_micros("fetched_at")).alias("at"))
    # One row per snapshot, so a window over all of them is small.
    fetched = fetched.withColumns({"period": F.row_number().over(in_order), "begin": F.ceil(F.col("at") / 1_000_000)})
    fetched = fetched.withColumn("end", F.lead("begin").over(in_order)).checkpoint(eager=True)
    final = F.floor(F.col("begin") / DAY) + 1
    days = F.sequence(F.floor(F.col("begin") / DAY), F.coalesce(F.floor((F.col("end") - 1) / DAY), final))
    periods = fetched.where("end is null or end > begin").select(F.explode(days).alias("day"), "begin", F.coalesce("end", F.lit(2**63 - 1)).alias("end"), "period")

    state = F.struct(*HERO_VALUE_COLUMNS)
    clear = snapshots.where("id is not null").groupBy("id", "snapshot_id").agg(F.min(state).alias("state"), F.max(state).alias("other")).where("state <=> other")
    clear = clear.join(fetched.select("snapshot_id", "period"), "snapshot_id")
    until = F.lead("period").over(Window.partitionBy("id").orderBy("period"))
    latest = fetched.agg(F.max("period")).first()[0] or 0
    valid = clear.withColumn("until", F.coalesce(until, F.lit(latest + 1)))
    return periods, valid.select("id", F.explode(F.expr("sequence(period, until - 1)")).alias("period"), "state.*")


def _same(columns: list[str], left: str, right: str):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def roster_diff(heroes: DataFrame, new_roster: DataFrame) -> DataFrame:
    """``(id, change)``: ``added``, ``removed`` or ``changed`` per differing id.

    Rows with a null id are ignored; text compares exactly and two nulls are
    equal.  An id the new roster holds twice is changed if any row differs.
    """
    old = heroes.where(F.col("id").isNotNull()).select(*HERO_COLUMNS).alias("o")
    new = new_roster.where(F.col("id").isNotNull()).select(*HERO_COLUMNS).alias("n")
    added = new.join(old, "id", "left_anti").select("id").distinct().select("id", F.lit("added").alias("change"))
    removed = old.join(new, "id", "left_anti").select("id").distinct().select("id", F.lit("removed").alias("change"))
    changed = (
        new.join(old, F.col("n.id") == F.col("o.id"))
        .where(~_same(HERO_VALUE_COLUMNS, "n", "o"))
        .select(F.col("n.id").alias("id"))
        .distinct()
        .select("id", F.lit("changed").alias("change"))
    )
    return added.unionByName(removed).unionByName(changed)
