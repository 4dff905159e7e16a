"""Tables that change only by whole loads, as ordinary Parquet.

Every load writes its rows to a partition ``load=<id>`` of each table it
changes, and then adds a row per table to the table ``loads``, all in one file.
Readers take only loads listed there.  So a load that stops early, at whatever
step, changes nothing, and the tables that one load changes always agree.

A store may start from existing Parquet tables, which are read in place and
never written to.  One writer at a time is assumed; a store sees the loads
listed when it was opened and its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOADS = "loads"


class Load(NamedTuple):
    """One table's part in a load: the rows are added to the table or are the ``whole`` of it.

    ``top`` is the table's largest cursor key afterwards, if it has one.
    """

    number: int
    load: str
    name: str
    tag: str | None
    whole: bool
    top: int | None


LOADS_SCHEMA = "number long, load string, name string, tag string, whole boolean, top long"


class KeyViolation(ValueError):
    """A batch would break a table's primary key; nothing was written."""


class TableStore:
    """Tables under ``root``; ``given`` names existing tables to start from, ``cursors`` the key column whose maximum is kept for a table."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, str] | None = None, cursors: dict[str, str] | None = None):
        self.spark, self.root, self.given = spark, root.rstrip("/"), given or {}
        self.cursors = {"public_matches": "match_id"} if cursors is None else cursors
        self._given_tops: dict[str, int | None] = {}
        try:
            rows = spark.read.schema(LOADS_SCHEMA).parquet(self.path(LOADS)).orderBy("number").collect()
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self._loads = [Load(*row) for row in rows]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Reading.

    def loads(self, name: str) -> list[Load]:
        """The loads that make up the table, oldest first."""
        found = [x for x in self._loads if x.name == name]
        first = max((i for i, x in enumerate(found) if x.whole), default=0)
        return found[first:]

    def exists(self, name: str) -> bool:
        return name in self.given or bool(self.loads(name))

    def has_tag(self, name: str, tag: str) -> bool:
        return any(x.name == name and x.tag == tag for x in self._loads)

    def _read(self, name: str, loads: list[Load], schema: StructType, more: tuple[str, ...] = ()) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*more, *(f"{self.path(name)}/load={x.load}" for x in loads))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The table's current rows, bound to ``schema``."""
        if not self.exists(name):
            raise FileNotFoundError(f"table {name!r} does not exist in {self.root}")
        loads = self.loads(name)
        replaced = bool(loads) and loads[0].whole
        return self._read(name, loads, schema, () if replaced or name not in self.given else (self.given[name],))

    def read_tag(self, name: str, tag: str, schema: StructType) -> DataFrame:
        """Only the rows that the load of this tag wrote."""
        loads = [x for x in self._loads if x.name == name and x.tag == tag]
        return self._read(name, loads, schema) if loads else self.spark.createDataFrame([], schema)

    def top(self, name: str) -> int | None:
        """The largest cursor key in the table, None if it is empty.  It is kept with each load; only a given table is scanned, once."""
        loads = self.loads(name)
        if loads:
            return loads[-1].top
        if name in self.given and name not in self._given_tops:
            self._given_tops[name] = self.spark.read.parquet(self.given[name]).agg(F.max(self.cursors[name])).first()[0]
        return self._given_tops.get(name)

    # Writing.

    def publish(self, changes: dict[str, DataFrame], tag: str | None = None, whole: Collection[str] = (), check: Callable[[DataFrame], None] | None = None) -> bool:
        """Write rows of one or more tables and make them visible together.

        The rows are added to their tables, or replace them if these are named
        in ``whole``.  ``check`` may raise after looking at the rows as written;
        they are then never listed.  Returns False if ``tag`` was published before.
        """
        if tag is not None and any(self.has_tag(name, tag) for name in changes):
            return False
        load, listed = str(uuid.uuid4()), []
        for name, rows in changes.items():
            rows.write.parquet(f"{self.path(name)}/load={load}")
            staged = self.spark.read.schema(rows.schema).parquet(f"{self.path(name)}/load={load}")
            if check is not None:
                check(staged)
            top = None
            if name in self.cursors:
                tops = [staged.agg(F.max(self.cursors[name])).first()[0], None if name in whole else self.top(name)]
                top = max((x for x in tops if x is not None), default=None)
            listed.append(Load(self._next(), load, name, tag, name in whole, top))
        self._list(listed)
        return True

    def publish_series(self, changes: dict[str, DataFrame], part: str, whole: Collection[str] = ()) -> None:
        """Publish many loads at once: one for each value of the whole number ``part``, a column of all rows, in ascending order.

        Each table is written in one pass.  A table takes no part in the loads
        that have no rows for it.
        """
        series, listed = str(uuid.uuid4()), []
        for name, rows in changes.items():
            keyed = rows.withColumn("load", F.concat_ws("-", F.lit(series), part))
            keyed.drop(part).write.partitionBy("load").mode("append").parquet(self.path(name))
            number = F.substring_index("load", "-", -1).cast("long").alias("part")
            cursor = F.max(self.cursors[name]) if name in self.cursors else F.lit(None).cast("long")
            schema = rows.drop(part).schema.add("load", "string")
            found = self.spark.read.schema(schema).parquet(self.path(name)).where(F.col("load").startswith(series)).groupBy(number).agg(cursor.alias("top")).orderBy("part").collect()
            top = self.top(name) if name in self.cursors and name not in whole else None
            for row in found:
                top = row.top if name in whole else max((x for x in (row.top, top) if x is not None), default=None)
                listed.append(Load(self._next() + row.part, f"{series}-{row.part}", name, None, name in whole, top))
        self._list(sorted(listed))

    def _next(self) -> int:
        return max((x.number for x in self._loads), default=0) + 1

    def _list(self, loads: list[Load]) -> None:
        """Make loads visible: a single file appears by a single rename."""
        self.spark.createDataFrame(loads, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(LOADS))
        self._loads += loads

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create ``name`` empty with ``schema`` if absent; True if created."""
        return not self.exists(name) and self.publish({name: self.spark.createDataFrame([], schema)}, whole=[name])

    def append(self, name: str, rows: DataFrame, tag: str | None = None, key: str | None = None) -> bool:
        """Add ``rows``; False if ``tag`` was published before.

        With ``key`` the rows are checked first: no null key, no key twice, no
        key already stored.  A violation raises :class:`KeyViolation` and leaves
        the table unchanged.
        """
        return self.publish({name: rows}, tag, check=None if key is None else lambda staged: self._check_keys(name, staged, key))

    def replace(self, name: str, rows: DataFrame, check: Callable[[DataFrame], None] | None = None) -> None:
        """Make ``rows`` the whole table, unless ``check`` raises."""
        self.publish({name: rows}, whole=[name], check=check)

    def _check_keys(self, name: str, staged: DataFrame, key: str) -> None:
        stats = staged.agg(
            F.count_if(F.col(key).isNull()).alias("nulls"),
            F.min(key).alias("lo"),
            F.max(key).alias("hi"),
        ).first()
        if stats["nulls"]:
            raise KeyViolation(f"{stats['nulls']} rows with a null {key}")
        if stats["lo"] is None:
            return
        repeated = staged.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise KeyViolation(f"{key} {repeated[0][key]} given twice in the batch")
        if self.exists(name):
            # Only stored keys inside the batch's range can collide; the
            # range predicate reaches the Parquet scan.
            stored = self.read(name, staged.schema).select(key).where(F.col(key).between(stats["lo"], stats["hi"]))
            clash = stored.join(staged.select(key), key, "left_semi").limit(1).collect()
            if clash:
                raise KeyViolation(f"{key} {clash[0][key]} is already stored")
