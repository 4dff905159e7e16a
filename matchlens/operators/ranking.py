"""Order statistics over a key column without funnelling rows into one task.

``orderBy(key).limit(n)`` plans as a top-k whose final merge receives up to
``n`` rows from *every* partition in a single task.  For a page of 100,000
rows over thousands of partitions that is the whole table's worth of keys in
one place.  The helpers here instead narrow a key range with a few distributed
histogram passes (each returns at most ``buckets`` rows to the driver) until
the remaining bracket is small, so the limit becomes a plain range predicate
that Parquet row-group statistics can serve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
DEFAULT_FINAL_ROWS = 200_000


@dataclass(frozen=True)
class KeyCut:
    """The ``k`` smallest rows are those with ``key < at`` plus ``at_count``
    rows with ``key == at``.  ``at`` is None when the input has at most ``k``
    rows with a non-null key (then every such row is among the smallest)."""

    at: int | None
    at_count: int


def smallest_cut(df: DataFrame, key: str, k: int, buckets: int = DEFAULT_BUCKETS,
                 final_rows: int = DEFAULT_FINAL_ROWS) -> KeyCut:
    """Find the cut for the ``k`` smallest non-null integer keys of ``df``."""
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    row = keys.agg(F.min("_k").alias("lo"), F.max("_k").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    n = row["n"]
    if k <= 0:
        return KeyCut(at=None, at_count=0) if n == 0 else KeyCut(at=row["lo"] - 1, at_count=0)
    if n <= k:
        return KeyCut(at=None, at_count=0)
    lo, hi, need, in_range = int(row["lo"]), int(row["hi"]), k, n
    while in_range > final_rows and hi > lo:
        width = -(-(hi - lo + 1) // buckets)
        bucket = F.floor((F.col("_k").cast("decimal(20,0)") - F.lit(lo)) / F.lit(width)).cast("long")
        hist = (
            keys.where(F.col("_k").between(lo, hi))
            .groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        seen = 0
        for b, c in sorted((r["b"], r["c"]) for r in hist):
            if seen + c >= need:
                need -= seen
                lo, hi, in_range = lo + b * width, min(hi, lo + (b + 1) * width - 1), c
                break
            seen += c
    bracket = keys.where(F.col("_k").between(lo, hi))
    if hi == lo:
        return KeyCut(at=lo, at_count=need)
    top = bracket.orderBy("_k").limit(need).groupBy("_k").agg(F.count(F.lit(1)).alias("c")).collect()
    last = max(r["_k"] for r in top)
    return KeyCut(at=int(last), at_count=int(next(r["c"] for r in top if r["_k"] == last)))


def smallest_rows(df: DataFrame, key: str, k: int, tie_order: list[str] | None = None) -> DataFrame:
    """The ``k`` rows of ``df`` with the smallest non-null ``key``.

    Rows sharing the boundary key are taken in ``tie_order`` (default: all
    columns) so the result is deterministic.
    """
    cut = smallest_cut(df, key, k)
    present = df.where(F.col(key).isNotNull())
    if cut.at is None:
        return present
    below = present.where(F.col(key) < F.lit(cut.at))
    if cut.at_count == 0:
        return below
    ties = present.where(F.col(key) == F.lit(cut.at))
    if ties.count() == cut.at_count:
        # Every row of the boundary key is taken (always so for a unique
        # key): the result is a plain range predicate.
        return present.where(F.col(key) <= F.lit(cut.at))
    order = tie_order or [c for c in df.columns if c != key]
    ordered_ties = ties.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(cut.at_count)
    return below.unionByName(ordered_ties)


def dense_positions(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Distinct non-null values of ``key`` with their 1-based rank, ``pos``.

    The keys are range-partitioned and sorted, written out with a reliable
    checkpoint so that partition ids and row order are fixed, then each row's
    rank is its partition's offset plus its index within the partition.  Only
    one count per partition reaches the driver.
    """
    ranged = (
        df.select(F.col(key).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .repartitionByRange(partitions, key)
        .sortWithinPartitions(key)
        .checkpoint(eager=True)
    )
    tagged = ranged.select(
        key,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = sorted((r["_pid"], r["c"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, total = [], 0
    for pid, c in counts:
        offsets.extend([F.lit(pid), F.lit(total)])
        total += c
    if not offsets:
        return tagged.select(key, F.lit(0).cast("long").alias("pos")).where(F.lit(False))
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")).cast("long")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.select(key, (offset + index + F.lit(1)).alias("pos"))
