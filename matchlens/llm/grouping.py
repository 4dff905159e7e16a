"""Rows that share a key, brought together and handed to Python one group at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.storage import written


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows where the first column changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(rows: DataFrame, key: str, compute: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``compute`` to the rows of each value of ``key``, a long; groups must be of a bounded size.

    Many small groups cost little, as a task handles all of its own in one go.
    """

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            yield compute(group)

    columns = [key, *(c for c in rows.columns if c != key)]
    return rows.select(columns).repartition(key).sortWithinPartitions(key).mapInArrow(computed, schema)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Connected components: ``node`` and ``component``, its smallest reachable node, for all nodes of ``edges`` (``a``, ``b``).

    In turn, every node links its larger neighbours and then its smaller ones to
    the smallest node it knows, until the links are stars.  The number of
    rounds grows with the logarithm of the graph, and no step holds more than a
    node's neighbours; a hub is split as each link is reduced by a join.
    """

    def linked(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select("a", "b")
        if larger:
            both = both.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        out = both.join(least, "a")
        if larger:
            return out.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        turned = out.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return turned.unionByName(least.where("a != root").select("a", F.col("root").alias("b"))).distinct()

    links = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        turned = written(linked(linked(links, True), False), "links")
        print_ = [df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for df in (links, turned)]
        links = turned
        if print_[0] == print_[1]:
            break
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
