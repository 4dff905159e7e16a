"""The table store: given tables read in place, recorded key maxima, loads that appear whole or not at all."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of, same_rows
from matchlens.operators.quality import batch_key_violations
from matchlens.plans import reports
from matchlens.plans.loader import attach_store
from matchlens.plans.sync import MATCHES, store_cursor, sync_rows
from matchlens.schemas import MATCH_SCHEMA
from matchlens.sources.inputs import matches_in, table_path
from matchlens.sources.store import KeyViolation, TableStore


def _row(mid):
    """A made-up match row."""
    return (mid, True, 0, 0, 7, 22, None, None, [1, 2], [3, 4])


def test_attach_reads_in_place_and_appends_beside(spark, small):
    root = tempfile.mkdtemp(prefix="matchlens-test-attach-")
    source = table_path(small, "public_matches")
    before = os.path.getmtime(source)
    store = attach_store(spark, root, source, table_path(small, "heroes"))
    original = matches_in(spark, small)
    top = original.agg(F.max("match_id")).first()[0]
    assert store_cursor(store) == top
    ok, detail = same_rows(rows_of(store.read(MATCHES, MATCH_SCHEMA)), rows_of(original))
    assert ok, detail
    sync_rows(store, spark.createDataFrame([_row(top + 1), _row(top + 2)], MATCH_SCHEMA))
    assert store_cursor(store) == top + 2
    assert store.read(MATCHES, MATCH_SCHEMA).count() == original.count() + 2
    assert os.path.getmtime(source) == before


def test_cursor_is_kept_with_each_load(spark):
    root = tempfile.mkdtemp(prefix="matchlens-test-max-")
    store = TableStore(spark, root)
    store.ensure(MATCHES, MATCH_SCHEMA)
    assert store_cursor(store) == 0
    store.append(MATCHES, spark.createDataFrame([_row(5), _row(9)], MATCH_SCHEMA))
    store.append(MATCHES, spark.createDataFrame([_row(7)], MATCH_SCHEMA))
    assert [x.top for x in store.loads(MATCHES)] == [None, 9, 9]
    assert store_cursor(TableStore(spark, root)) == 9
    store.replace(MATCHES, spark.createDataFrame([_row(4)], MATCH_SCHEMA))
    assert store_cursor(TableStore(spark, root)) == 4


def test_failed_check_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="matchlens-test-fail-")
    store = TableStore(spark, root)
    store.ensure(MATCHES, MATCH_SCHEMA)
    with pytest.raises(KeyViolation):
        store.append(MATCHES, spark.createDataFrame([_row(1), _row(1)], MATCH_SCHEMA), key="match_id")
    for reader in (store, TableStore(spark, root)):
        assert len(reader.loads(MATCHES)) == 1
        assert reader.read(MATCHES, MATCH_SCHEMA).count() == 0


def test_tables_of_one_load_appear_together(spark):
    root = tempfile.mkdtemp(prefix="matchlens-test-both-")
    store = TableStore(spark, root)
    good, broken = (spark.createDataFrame([_row(1)], MATCH_SCHEMA).withColumn("duration", F.expr(x).cast("int")) for x in ("1", "raise_error('stopped')"))
    with pytest.raises(Exception, match="stopped"):
        store.publish({"one": good, "other": broken})
    assert not any(reader.exists(name) for reader in (store, TableStore(spark, root)) for name in ("one", "other"))
    store.publish({"one": good, "other": good})
    assert all(TableStore(spark, root).read(name, good.schema).count() == 1 for name in ("one", "other"))


def test_tagged_append_is_written_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="matchlens-test-tag-"))
    batch = spark.createDataFrame([_row(1)], MATCH_SCHEMA)
    assert store.append(MATCHES, batch, tag="batch-1")
    assert not store.append(MATCHES, batch, tag="batch-1")
    assert store.read(MATCHES, MATCH_SCHEMA).count() == 1


def test_batch_key_violations(spark):
    stored = spark.createDataFrame([_row(1), _row(2)], MATCH_SCHEMA)
    batch = spark.createDataFrame([_row(2), _row(3), _row(3), _row(None)], MATCH_SCHEMA)
    got = sorted((r.match_id or 0, r.reason, r.rows) for r in batch_key_violations(batch, stored, "match_id").collect())
    assert got == [(0, "null", 1), (2, "stored", 1), (3, "repeated", 2)]


def test_match_subset(spark, small):
    matches = matches_in(spark, small)
    ids = sorted(r.match_id for r in matches.select("match_id").collect())
    subset = reports.match_subset(matches, predicate=F.col("lobby_type") == 7, limit=100)
    expected = sorted(r.match_id for r in matches.where("lobby_type = 7").orderBy("match_id").limit(100).collect())
    assert sorted(r.match_id for r in subset.collect()) == expected
    assert reports.match_subset(matches).count() == len(ids)
