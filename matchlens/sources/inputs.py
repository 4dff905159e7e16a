"""Readers for the four input tables, each bound to its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.schemas import HERO_SCHEMA, MATCH_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet match table (``public_matches`` columns)."""
    return _read(spark, path, MATCH_SCHEMA)


def read_heroes(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet roster (``heroes`` columns)."""
    return _read(spark, path, HERO_SCHEMA)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Roster snapshots as fetched, one ``snapshot_id`` per fetch."""
    return _read(spark, path, SNAPSHOT_SCHEMA)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed responses (raw JSON bodies)."""
    return _read(spark, path, RESPONSE_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def matches_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_matches(spark, table_path(folder, "public_matches"))


def heroes_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_heroes(spark, table_path(folder, "heroes"))


def snapshots_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshots(spark, table_path(folder, "hero_snapshots"))


def responses_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_responses(spark, table_path(folder, "feed_responses"))
