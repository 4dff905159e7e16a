"""The incremental load as a Structured Streaming job, with running counts.

Responses land as Parquet files in a landing folder.  The stream reads them
with the declared response schema and hands each micro-batch to the same
load as the batch job (:func:`matchlens.plans.sync.sync`), which sorts the
batch's responses into landing order and takes the cursor from the stored
table, so the result does not depend on how responses fall into batches as
long as files land in landing order.

Exactly once, across stops and crashes:

* the file source's checkpoint records which files each batch consumed;
* every commit a batch makes is tagged with its batch id, and a tag already
  in the store is not written again, so a batch replayed after a crash
  changes nothing it had already committed;
* responses already in the sync log are skipped.

With ``keep_counts``, each batch also appends the per-hero and per-pair
outcome counts of the rows it committed.  Reports then sum these small
increments instead of rescanning the match table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchlens.operators.stats import id_outcome_counts, pair_outcome_counts
from matchlens.plans.sync import MATCHES, sync
from matchlens.schemas import MATCH_SCHEMA, RESPONSE_SCHEMA
from matchlens.sources.feed import DEFAULT_GAME_MODE, DEFAULT_LOBBY_TYPE
from matchlens.sources.store import TableStore
from matchlens.streaming.batches import run_batches

HERO_COUNTS = "hero_outcome_counts"
PAIR_COUNTS = "pair_outcome_counts"
HERO_COUNTS_SCHEMA = "id int, wins long, total long"
PAIR_COUNTS_SCHEMA = "id1 int, id2 int, wins long, total long"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def add_counts(store: TableStore, matches: DataFrame, tag: str) -> None:
    """Add the outcome counts of ``matches`` under ``tag``."""
    store.publish({
        HERO_COUNTS: id_outcome_counts(matches).select("id", "wins", "total"),
        PAIR_COUNTS: pair_outcome_counts(matches).select("id1", "id2", "wins", "total"),
    }, tag)


def start_counts(store: TableStore) -> None:
    """Seed the count tables from the stored matches, once."""
    if not store.has_tag(HERO_COUNTS, "base"):
        add_counts(store, store.read(MATCHES, MATCH_SCHEMA), "base")


def hero_counts(store: TableStore) -> DataFrame:
    return store.read(HERO_COUNTS, _schema(store.spark, HERO_COUNTS_SCHEMA))


def pair_counts(store: TableStore) -> DataFrame:
    return store.read(PAIR_COUNTS, _schema(store.spark, PAIR_COUNTS_SCHEMA))


def stream_sync(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                keep_counts: bool = False, max_files_per_trigger: int | None = None,
                lobby_type: int = DEFAULT_LOBBY_TYPE, game_mode: int = DEFAULT_GAME_MODE) -> StreamingQuery:
    """Consume what has landed, load it batch by batch, then stop.

    Returns the finished query; its ``recentProgress`` shows the batches.
    """
    if keep_counts:
        start_counts(store)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(landing)

    def load_batch(batch: DataFrame, tag: str) -> None:
        sync(store, batch, lobby_type, game_mode, run_tag=tag)
        if keep_counts:
            add_counts(store, store.read_tag(MATCHES, tag, MATCH_SCHEMA), tag)

    return run_batches(responses, checkpoint, load_batch)
