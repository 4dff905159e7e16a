"""Run a stream until it has caught up, telling its batches apart for good."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_batches(rows: DataFrame, checkpoint: str, handle: Callable[[DataFrame, str], None], mode: str = "append") -> StreamingQuery:
    """Hand what has arrived to ``handle`` batch by batch, then stop.

    With each batch comes a tag that it keeps when it is handed over again
    after a crash.  Batches are numbered per checkpoint, so the tag holds the
    checkpoint's own id, which survives restarts and keeps several streams apart.
    """
    identity: Future[str] = Future()

    def tagged(batch: DataFrame, batch_id: int) -> None:
        handle(batch, f"batch-{identity.result()}-{batch_id:09d}")

    query = rows.writeStream.outputMode(mode).foreachBatch(tagged).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    identity.set_result(query.id.replace("-", ""))
    query.awaitTermination()
    return query
