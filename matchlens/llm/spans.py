"""Cut spans of words or bytes out of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.arrays import chunks, words


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def without_spans(docs: DataFrame, spans: DataFrame, by_word: bool) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with the counts and ``kept``: its text without the spans.

    ``spans`` has ``doc_id``, ``begin`` and ``end``, counted in words or bytes
    of the text; they may overlap.  With ``by_word`` the words kept are joined
    by one blank; else ``kept`` is the concatenation of the bytes left.  A row
    whose id is null keeps its whole text.
    """
    grouped = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("cuts"))
    grouped = grouped.select(F.col("doc_id").alias("cut_id"), F.col("cuts.begin").alias("begins"), F.col("cuts.end").alias("ends"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = rows.join(grouped.hint("shuffle_hash"), F.col("row.doc_id") == F.col("cut_id"), "left").select("row", F.col("row.text").alias("text"), "begins", "ends")
    schema = T.StructType([T.StructField("row", docs.schema), *(T.StructField(n, T.LongType()) for n in ("n_items", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, runs, kept = [], [], [], []
            cuts = [[np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in batch.column(i).to_pylist()] for i in (2, 3)]
            for chunk in chunks(batch.column(1)):
                data = chunk.data.tobytes()
                found = words(chunk) if by_word else None
                first = found.first if by_word else chunk.offsets
                for k, row in enumerate(chunk.rows):
                    n, low = int(first[k + 1] - first[k]), int(first[k])
                    depth = np.zeros(n + 1, np.int64)
                    np.add.at(depth, np.minimum(cuts[0][row], n), 1)
                    np.add.at(depth, np.minimum(cuts[1][row], n), -1)
                    gone = np.cumsum(depth[:n]) > 0
                    totals.append(n)
                    removed.append(int(gone.sum()))
                    runs.append(len(_runs(gone)[0]))
                    if by_word:
                        left = np.flatnonzero(~gone) + low
                        kept.append(b" ".join([data[a:b] for a, b in zip(found.begin[left].tolist(), found.end[left].tolist(), strict=True)]))
                    else:
                        kept.append(b"".join([data[low + a : low + b] for a, b in zip(*(x.tolist() for x in _runs(~gone)), strict=True)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (totals, removed, runs)), pa.array(kept, pa.binary())], schema.names)

    return joined.mapInArrow(cut, schema)
