"""Remove word sequences that an earlier text of the corpus already has.

A count-min sketch over all texts tells which 13-word windows may occur more
than once; only those are grouped, and exactly: first as whole blocks, then,
for blocks that differ, window by window under a 128-bit key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import BASES, chunks, mix, rolling, word_hashes, words
from matchlens.llm.repeats import SPAN_COLUMNS, Windows, collapse, estimated_repeated, first_ids, repeated_blocks, repeated_cells, scan
from matchlens.llm.spans import without_spans
from matchlens.llm.storage import discard, written


KEYED = "key1 long, key2 long, doc_id long, begin long, end long, decided boolean"


def repeated_windows(found: DataFrame, width: int) -> DataFrame:
    """Spans of the windows in ``found`` (blocks) that also start in a smaller ``doc_id``.

    A task decides what it can by itself: of the windows with one key that it
    meets together, only those of the smallest id are compared with other
    tasks' windows.  The rest are dealt as spans under numbers of their own, so
    a passage that very many texts hold doesn't gather in one task.
    """
    kind = Windows(by_word=True, width=width, gram=width)
    repeated = repeated_cells(found, "body", kind)
    names = [c.split()[0] for c in KEYED.split(", ")]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = repeated.value
        for batch in batches:
            ids, starts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for chunk in chunks(batch.column(2)):
                seen, items = scan(chunk, kind), words(chunk)
                kept = np.flatnonzero(seen.valid)
                kept = kept[estimated_repeated(seen.anchor[kept], bitmap)]
                rows = chunk.rows[seen.text[kept]]
                key1, key2 = (rolling(word_hashes(chunk, items, which), width, BASES[which])[kept].view(np.int64) for which in (0, 1))
                doc, begin = ids[rows], starts[rows] + kept - seen.first[seen.text[kept]]
                order = np.lexsort((doc, key1))
                decided = np.zeros(len(kept), bool)
                decided[order] = doc[order] > first_ids(key1[order], key2[order], doc[order])[0]
                gone, left = np.flatnonzero(decided), np.flatnonzero(~decided)
                new = np.ones(len(gone) + 1, bool)
                new[1:-1] = (np.diff(begin[gone]) != 1) | (rows[gone[1:]] != rows[gone[:-1]])
                low, high = gone[new[:-1]], gone[new[1:]]
                spread = mix(doc[low].astype(np.uint64), 11) ^ mix(begin[low].astype(np.uint64), 12)
                columns = [(key1[left], spread.view(np.int64)), (key2[left], np.zeros(len(low), np.int64)), (doc[left], doc[low]), (begin[left], begin[low]), (begin[left] + width, begin[high] + width), (np.zeros(len(left), bool), np.ones(len(low), bool))]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by key and then id, so the first row of a key has its smallest id, also if the key began in an earlier batch."""
        last = None
        for batch in batches:
            key1, key2, ids, begin, end, gone = (c.to_numpy(zero_copy_only=False).copy() for c in batch.columns)
            rows = np.flatnonzero(~gone)
            if len(rows):
                first, run = first_ids(key1[rows], key2[rows], ids[rows])
                if last and last[:2] == (key1[rows[0]], key2[rows[0]]):
                    first[run == 1] = last[2]
                last = (key1[rows[-1]], key2[rows[-1]], first[-1])
                gone[rows] = ids[rows] > first
            yield pa.RecordBatch.from_arrays([pa.array(x[gone]) for x in (ids, begin, end)], ["doc_id", "begin", "end"])

    keys = found.select("doc_id", "start", "body").mapInArrow(keyed, KEYED)
    return keys.repartition("key1").sortWithinPartitions("key1", "key2", "doc_id").mapInArrow(later, SPAN_COLUMNS)


def drop_repeated_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove each word covered by a ``width``-word window that also starts in a text with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are carried along.
    Returns ``row`` (the input row as a struct), ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by one blank.

    A null text has no words.  A text shorter than the window is kept whole.
    Rows with a null id are kept whole and repeat nothing.  Rows that share an
    id count as one text and lose the same word positions.
    """
    kind = Windows(by_word=True, width=width, gram=min(8, width))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("start"), "text")
    found = repeated_blocks(texts, kind)
    long_spans, rest = (written(part, "blocks") for part in collapse(found, width))
    discard(found)
    spans = long_spans.unionByName(written(repeated_windows(rest, width), "spans"))
    discard(rest)
    cut = without_spans(docs, spans, by_word=True)
    return cut.select("row", F.col("n_items").alias("n_words"), "n_removed", F.col("kept").cast("string").alias("kept_text"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated windows cut from ``text``; a text that repeats nothing keeps its white space.

    ``n_chars``, if there, is counted anew for texts that were cut; other columns are unchanged.
    """
    cut = drop_repeated_windows(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    columns = [F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns]
    return cut.select(columns)


def window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 13-word windows leaves of each document."""
    cut = drop_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
