"""Remove byte strings that an earlier text of the corpus already has.

Long repeated blocks are grouped first, so that a passage is looked at once
however many texts hold it.  What is left is cut into segments, each around one
anchor, and dealt by anchor, so that equal strings meet in one shard.  There
the sorted suffixes of all segments put equal strings side by side.  Of an
anchor with more segments than a shard holds, the strings are dealt one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.arrays import BASES, BYTE_VALUES, chunks, rolling, text_buffer
from matchlens.llm.repeats import SPAN_COLUMNS, Windows, blocks, collapse, first_ids, repeated_blocks, repeated_cells
from matchlens.llm.spans import without_spans
from matchlens.llm.storage import discard, written
from matchlens.llm.suffixes import sorted_suffixes

SHARD_BYTES = 1 << 21
KEYED = SPAN_COLUMNS + ", key1 long, key2 long"


def _narrowed(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments with a string of ``width`` bytes that may be repeated, and where the first such string begins and the last ends.

    A string can only be repeated if the first two thirds of it are.
    """
    segment = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(np.arange(len(data)) + width <= offsets[segment + 1])
    keys = rolling(BYTE_VALUES[0][data], max(1, 2 * width // 3))[at]
    order = np.argsort(keys)
    same = np.concatenate([[False], np.diff(keys[order]) == 0, [False]])
    at = np.sort(at[order[(same[1:] | same[:-1])[: len(at)]]])
    new = np.flatnonzero(np.diff(segment[at], prepend=-1))
    return segment[at[new]], at[new], at[np.append(new[1:], len(at))[: len(new)] - 1] + width


def _repeats(segments: pa.Table, width: int) -> pa.RecordBatch:
    """Strings of ``width`` bytes in ``segments`` that one with a smaller id has too, as spans of bytes."""
    data, offsets = text_buffer(segments["body"])
    rows, low, high = _narrowed(data, offsets, width)
    sizes, ids, starts = high - low, segments["doc_id"].to_numpy()[rows], segments["start"].to_numpy()[rows] + low - offsets[rows]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = data[np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], sizes)]
    text = np.ones(len(data) + len(sizes) + 1, np.uint8)
    text[-1] = 0
    segment = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) + segment
    text[place] = data + np.uint8(2)
    whole = np.arange(len(data)) + width <= offsets[segment + 1]
    owner = np.full(len(text), -1, np.int32)
    owner[place[whole]] = segment[whole]
    at, common = sorted_suffixes(text, width)
    group = np.cumsum(common < width)
    kept = owner[at] >= 0
    at, group = at[kept], group[kept]
    if not len(at):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["doc_id", "begin", "end"])
    first = np.concatenate([[True], group[1:] != group[:-1]])
    least = np.minimum.reduceat(ids[owner[at]], np.flatnonzero(first))[np.cumsum(first) - 1]
    gone = np.sort(at[ids[owner[at]] > least])
    new = np.ones(len(gone), bool)
    new[1:] = (np.diff(gone) > 1) | (owner[gone[1:]] != owner[gone[:-1]])
    begin, end = gone[new], gone[np.append(new[1:], True)] if len(gone) else gone
    of = owner[begin]
    shift = starts[of] - offsets[of] - of
    return pa.RecordBatch.from_arrays([pa.array(ids[of]), pa.array(begin + shift), pa.array(end + shift + width)], ["doc_id", "begin", "end"])


def _settled(segments: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Spans of all repeats in ``segments``: whole segments that a smaller id has too, then strings of those left.

    Equal strings have equal anchors, so a segment whose anchor no other text has needs no sorting.
    """
    ids, start, windows = (segments[c].to_numpy() for c in ("doc_id", "start", "windows"))
    gone = segments["body"].is_null().to_numpy().copy()
    high, low = text_buffer(segments["digest"])[0].copy().view(np.int64).reshape(-1, 2).T
    order = np.lexsort((ids, high))
    gone[order] |= ids[order] > first_ids(high[order], low[order], ids[order])[0]
    yield pa.RecordBatch.from_arrays([pa.array(x[gone]) for x in (ids, start, start + windows + width - 1)], ["doc_id", "begin", "end"])
    left = np.flatnonzero(~gone)
    anchors, ids = segments["anchor"].to_numpy()[left], ids[left]
    order = np.lexsort((ids, anchors))
    first = np.flatnonzero(np.diff(anchors[order], prepend=anchors[order[:1]] - 1))
    alone = ids[order[first]] == ids[order[np.append(first[1:], len(order)) - 1]] if len(order) else np.zeros(0, bool)
    shared = left[order[~np.repeat(alone, np.diff(first, append=len(order)))]]
    yield _repeats(segments.take(pa.array(np.sort(shared))), width)


def _keyed(spans: list[np.ndarray], keys: list[np.ndarray] | None = None) -> pa.RecordBatch:
    """Spans with the keys of their strings, or without keys if they are known to be repeats."""
    keys = [pa.nulls(len(spans[0]), pa.int64())] * 2 if keys is None else [pa.array(k.view(np.int64)) for k in keys]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in spans), *keys], [c.split()[0] for c in KEYED.split(", ")])


def _strings(segments: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Each string of ``width`` bytes in ``segments`` with a 128-bit key; segments without a body are repeats."""
    for batch in segments.to_batches():
        ids, start, windows = (batch.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
        gone = batch.column("body").is_null().to_numpy(zero_copy_only=False)
        yield _keyed([x[gone] for x in (ids, start, start + windows + width - 1)])
        for chunk in chunks(batch.column("body")):
            segment = np.repeat(np.arange(len(chunk.rows)), np.diff(chunk.offsets))
            at = np.flatnonzero(np.arange(len(chunk.data)) + width <= chunk.offsets[segment + 1])
            rows = chunk.rows[segment[at]]
            begin = start[rows] + at - chunk.offsets[segment[at]]
            yield _keyed([ids[rows], begin, begin + width], [rolling(v[chunk.data], width, base)[at] for v, base in zip(BYTE_VALUES, BASES, strict=True)])


def repeated_strings(segments: DataFrame, width: int) -> DataFrame:
    """Spans of the ``width``-byte strings in ``segments`` that also start in a smaller ``doc_id``.

    Segments come sorted by anchor, from Spark's own sort, and are taken in
    shards of about ``SHARD_BYTES`` that never part an anchor.  An anchor that
    outgrows a shard is passed on string by string as it is read, so a task
    never holds it as a whole, and equal strings are grouped by their keys.
    """

    def settled(segments: pa.Table) -> Iterator[pa.RecordBatch]:
        for spans in _settled(segments, width):
            yield _keyed([c.to_numpy() for c in spans.columns])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, outgrown = [], 0, None
        for batch in batches:
            if outgrown is not None:
                end = int(np.searchsorted(batch.column(0).to_numpy(), outgrown, "right"))
                yield from _strings(pa.Table.from_batches([batch.slice(0, end)]), width)
                batch = batch.slice(end)
            if not batch.num_rows:
                continue
            outgrown = None
            held.append(batch)
            size += batch.column("body").nbytes
            if size > SHARD_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield from settled(table.slice(0, cut))
                last = table.slice(cut)
                held, size = last.to_batches(), last["body"].nbytes
                if size > SHARD_BYTES:
                    yield from _strings(last, width)
                    held, size, outgrown = [], 0, anchors[-1]
        if held:
            yield from settled(pa.Table.from_batches(held))

    dealt = segments.select("anchor", "doc_id", "start", "windows", "digest", "body").repartition("anchor").sortWithinPartitions("anchor")
    spans = written(dealt.mapInArrow(found, KEYED), "spans")
    strings = spans.where("key1 is not null")
    firsts = strings.groupBy("key1", "key2").agg(F.min("doc_id").alias("first_id"))
    later = strings.join(firsts, ["key1", "key2"]).where("doc_id > first_id")
    return spans.where("key1 is null").select("doc_id", "begin", "end").unionByName(later.select("doc_id", "begin", "end"))


def drop_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts in a text with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are carried along.
    Returns ``row`` (the input row as a struct), ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept_bytes``, the bytes left; a
    cut may fall inside a character.

    A null text is empty.  A text shorter than ``width`` is kept whole.  Rows
    with a null id are kept whole and repeat nothing.  Rows that share an id
    count as one text and lose the same places.
    """
    kind = Windows(by_word=False, width=width, gram=min(16, width))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("start"), "text")
    found = repeated_blocks(texts, kind)
    long_spans, rest = (written(part, "blocks") for part in collapse(found, width))
    discard(found)
    segments = blocks(rest, "body", kind, repeated_cells(rest, "body", kind), per_anchor=True)
    spans = long_spans.unionByName(repeated_strings(segments, width))
    discard(rest)
    cut = without_spans(docs, spans, by_word=False)
    return cut.select("row", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", F.col("kept").alias("kept_bytes"))


def string_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 50 bytes leaves of each document."""
    cut = drop_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
