"""Find stretches of a text that repeat the same few words over and over, and reduce each to one round.

A run of period q and at least 4 q words holds an aligned block of L words, L
being the smallest power of two from q on, that occurs again q words before or
after.  As the block is no shorter than q, that is also its nearest occurrence.
So each block asks an index of its text for its nearest occurrences within L
words on either side.  The occurrences of neighbouring blocks form progressions
whose steps are the candidate periods; each is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.arrays import Chunk, Words, chunks, words
from matchlens.llm.pattern_index import WaveletTree, ordered_blocks

ROUNDS, LEAST_WORDS = 4, 6
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _codes(chunk: Chunk, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct word, with a number of its own before, between and after the texts; and where these stand."""
    bounds = np.stack([found.begin, found.end], 1).ravel().astype(np.int64)
    # Words and the gaps between them, as one array over the bytes of the texts.
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(0, len(bounds) - 1), [None, pa.py_buffer(bounds), pa.py_buffer(chunk.data)])
    numbers = pieces.dictionary_encode().indices.to_numpy()[::2]
    edges = found.first + np.arange(len(found.first))
    codes = np.zeros(len(numbers) + len(edges), np.int64)
    codes[np.arange(len(numbers)) + found.text + 1] = numbers
    codes[edges] = numbers.max(initial=0) + 1 + np.arange(len(edges))
    return codes, edges


def _extended(codes: np.ndarray, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
    """Move each place on by ``way`` while its item equals the one a period back; stops at the text's edge at the latest."""
    at, open_, width = at.copy(), np.arange(len(at)), 8
    while len(open_):
        ahead = np.clip(at[open_, None] + way * np.arange(width), 0, len(codes) - 1)
        same = codes[ahead] == codes[np.clip(ahead - way * period[open_, None], 0, len(codes) - 1)]
        steps = np.where(same.all(1), width, same.argmin(1))
        at[open_] += way * steps
        open_, width = open_[steps == width], min(2 * width, 1 << 12)
    return at


def runs(codes: np.ndarray, longest_text: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and smallest period of every run in ``codes``, by begin and then period.

    Texts of at most ``longest_text`` items stand between items that occur only once.
    """
    order, blocks = ordered_blocks(codes, max(2, longest_text // 2))
    before, after = WaveletTree(order).neighbours(blocks.low, blocks.high, blocks.begin)
    begins, ends, periods = [], [], []
    for step, begin in ((blocks.begin - before, before), (after - blocks.begin, blocks.begin)):
        near = (step <= blocks.length) & ((2 * step > blocks.length) | (blocks.length == 2))
        begins.append(begin[near])
        ends.append((begin + step + blocks.length)[near])
        periods.append(step[near])
    begin, end, period = (np.concatenate(x) for x in (begins, ends, periods))
    by_period = np.lexsort((begin, period))
    begin, end, period = begin[by_period], end[by_period], period[by_period]
    # Stretches of one period that share a whole round belong to the same run.
    new = np.ones(len(begin), bool)
    new[1:] = (period[1:] != period[:-1]) | (begin[1:] + period[1:] > end[:-1])
    begin, end, period = begin[new], end[np.append(new[1:], True)[: len(new)]], period[new]
    begin = _extended(codes, begin - 1, period, -1) + 1
    end = _extended(codes, end, period, 1)
    long = end - begin >= np.maximum(LEAST_WORDS, ROUNDS * period)
    found = np.unique(np.stack([begin, period, end], 1)[long], axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _joined(chunk: Chunk, found: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words where ``kept`` is true, with one blank between them."""
    left = np.flatnonzero(kept)
    follows = np.append(found.text[left][1:] == found.text[left][:-1], False)[: len(left)]
    inside = np.zeros(len(chunk.data) + 2, np.int8)
    inside[found.begin[left]] += 1
    inside[found.end[left] + follows] -= 1
    inside = np.cumsum(inside[:-2], dtype=np.int8).astype(bool)
    data = chunk.data.copy()
    data[found.end[left][follows]] = 0x20
    bounds = np.append(0, np.cumsum(inside))[chunk.offsets]
    return pa.LargeStringArray.from_buffers(len(chunk.rows), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def collapse_runs(docs: DataFrame, *carried: Column) -> DataFrame:
    """The runs of each row's whole ``text``, and the text with each run reduced to its first round.

    Words are stretches of characters other than blank, tab, line feed,
    vertical tab, form feed and return.  A run is a stretch of at least six
    words and four rounds of its smallest period that can't be made longer.
    Runs may overlap; a word goes if any run has it after its first round.

    Returns the columns ``carried``, ``runs`` (``start`` counted in words from
    0, ``length``, ``period``; by start, then period) and ``collapsed``, the
    words left with one blank between them.  A null or empty text has no runs
    and becomes empty.  Every row counts by itself, whatever its id.  The memory
    of a task grows with its longest text, about 400 bytes for each word.
    """
    rows = docs.select(F.struct(*carried).alias("carried"), "text")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = words(chunk)
                codes, edges = _codes(chunk, found)
                begin, end, period = runs(codes, int(np.diff(found.first).max()))
                text = np.searchsorted(edges, begin) - 1
                depth = np.zeros(len(codes) + 1, np.int64)
                np.add.at(depth, begin + period, 1)
                np.add.at(depth, end, -1)
                kept = np.cumsum(depth[:-1]) == 0
                kept = kept[np.arange(len(found.begin)) + found.text + 1]
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (begin - edges[text] - 1, end - begin, period)], RUN.names)
                lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(chunk.rows) + 1)).astype(np.int32), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.rows[0], len(chunk.rows)), lists, _joined(chunk, found, kept)], ["carried", "runs", "collapsed"])

    schema = rows.select("carried").schema.add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return rows.mapInArrow(collapsed, schema).select("carried.*", "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document how many runs its text has, that with the most rounds, and digests of all runs and of the collapsed text.

    Of runs with equally many rounds the first by start, then by period, is
    taken; a text without runs has nulls there.  A digest is the SHA-256 of the
    collapsed text, or of a line ``start,length,period`` for each run.
    """
    found = collapse_runs(docs, F.col("doc_id"))
    # Cross products compare length / period exactly.
    more = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), more.alias("most"), F.array_join(lines, "").alias("lines"), "collapsed")
    return found.select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
