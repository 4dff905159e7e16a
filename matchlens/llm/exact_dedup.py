"""Group equal texts by merging sorted runs of digests in a tree.

Each partition of the corpus first reduces its rows to a run: one entry per
distinct text, with the best row seen and the number of rows.  In every round
``2 ** bits`` runs whose numbers differ in the lowest bits are merged into one,
until one run is left.  The outcome then travels down the same tree, so a text
that a third of all rows share is still handled in pieces, one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import written

BLANKS = r"[\x20\x09-\x0D]+"
KEY = ["digest", "n_bytes", "second_digest"]


def _merged(entries: DataFrame) -> DataFrame:
    """One entry for each run and text: the row that stays so far and the rows counted; sorted by digest."""
    best = F.max(F.struct("best.n_points", "best.minus_id")).alias("best")
    return entries.groupBy("run", *KEY).agg(best, F.sum("size").alias("size")).sortWithinPartitions("run", *KEY)


def exact_groups(docs: DataFrame, bits: int = 3) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the group of equal texts it is in.

    Texts are equal when they are identical without blanks, tabs, line feeds,
    vertical tabs, form feeds and returns; a null text counts as empty.  The
    row with the most code points in its original text stays, then the one
    with the smallest id.  A match of SHA-256 digests is verified in every
    round by the length and a second digest.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row.  Rows given twice under one id
    both count and stay or go together.  A row with a null id stays only if no
    other row of its length is in its group.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(F.spark_partition_id().alias("run"), F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("n_points"), F.regexp_replace(text, BLANKS, "").alias("bare"))
    digests = written(bare.select("run", "doc_id", "n_points", F.sha2(F.col("bare").cast("binary"), 256).alias("digest"), F.octet_length("bare").alias("n_bytes"), F.xxhash64("bare").alias("second_digest")), "digests")
    entries = digests.select("run", *KEY, F.struct("n_points", (-F.col("doc_id")).alias("minus_id")).alias("best"), F.lit(1).cast("long").alias("size"))
    levels = [written(_merged(entries), "run")]
    last = digests.agg(F.max("run")).first()[0] or 0
    while last > 0:
        last >>= bits
        levels.append(written(_merged(levels[-1].withColumn("run", F.shiftright("run", bits))), "run"))
    outcome = levels.pop()
    while levels:
        below = levels.pop().select("run", *KEY)
        above = outcome.withColumnRenamed("run", "above")
        outcome = below.withColumn("above", F.shiftright("run", bits)).join(above, ["above", *KEY]).drop("above")
    found = digests.join(outcome, ["run", *KEY])
    keep_id = -F.col("best.minus_id")
    return found.select("doc_id", keep_id.alias("keep_id"), F.col("size").alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when equal texts are reduced to one; columns unchanged."""
    dropped = exact_groups(docs).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document is in, and the document that stays of it."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
