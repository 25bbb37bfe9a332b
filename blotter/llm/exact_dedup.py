"""Exact copies of texts, with frequent texts kept out of the shuffle.

A Misra-Gries summary per partition finds the digests that a large share of all
rows carry.  There are at most as many as the summary has counters, so their
winners are broadcast and their rows never move.  All other digests are shuffled
as usual, and none of them is frequent enough to fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import keep_rows, row_key, settle
from blotter.sources.tables import read_table

#: Counters of a Misra-Gries summary: the most digests that are ever broadcast.
COUNTERS = 1000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _summaries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch["digest"].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"digest": held.index.astype(object), "seen": held.to_numpy("int64")})
    return summarise


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every ``digest`` held by over ``2 / counters`` of the rows, and at most ``counters`` in all.

    A summary of ``n`` rows counts a digest at most ``n / (counters + 1)`` short,
    so the sums over all partitions keep each digest above that share.
    """
    least = rows.count() / counters
    found = rows.select("digest").mapInPandas(_summaries(counters), "digest binary, seen bigint")
    return found.groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least).select("digest")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``, saying which copy of its text stays.

    Texts are equal when they agree after removing ASCII white space; NULL is
    the empty text.  Of equal texts the row with the most characters stays, then
    the smallest id, NULL last; of fully repeated rows any single one.  An empty
    table gives an empty result.  Other columns of ``docs`` are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = settle(docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
        F.monotonically_increasing_id().alias("place"), F.length(text).alias("chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest")))
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "place")
    frequent = settle(frequent_digests(rows, counters))
    held = rows.join(F.broadcast(frequent), "digest", "left_semi")
    winners = held.groupBy("digest").agg(F.min(order).alias("winner"), F.count("*").alias("group_size"))
    common = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (rows.join(F.broadcast(frequent), "digest", "left_anti")
            .withColumn("winner", F.min(order).over(group))
            .withColumn("group_size", F.count("*").over(group)))
    return common.unionByName(rare).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("winner.place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row_key")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts; columns stay as they are."""
    return keep_rows(docs, exact_copies(docs))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all ``documents``."""
    return exact_copies(read_table(spark, tables_dir, "documents")).drop("row_key")
