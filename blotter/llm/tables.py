"""Helpers the operators share: stored intermediates and selecting whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir

#: Bits of a key filter: at most ``FILTER_BITS / 64`` rows are broadcast, whatever the number of keys.
FILTER_BITS = 1 << 24


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder and read it from there.

    Used for small tables that several later steps read: the work before it
    runs once, and a lost executor costs no recomputation of it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a row's id and text; equal rows share it, NULLs are allowed."""
    return F.xxhash64(F.col(id_col), F.lit("|"), F.col(text_col))


def split_on_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` may be among ``keys``, and rows where it is surely not.

    ``column`` holds 64-bit hashes in both tables.  The rows that a join with few
    keys cannot touch are told apart by a broadcast bit filter, so they need no
    shuffle.  With too many keys for the filter, more rows land in the first part.
    """
    slot = F.col(column).bitwiseAND(FILTER_BITS - 1)
    word = F.shiftright(slot, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    bits = keys.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    tried = df.join(F.broadcast(bits), word == F.col("__word"), "left")
    hit = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return tried.where(hit).drop("__word", "__bits"), tried.where(~hit).drop("__word", "__bits")


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that ``decisions`` keep (``row_key, kept``, one row per row of ``docs``).

    Of rows repeated with the same id and text as many stay as are kept there.
    Only rows that share a key with a dropped one are shuffled.
    """
    dropped = decisions.groupBy(F.col("row_key").alias("__key")).agg(
        F.count("*").alias("n"), F.count_if("kept").alias("__stay")).where("__stay < n").drop("n")
    dropped = settle(dropped)
    touched, clear = split_on_keys(docs.withColumn("__key", row_key(id_col, text_col)), "__key", dropped)
    same = Window.partitionBy("__key").orderBy(F.lit(1))
    stay = (touched.join(dropped, "__key", "left").withColumn("__nth", F.row_number().over(same))
            .where("__stay IS NULL OR __nth <= __stay"))
    columns = [F.col(f"`{name}`") for name in docs.columns]
    return clear.select(*columns).union(stay.select(*columns))
