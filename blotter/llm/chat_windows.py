"""Chats as training windows of a bounded number of tokens.

Prefix sums of turn tokens cut a conversation between turns.  Every window
starts with the conversation's system turn and the last turns of the window
before it, as far as they fit a small budget.  Those are context only: each
assistant turn is a target in one window, where it is new.

A turn is written as ``<turn role>``, a line break, its text and ``</turn>``.
The same marks inside a text get a backslash after ``<``, and marks that have
backslashes there already get one more, so texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = r"(?s)<turn ([^>]*)>\n(.*?)</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and the marks around a turn."""
    return F.ceil(F.octet_length(text) / 4) + 8


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=estimated_tokens) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``), one row per window.

    Turns are ordered by ``turn``, NULL first, then role and text; repeated rows
    are turns of their own.  NULL roles and texts count as empty.  A window holds
    at most ``budget`` tokens by the column function ``tokens``, unless a single
    turn with the system turn is longer: turns are never cut.  Other columns are
    ignored, and an empty table gives an empty result.

    Returns ``conv_id, window, text, carried, loss``: the number of leading turns
    that are repeated, and the ``start`` (from 0) and ``length`` of each target.
    """
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("size", tokens(F.col("text")).cast("bigint")).withColumn("place", F.row_number().over(order))
            .withColumn("fixed", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("new", F.when(F.col("fixed"), 0).otherwise(F.col("size")))
            .withColumn("start", F.coalesce(F.sum("new").over(before), F.lit(0)))
            .withColumn("room", F.greatest(F.lit(1), budget - history - F.sum(F.when(F.col("fixed"), F.col("size")).otherwise(0)).over(whole)))
            .withColumn("longest", F.max("new").over(whole)))
    # cells are short enough for the longest turn to reach over the end of one; a turn
    # that overfills its window even so gets a window of its own
    step = F.greatest(F.ceil(F.col("room") / 2), F.col("room") - F.col("longest"))
    cell = F.floor(F.col("start") / step)
    alone = F.col("start") + F.col("new") - cell * step > F.col("room")
    rows = (rows.withColumn("cell", F.when(F.col("fixed"), 0).otherwise(2 * cell + alone.cast("int")))
            .withColumn("window", F.dense_rank().over(whole.orderBy("cell")))
            .withColumn("next", F.min("start").over(whole.orderBy("window").rangeBetween(1, 1)))
            .withColumn("last", F.max("window").over(whole)))
    again = F.when(F.col("next") - F.col("start") <= history, F.array("window", F.col("window") + 1)).otherwise(F.array("window"))
    placed = (rows.withColumn("into", F.explode(F.when(F.col("fixed"), F.sequence(F.col("window"), F.col("last"))).otherwise(again)))
              .withColumn("repeated", F.col("into") > F.col("window")))
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    written = (placed.withColumn("head", head).withColumn("body", escape(F.col("text")))
               .withColumn("piece", F.concat("head", "body", F.lit("</turn>\n"))))
    earlier = Window.partitionBy("conv_id", "into").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    item = F.struct("place", "piece", "repeated", (~F.col("repeated") & (F.col("role") == "assistant")).alias("target"),
                    (F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("head")).alias("start"),
                    F.length("body").cast("bigint").alias("length"))
    packed = written.select("conv_id", "into", item.alias("item")).groupBy("conv_id", "into").agg(
        F.sort_array(F.collect_list("item")).alias("items"))
    return packed.select(
        "conv_id", F.col("into").alias("window"), F.array_join("items.piece", "").alias("text"),
        F.size(F.filter("items", lambda x: x["repeated"])).alias("carried"),
        F.transform(F.filter("items", lambda x: x["target"]), lambda x: F.struct(x["start"], x["length"])).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``turns`` and ``targets`` of each window, read from its text: new turns and unescaped target texts."""
    names, texts = (F.regexp_extract_all("text", F.lit(TURN), F.lit(group)) for group in (1, 2))
    turns = F.transform(F.arrays_zip(names.alias("role"), texts.alias("text")), lambda x: F.struct(
        F.url_decode(x["role"]).alias("role"), unescape(x["text"]).alias("text")))
    targets = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    return windows.withColumn("turns", F.slice(turns, F.col("carried") + 1, F.greatest(F.size(turns), F.lit(1)))).withColumn("targets", targets)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from them.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_windows``.  The digests cover role and text of every turn,
    each closed by a line break, and the target texts without anything between.
    """
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    parts = read_turns(chat_windows(turns)).select("conv_id", F.struct(
        "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("targets", "").alias("loss"),
        F.length("text").alias("chars")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    total = {name: F.aggregate(f"parts.{name}", F.lit(0).cast("bigint"), lambda x, y: x + y) for name in ("n", "chars")}
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id", total["n"].alias("n_turns"), F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        total["chars"].alias("formatted_chars"), F.size("parts").alias("n_windows"))
