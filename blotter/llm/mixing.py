"""Mixing sources to target weights.

Each source gets a budget of words.  Budgets above a source's size are met by
complete epochs first; the rest is a weighted sample without replacement after
Efraimidis and Spirakis: every document draws the key ``u ** (1 / quality)``,
and the largest keys are taken until their sizes fill the budget.

Keys are spread over equal buckets of about ``BUCKET_ROWS`` rows.  Sums per
bucket show which bucket holds the end of the budget, and only that bucket is
sorted, so a source with a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.quality_classifier import classify
from blotter.llm.tables import settle
from blotter.sources.tables import read_table

BUCKET_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source shall give, from ``source, source_size``.

    ``share`` of all words is dealt out by weight.  A target stops at ``most``
    times its source's size, and what is left over is dealt out again by weight.
    The final level (words per unit of weight) follows from prefix sums over the
    sources ordered by ``size / weight``, where they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * F.lit(float(most))
    return (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("left", share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open"))
            .withColumn("rank", F.row_number().over(by_limit))
            # the level is settled at the first source that it does not fill
            .withColumn("final", F.min(F.when(F.col("level") * F.col("weight") <= full,
                                              F.struct("rank", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least(full, F.coalesce(F.col("final") * F.col("weight"), full)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id, source, size, quality``: ``size`` in words and a
    positive sampling weight.  Sources in code-point order, NULL last, weigh
    ``weights``, repeating.  The document at the end of a budget is taken in
    part, so every source meets its target to the word.  Draws depend on the
    id, size and ``seed`` alone; rows repeated with both equal are drawn
    together and told apart by a running number.  NULL or non-positive quality
    counts as 1 and an empty document gives nothing.

    Adds ``source_size, target, copies, part, taken``: whole copies, further
    words, and ``copies * size + part``.
    """
    draw = (F.xxhash64(F.lit(seed), "doc_id", "size").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    rows = settle(docs.withColumn("key", 1 - F.pow(draw, 1 / quality))
                  .withColumn("place", F.monotonically_increasing_id()))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    plan = settle(sources.alias("s").join(targets.alias("t"), same).select(
        "s.source", "s.n", "t.source_size", "t.target",
        F.when(F.col("t.source_size") > 0, F.floor(F.col("target") / F.col("t.source_size"))).otherwise(0).alias("epochs"))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")))
    dealt = (rows.alias("s").join(plan.alias("t"), same)
             .select("s.*", "t.source_size", "t.target", "t.epochs", "t.rest",
                     F.floor(F.col("s.key") * F.ceil(F.col("t.n") / BUCKET_ROWS)).alias("bucket")))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
               .withColumn("before", F.coalesce(F.sum("bucket_size").over(running), F.lit(0))))
    placed = (dealt.alias("s").join(buckets.alias("t"), same & (F.col("s.bucket") == F.col("t.bucket")))
              .select("s.*", "t.before", "t.bucket_size"))
    last = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bucket_size") > F.col("rest"))
    within = (Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "place")
              .rowsBetween(Window.unboundedPreceding, -1))
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    cut = placed.where(last).withColumn("extra", F.greatest(F.lit(0), F.least("size", room)))
    clear = placed.where(~last).withColumn("extra", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    whole = (F.col("extra") == F.col("size")) & (F.col("size") > 0)
    return (clear.unionByName(cut)
            .withColumn("copies", (F.col("epochs") + F.when(whole, 1).otherwise(0)).cast("int"))
            .withColumn("part", F.when(whole, 0).otherwise(F.col("extra")).cast("bigint"))
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
            .select(*docs.columns, "source_size", "target", "copies", "part", "taken"))


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality`` of every document.

    The quality classifier, fitted on ``labels``, weighs each document from 0.5
    (surely bad) to 2 (surely good).  Weights are rounded, so that sums taken in
    another order cannot change a draw.
    """
    sized = docs.select("doc_id", "text", "source", F.col("source").alias("host"), F.lit("").alias("path"), row_size("text").alias("size"))
    judged = classify(sized, labels, carried=("source", "size"))
    return judged.select("doc_id", "source", "size", (0.5 + 1.5 * F.round("quality", 2)).alias("quality"))


def row_size(text_col: str):
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or cut as :func:`mix_sources` says.

    Rows with the same id and number of words all follow the greatest of their plans.
    """
    mix = mix_sources(sized_documents(docs, labels)).where("taken > 0").select(
        F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.struct("copies", "part").alias("plan"))
    mix = mix.groupBy("__id", "__size").agg(F.max("plan").alias("__plan"))
    taken = docs.withColumn("__size", row_size("text")).withColumnRenamed("doc_id", "__doc").join(
        mix.withColumnRenamed("__size", "__of"),
        F.col("__doc").eqNullSafe(F.col("__id")) & (F.col("__size") == F.col("__of")))
    pieces = F.concat(F.array_repeat(F.lit(-1).cast("bigint"), F.col("__plan.copies")),
                      F.when(F.col("__plan.part") > 0, F.array("__plan.part")).otherwise(F.array().cast("array<bigint>")))
    words = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.when(F.col("__words") < 0, F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.greatest(F.lit(1), F.col("__words").cast("int"))), ""))
    rows = taken.withColumn("__words", F.explode(pieces)).withColumn("text", cut)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("bigint"))
    return rows.withColumnRenamed("__doc", "doc_id").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return mix_sources(sized_documents(docs, labels)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
