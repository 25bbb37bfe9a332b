"""Document quality from the text itself and from the site it comes from.

A logistic model over byte frequencies and repetition scores every document.
Scores are then summed per host and per path of a host, and each site's mean is
shrunk towards its parent (path to host, host to corpus) by empirical Bayes: a
site with few documents stays near the prior, a large one speaks for itself.
A document is judged by its own odds and by those of its site's other documents
against the corpus, so its text counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import keep_rows, row_key, settle
from blotter.llm.text_arrays import RangeHasher, text_blocks, word_ranges
from blotter.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most; drawn by hash.
TRAINING_ROWS = 20_000
FEATURES = 256 + 5


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: root of each byte's share, then word and repetition measures."""
    starts, ends, first = word_ranges(data, offsets)
    hashes = RangeHasher(data).ranges(starts, ends)
    again = np.zeros(len(hashes) + 1)
    np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)], out=again[1:])
    out = np.zeros((len(offsets) - 1, FEATURES))
    for row in range(len(out)):
        size, words = offsets[row + 1] - offsets[row], first[row + 1] - first[row]
        if not words:
            continue
        out[row, :256] = np.sqrt(np.bincount(data[offsets[row]:offsets[row + 1]], minlength=256) / size)
        own = hashes[first[row]:first[row + 1]]
        out[row, 256:] = (len(np.unique(own)) / words, (again[first[row + 1]] - again[first[row]]) / words,
                          np.log1p(words) / 10, size / words / 20, 1.0)
    return out


def fit(labelled: DataFrame) -> np.ndarray:
    """Weights of the model, the intercept last, from ``text, good`` (0 or 1)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows["good"], pa.array(list(features(data, offsets)), pa.list_(pa.float64()))], ["good", "x"])

    rows = settle(labelled.select("text", F.col("good").cast("double").alias("good"))
                  .mapInArrow(measure, "good double, x array<double>"))
    seen = rows.agg(F.count("*"), F.sum("good")).first()
    if not seen[0] or seen[1] in (0, seen[0]):
        # one class only: nothing to tell apart, every document gets its share
        share = ((seen[1] or 0) + 1) / (seen[0] + 1) if seen[0] else 0.5
        return np.append(np.zeros(FEATURES), np.log(max(share, 1e-3)) - np.log(max(1 - share, 1e-3)))
    # one sorted part: sums in the same order give the same weights in every run
    rows = rows.repartition(1).sortWithinPartitions("good", "x")
    model = LogisticRegression(featuresCol="v", labelCol="good", regParam=1e-4, maxIter=60).fit(
        rows.select("good", array_to_vector("x").alias("v")))
    return np.append(model.coefficients.toArray(), model.intercept)


def score(docs: DataFrame, weights: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and ``score``, the chance that the text alone is good."""
    kinds = dict(docs.dtypes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            odds = np.clip(features(data, offsets) @ weights[:-1] + weights[-1], -30, 30)
            yield pa.RecordBatch.from_arrays(
                [*(rows[name] for name in columns), pa.array(1 / (1 + np.exp(-odds)))], [*columns, "score"])

    schema = ", ".join(f"`{name}` {kinds[name]}" for name in columns)
    return docs.select(*columns, "text").mapInArrow(apply, f"{schema}, score double")


def _strength(within: float, within_free: int, between: float, between_free: int, scale: float) -> float:
    """How many documents a parent's mean is worth to its children, by analysis of variance.

    ``within`` and ``between`` are sums of squares with their degrees of freedom.
    The share of ``between`` that scores alone would cause is taken off first.
    """
    noise = within / within_free if within_free > 0 else 0.0
    spread = (between - between_free * noise) / scale if scale > 0 else 0.0
    return min(max(noise / max(spread, 1e-9), 1.0), 1e6)


def _shrunk(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (total + strength * prior) / (n + strength)


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Sums and shrunken mean score (``site``) of each ``path`` of each ``host``.

    Paths shrink towards their host and hosts towards the ``corpus``, by as many
    documents as ``path_prior`` and ``host_prior`` say.  These follow from how much
    scores vary within sites, against how much sites differ from each other.
    """
    paths = settle(scored.groupBy("host", "path").agg(
        F.sum("score").alias("good"), F.count("*").alias("n"), F.sum(F.col("score") * F.col("score")).alias("squares")))
    hosts = paths.groupBy("host").agg(
        F.sum("good").alias("host_good"), F.sum("n").alias("host_n"), F.sum("squares").alias("squares"), F.count("*").alias("paths"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("path_means"), F.sum(F.col("n") * F.col("n")).alias("sizes"))
    total = hosts.agg(
        F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.sum("squares").alias("squares"),
        F.count("*").alias("hosts"), F.sum("paths").alias("paths"), F.sum("path_means").alias("path_means"),
        F.sum(F.col("host_good") * F.col("host_good") / F.col("host_n")).alias("host_means"),
        F.sum(F.col("sizes") / F.col("host_n")).alias("path_sizes"),
        F.sum(F.col("host_n").cast("double") * F.col("host_n")).alias("host_sizes")).first()
    corpus, path_prior, host_prior = 0.5, 1.0, 1.0
    if total.n:
        corpus = total.good / total.n
        path_prior = _strength(total.squares - total.path_means, total.n - total.paths,
                               total.path_means - total.host_means, total.paths - total.hosts, total.n - total.path_sizes)
        host_prior = _strength(total.squares - total.host_means, total.n - total.hosts,
                               total.host_means - total.good * corpus, total.hosts - 1, total.n - total.host_sizes / total.n)
    known = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select(
        "p.host", "p.path", "p.good", "p.n", "h.host_good", "h.host_n", F.lit(corpus).alias("corpus"),
        F.lit(path_prior).alias("path_prior"), F.lit(host_prior).alias("host_prior"))
    return known.withColumn("site", _site_mean(F.lit(0.0), F.lit(0)))


def _site_mean(score: Column, count: Column) -> Column:
    """Mean of a site of :func:`site_posteriors` without ``count`` documents that sum to ``score``."""
    host = _shrunk(F.col("host_good") - score, F.col("host_n") - count, F.col("corpus"), F.col("host_prior"))
    return _shrunk(F.col("good") - score, F.col("n") - count, host, F.col("path_prior"))


def _odds(chance: Column) -> Column:
    inner = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(inner / (1 - inner))


def classify(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
             threshold: float = 0.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id, text, host, path``).

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad, NULL unknown); at most
    ``training_rows`` of them are used, chosen by hash.  A text without words
    carries no evidence and is judged by its site and the other such texts.
    NULL hosts and paths are sites of their own.  Without labels of both kinds
    every document gets the same score.

    Returns ``doc_id, score, site_quality, quality, kept, row_key`` and the columns
    ``carried`` along; ``site_quality`` leaves the document itself out.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(training_rows))
    keyed = docs.select("doc_id", "host", "path", "text", row_key().alias("row_key"), *carried)
    weights = fit(keyed.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")))
    scored = settle(score(keyed, weights, ["doc_id", "host", "path", "row_key", *carried]))
    sites = site_posteriors(scored)
    same = F.col("d.host").eqNullSafe(F.col("s.host")) & F.col("d.path").eqNullSafe(F.col("s.path"))
    quality = 1 / (1 + F.exp(-(_odds(F.col("score")) + _odds(F.col("site_quality")) - _odds(F.col("corpus")))))
    return (scored.alias("d").join(sites.alias("s"), same)
            .withColumn("site_quality", _site_mean(F.col("score"), F.lit(1))).withColumn("quality", quality)
            .select("doc_id", "score", "site_quality", "quality", (F.col("quality") >= threshold).alias("kept"), "row_key",
                    *carried))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`classify` with a document's source as the host and its language as the path."""
    return classify(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")), labels)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the classifier accepts; columns stay as they are."""
    return keep_rows(docs, judged_documents(docs, labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judged_documents(docs, labels).drop("row_key")
