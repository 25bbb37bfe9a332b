"""How the words of each source differ from those of the others in its language.

Every task keeps pointers to the word starts of a block of texts and sorts them by
what they point at, eight bytes at a time: words that agree so far are sorted by
their next eight bytes.  Equal words then lie side by side, and the runs give the
documents and uses of each word per source without a table of words.

Shares are whole billionths, smoothed by five uses of every word, so all sums are
exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import settle
from blotter.llm.text_arrays import lower_ascii, text_blocks, word_ranges
from blotter.sources.tables import read_table

BLOCK_BYTES = 1 << 22
#: Words of one language that are compared over all its sources at once.
WORDS_AT_ONCE = 2000
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
#: By number of bytes left in a word: the part of an eight-byte slice that belongs to it.
_WITHIN = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)

COUNTS = "lang string, source string, term string, documents bigint, uses bigint"


def sort_pointers(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in order of their bytes, and where in this order a new word begins.

    ``text`` holds no zero byte inside a word.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    slices = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))
    order, opens = np.arange(len(starts)), np.zeros(len(starts), bool)
    places, run, depth = order.copy(), np.zeros(len(starts), np.int64), 0
    while len(places):
        word = order[places]
        at = starts[word] + depth
        key = slices[np.minimum(at, len(text))].astype(np.uint64) & _WITHIN[np.clip(ends[word] - at, 0, 8)]
        by = np.lexsort((key, run)) if depth else np.argsort(key)
        word, key = word[by], key[by]
        order[places] = word
        new = np.ones(len(places), bool)
        new[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        opens[places] |= new
        run, depth = np.cumsum(new) - 1, depth + 8
        onward = np.zeros(run[-1] + 1, bool)
        onward[run[ends[word] - starts[word] > depth]] = True
        onward &= np.bincount(run) > 1
        places, run = places[onward[run]], run[onward[run]]
    return order, opens


def _words_of(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = text[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _count_block(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents and uses per source and word; a row with an empty word names each source."""
    origin = pd.MultiIndex.from_arrays([rows["lang"].to_pylist(), rows["source"].to_pylist()])
    group, origins = pd.factorize(origin)
    langs, sources = (pa.array(origins.get_level_values(n), pa.string()) for n in (0, 1))
    none = np.zeros(len(origins), np.int64)
    yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(origins)), pa.array(none), pa.array(none)],
                                     ["lang", "source", "term", "documents", "uses"])
    text = np.where(_LETTER[data], lower_ascii(data), np.uint8(32))
    starts, ends, firsts = word_ranges(text, offsets)
    if not len(starts):
        return
    order, opens = sort_pointers(text, starts, ends)
    by_group = np.argsort(group, kind="stable")
    number = np.empty(len(group), np.int64)
    number[by_group] = np.arange(len(group))  # documents of one source follow each other
    holder = np.repeat(number, np.diff(firsts))
    found = np.sort((np.cumsum(opens) - 1) * len(group) + holder[order])
    word, document = np.divmod(found, len(group))
    new_document = np.concatenate([[True], found[1:] != found[:-1]])
    source = group[by_group][document]
    heads = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (source[1:] != source[:-1])]))
    pointer = order[opens][word[heads]]
    yield pa.RecordBatch.from_arrays(
        [langs.take(pa.array(source[heads])), sources.take(pa.array(source[heads])), _words_of(text, starts[pointer], ends[pointer]),
         pa.array(np.add.reduceat(new_document, heads, dtype=np.int64)), pa.array(np.diff(np.append(heads, len(found))))],
        ["lang", "source", "term", "documents", "uses"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Documents and uses of every word by language and source; each source also has a row with an empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            yield from _count_block(*block)

    named = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    return named.mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))


def _share(uses: str, total: str, terms: str) -> Column:
    """Smoothed share in billionths, 1 at least; a language without words has none."""
    exact = f"1 + CAST({uses} + 5 AS DECIMAL(20, 0)) * 1000000000 div CAST({total} + 5 * {terms} AS DECIMAL(20, 0))"
    return F.expr(f"CASE WHEN {terms} > 0 THEN {exact} ELSE 0 END")


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources over one block of words of a language."""
    bases = rows[rows["term"] == ""].sort_values("source")
    seen = rows[rows["term"] != ""]
    words, terms = pd.factorize(seen["term"])
    shares = np.tile(bases["share"].to_numpy(np.int64), (len(terms), 1))
    shares[words, np.searchsorted(bases["source"].to_numpy(), seen["source"].to_numpy())] = seen["share"].to_numpy(np.int64)
    count, sources = len(bases), bases["source"].to_numpy()
    sums = np.stack([np.abs(shares - shares[:, [n]]).sum(axis=0) for n in range(count)])
    apart = ~np.eye(count, dtype=bool)
    one, other = np.nonzero(apart)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[one], "item": sources[other], "value": sums[apart]})


def divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the words that mark each source.

    ``docs`` has ``lang, source, text``; NULL counts as empty, other columns are
    ignored.  Words are runs of letters and of characters beyond ASCII, A-Z in
    lower case; only those in ``least_documents`` documents of a language count.
    Returns ``lang, source, part, item, value, rank``: in part ``pair`` every other
    source with the summed difference of all shares, in part ``term`` the ``top``
    words that the source uses more than its language does.  Repeated rows count
    each time; an empty table gives an empty result.
    """
    counts = settle(term_counts(docs))
    used = counts.where("term <> ''")
    kept = settle(used.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses"))
                  .where(F.col("documents") >= least_documents).drop("documents"))
    known = used.join(kept, ["lang", "term"])
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = known.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = settle(counts.where("term = ''").select("lang", "source").join(of_lang, "lang", "left").join(totals, ["lang", "source"], "left")
                    .na.fill(0, ["terms", "lang_total", "total"]))
    shared = known.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms", _share("uses", "total", "terms").alias("share"),
        _share("lang_uses", "lang_total", "terms").alias("lang_share"))

    rank = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    marks = shared.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)

    blocks = F.greatest(F.ceil(F.col("terms") / WORDS_AT_ONCE), F.lit(1)).cast("bigint")
    bases = groups.select("lang", "source", F.lit("").alias("term"), _share("0", "total", "terms").alias("share"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"))
    words = shared.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    pairs = (words.unionByName(bases).groupBy("lang", "block")
             .applyInPandas(_differences, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(rank).alias("rank"))
    return pairs.unionByName(marks)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``."""
    return divergence(read_table(spark, tables_dir, "documents"))
