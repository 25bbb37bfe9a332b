"""Near copies: documents whose sets of word shingles are similar, found exactly.

Shingles are ordered by how common they are.  Two sets of the wanted similarity
must then share a shingle among the first few of each, their prefixes.  A prefix
that still holds common shingles would meet many candidates; it is lengthened by
``m - 1`` shingles, which obliges true partners to share ``m`` of them, with ``m``
chosen per document by estimated cost.  Only pairs that do are compared in full.
Sets that meet at a common shingle are told apart by parity maps before that.

Groups with many different near copies of each other are linked first through
hubs: the sets in which a common shingle comes first have the fewest rare ones, so
they are nearest to what the group shares, and every other set is compared with
them alone.  Later no pair is formed inside a group that is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import components
from blotter.llm.tables import keep_rows, row_key, settle, split_on_keys
from blotter.llm.text_arrays import RangeHasher, lower_ascii, mix, shingles, text_blocks, word_ranges
from blotter.sources.tables import read_table

#: Counters of the shingle frequencies (4 MB, whatever the corpus holds).
SLOTS = 1 << 20
CHUNK = 1 << 14
#: Numbers of shared prefix shingles to choose from.
MATCHES = (1, 2, 4, 8, 16)
#: A shingle is common when more documents than this are expected to hold it.
COMMON = 32
#: Sets per common shingle that all others are compared with first.
HUBS = 2
#: Sets under one shingle that a single task compares with each other, about.
BLOCK = 2048
#: Columns of a set's parity map, 64 bits each.
PARITY = ("parity0", "parity1", "parity2", "parity3")


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text; fewer words than ``size`` count as one shingle."""
    data = lower_ascii(data)
    starts, ends, first = word_ranges(data, offsets)
    words = RangeHasher(data).ranges(starts, ends)
    runs = shingles(words, size)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin:end - size + 1])
        elif end > begin:
            yield mix(shingles(np.append(words[begin:end], np.zeros(size, np.uint64)), size)[:1] + np.uint64(end - begin))
        else:
            yield np.empty(0, np.uint64)


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Number of documents per counter; each shingle of every document adds to one counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        for _, data, offsets in text_blocks(batches, "text"):
            found = np.concatenate(list(shingle_sets(data, offsets, size)))
            slots += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        yield chunks(slots)

    def chunks(slots: np.ndarray) -> pa.RecordBatch:
        held = [n for n in range(SLOTS // CHUNK) if slots[n * CHUNK:(n + 1) * CHUNK].any()]
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array([slots[n * CHUNK:(n + 1) * CHUNK].tobytes() for n in held], pa.binary())],
            ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for n, counts in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
                slots[n * CHUNK:(n + 1) * CHUNK] += np.frombuffer(counts.as_py(), np.int64)
        yield chunks(slots)

    schema = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    slots = np.zeros(SLOTS, np.int64)
    for n, counts in rows:
        slots[n * CHUNK:(n + 1) * CHUNK] += np.frombuffer(counts, np.int64)
    return slots


def choose_prefix(sets: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The prefix of a set, how many of its shingles a partner must share, and how many are common."""
    seen = counts[(sets >> np.uint64(44)).astype(np.int64)]
    order = np.lexsort((sets, seen))
    shared = -(-percent * len(sets) // 100)
    shortest = len(sets) - shared + 1
    meets = np.cumsum(np.maximum(seen[order] - usual, 0.0) + 0.1)
    options = [m for m in MATCHES if m <= shared]
    # reading the lists of a prefix, then comparing whole sets of those that share m shingles
    costs = [meets[shortest + m - 2] * (1 + len(sets) / 2 / m) for m in options]
    need = options[int(np.argmin(costs))]
    prefix = order[:shortest + need - 1]
    common = int((seen[prefix] - usual > COMMON).sum())
    return sets[prefix], need, common


def parity_map(found: np.ndarray) -> list[int]:
    """Whether each of 256 slots holds an odd number of shingles, as 64-bit integers.

    A shingle that only one of two sets has changes one bit, so their maps never
    differ in more bits than the sets do in shingles.
    """
    slots = 64 * len(PARITY)
    odd = np.bincount((found % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def bits_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits parity maps differ, row by row."""
    # of a negative number numpy counts the bits of its absolute value
    return np.bitwise_count((left ^ right).astype(np.uint64)).sum(axis=-1, dtype=np.int64)


def _signature(found: np.ndarray) -> int | None:
    """A 64-bit name of a whole set; ``None`` for the empty one."""
    if not len(found):
        return None
    return int(mix(np.add.reduce(mix(found), keepdims=True) + np.uint64(len(found)))[0].astype(np.int64))


def set_names(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, signature`` of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            out = [(len(found), _signature(found)) for found in shingle_sets(data, offsets, size)]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["row_key"], *(pa.array(list(column), pa.int64()) for column in zip(*out, strict=True))],
                ["doc_id", "row_key", "n_shingles", "signature"])

    return docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
        describe, "doc_id bigint, row_key bigint, n_shingles bigint, signature bigint")


def distinct_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per different set: ``signature, row_key, n_shingles, need, common, prefix`` and its parity map.

    ``row_key`` names a document that has the set; ``prefix`` is in the common order.
    """
    slots = shingle_frequencies(docs, size)
    usual = float(np.median(slots) + 4 * np.sqrt(np.median(slots)))
    shared = docs.sparkSession.sparkContext.broadcast(slots.astype(np.int32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for rows, data, offsets in text_blocks(batches, "text"):
            out = []
            for key, found in zip(rows["row_key"].to_pylist(), shingle_sets(data, offsets, size), strict=True):
                if len(found):
                    prefix, need, common = choose_prefix(found, counts, usual, percent)
                    out.append((_signature(found), key, len(found), need, common, prefix.astype(np.int64), *parity_map(found)))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), *[pa.int64()] * len(PARITY))
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds, strict=True)],
                                             ["signature", "row_key", "n_shingles", "need", "common", "prefix", *PARITY])

    rows = docs.select(row_key().alias("row_key"), "text").mapInArrow(
        describe, "signature bigint, row_key bigint, n_shingles int, need int, common int, prefix array<bigint>, "
        + ", ".join(f"{name} bigint" for name in PARITY))
    first = F.min(F.struct("row_key", "n_shingles", "need", "common", "prefix", *PARITY)).alias("x")
    return rows.groupBy("signature").agg(first).select("signature", "x.*")


def _candidates(percent: int):
    """Pairs from rows sorted by ``token, n, signature``, one per shingle that both prefixes hold.

    Sets of ``n`` and ``m`` shingles are similar only if they share ``overlap`` of
    them.  The first ``need`` that they share then lie among the first
    ``n - overlap + need`` of the one and ``m - overlap + need`` of the other; other
    meetings are passed over.  ``slack`` is how many more can still follow, less
    ``overlap``.

    A row meets every earlier row of its token in another ``root``, or only those of
    the other ``side`` where a token joins two blocks (:func:`_blocks`).  Pairs whose
    parity maps differ in more bits than similar sets can are passed over too.
    """
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            old = 0 if rest is None else len(rest)
            token, name, n, place, need, root, side = (
                rows[c].to_numpy() for c in ("token", "signature", "n", "place", "need", "root", "side"))
            parity = rows[list(PARITY)].to_numpy()
            starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            group = np.repeat(starts, np.diff(np.append(starts, len(rows))))
            back, right = 1, np.arange(max(old, 1), len(rows))
            while len(right):
                right = right[right - back >= group[right]]
                right = right[100 * n[right - back] >= percent * n[right]]
                left, both = right - back, np.minimum(need[right - back], need[right])
                overlap = -(-percent * (n[left] + n[right]) // (100 + percent))
                good = ((root[left] != root[right]) & ((side[left] + side[right]) % 3 == 0) & (place[left] < n[left] - overlap + both)
                        & (place[right] < n[right] - overlap + both))
                near = np.flatnonzero(good)
                apart = bits_apart(parity[left[near]], parity[right[near]])
                good = near[apart <= n[left[near]] + n[right[near]] - 2 * overlap[near]]
                if len(good):
                    x, y = left[good], right[good]
                    yield pd.DataFrame({
                        "a": np.minimum(name[x], name[y]), "b": np.maximum(name[x], name[y]), "need": both[good],
                        "slack": np.minimum(n[x] - place[x], n[y] - place[y]) - 1 - overlap[good]})
                back += 1
            # the last token may go on in the next batch; rows too small for it are done with
            last = np.arange(group[-1], len(rows)) if len(rows) else np.empty(0, int)
            rest = rows.iloc[last[100 * n[last] >= percent * n[-1]]] if len(last) else None
    return meet


def _hub_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with the first :data:`HUBS` of every prefix shingle, by its place and their name."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hubs = None
        for batch in batches:
            rows = batch if hubs is None else pd.concat([hubs, batch], ignore_index=True)
            token, name, n = (rows[c].to_numpy() for c in ("token", "signature", "n"))
            starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            group = np.repeat(starts, np.diff(np.append(starts, len(rows))))
            for hub in range(HUBS):
                right = np.flatnonzero(np.arange(len(rows)) > group + hub)
                left = group[right] + hub
                near = 100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right])
                x, y = name[left[near]], name[right[near]]
                yield pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y)}).drop_duplicates()
            hubs = rows.iloc[group[-1]:group[-1] + HUBS] if len(rows) else None

    tokens = sets.select("signature", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "token"))
    return (tokens.repartition("token").sortWithinPartitions("token", "place", "signature")
            .mapInPandas(meet, "a bigint, b bigint").where("a <> b").distinct())


def _blocks(tokens: DataFrame, common: Column) -> DataFrame:
    """``tokens`` with a ``side``, those of very common shingles cut into blocks.

    The rows of such a shingle are dealt to blocks by hash.  Every two blocks meet
    under a token of their own, as sides 1 and 2, and each block meets itself as
    side 0, so any two rows meet once and no task needs the whole shingle.  Where
    all rows are linked already, none has to meet another and all are left out.
    """
    crowded = tokens.where(common).groupBy("token").agg(
        F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("open")).where(F.col("n") > BLOCK)
    crowded = settle(crowded.select(
        F.col("token").alias("__token"), F.when(F.col("open"), F.ceil(F.col("n") / BLOCK)).otherwise(0).alias("__blocks")))
    touched, clear = split_on_keys(tokens, "token", crowded.withColumnRenamed("__token", "token"))
    own, other = F.pmod(F.xxhash64("signature"), F.col("__blocks")), F.col("__other")
    cut = (touched.join(crowded, F.col("token") == F.col("__token"), "left").withColumn("__blocks", F.coalesce("__blocks", F.lit(1)))
           .where("__blocks > 0")
           .withColumn("__own", own).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__blocks") - 1)))
           .withColumn("side", F.when(other == F.col("__own"), 0).when(other > F.col("__own"), 1).otherwise(2))
           .withColumn("token", F.when(F.col("__blocks") == 1, F.col("token")).otherwise(
               F.xxhash64("token", F.least("__own", "__other"), F.greatest("__own", "__other")))))
    return clear.withColumn("side", F.lit(0)).unionByName(cut.select(*tokens.columns, "side"))


def _pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``sets`` whose prefixes allow for enough shared shingles."""
    # common shingles end a prefix; rows of the others need no map, and zeros take no room
    common = F.col("place") >= F.size("prefix") - F.col("common")
    tokens = (sets.select("*", F.posexplode("prefix").alias("place", "token"))
              .select("signature", F.col("n_shingles").alias("n"), "need", "root", "place", "token",
                      *[F.when(common, F.col(name)).otherwise(0).alias(name) for name in PARITY], common.alias("common")))
    tokens = _blocks(tokens, F.col("common")).drop("common")
    met = (tokens.repartition("token").sortWithinPartitions("token", "n", "signature")
           .mapInPandas(_candidates(percent), "a bigint, b bigint, need int, slack int"))
    return (met.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("need").alias("need"), F.min("slack").alias("slack"))
            .where("shared >= need AND shared + slack >= 0").select("a", "b"))


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole shingle sets are similar enough."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = [x.astype(np.int64) for x in shingle_sets(data, offsets, size)]
            yield pa.RecordBatch.from_arrays([rows["signature"], pa.array(found, pa.list_(pa.int64()))], ["signature", "items"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = settle(pairs)
    named = pairs.select(F.col("a").alias("signature")).union(pairs.select("b")).distinct().join(sets, "signature").select(
        F.col("row_key").alias("__key"), "signature")
    named = settle(named)
    sought, _ = split_on_keys(docs.select("text", row_key().alias("__key")), "__key", named)
    texts = sought.join(named, "__key").dropDuplicates(["signature"])
    items = settle(texts.select("signature", "text").mapInArrow(whole, "signature bigint, items array<bigint>"))
    left = pairs.join(items.select(F.col("signature").alias("a"), F.col("items").alias("left")), "a")
    full = left.join(items.select(F.col("signature").alias("b"), F.col("items").alias("right")), "b")
    return full.select("a", "b", "left", "right").mapInArrow(similar, "a bigint, b bigint")


def near_copies(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """The group of near copies that each row of ``docs`` (``doc_id, text``) belongs to.

    Two texts are linked when ``100 * common >= percent * all`` for their sets of
    ``size``-word shingles (A-Z in lower case).  A text with fewer words is one
    shingle; one without words, or NULL, has none and is linked with nothing.
    Rows with equal sets are one class and are compared once.  An empty table
    gives an empty result.

    Returns ``doc_id, n_shingles, component_id, row_key``: ``component_id`` is the
    smallest id that links lead to.
    """
    profiles = settle(set_names(docs, size))
    sets = settle(distinct_sets(docs, size, percent))
    near = settle(_verified(docs, sets, _hub_pairs(sets.where("common >= 4"), percent), size, percent))
    roots = settle(components(near).withColumnRenamed("node", "signature"))
    linked, single = split_on_keys(sets, "signature", roots)
    known = (linked.join(roots, "signature", "left").withColumn("root", F.coalesce("root", "signature"))
             .unionByName(single.withColumn("root", F.col("signature"))))
    links = _verified(docs, sets, _pairs(known, percent), size, percent)
    groups = settle(components(links.union(near)))
    placed = profiles.join(groups.withColumnRenamed("node", "signature"), "signature", "left").select(
        "doc_id", "n_shingles", "row_key", "signature", F.coalesce("root", "signature").alias("root"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
        "row_key")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all ``documents``: four-word shingles, similarity of 85 percent."""
    return near_copies(read_table(spark, tables_dir, "documents")).drop("row_key")


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Texts without words are copies of nothing and all stay.
    """
    found = near_copies(docs, size, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "place")
    placed = settle(found.withColumn("place", F.monotonically_increasing_id()))  # places must not change between reads
    first = placed.where("n_shingles > 0").groupBy("component_id").agg(F.min(order).alias("least")).select(
        "least.place", F.lit(True).alias("first"))
    decided = placed.join(first, "place", "left").withColumn("kept", (F.col("n_shingles") == 0) | F.col("first").isNotNull())
    return keep_rows(docs, decided)
