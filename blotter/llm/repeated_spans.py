"""Removing byte strings that an earlier document already has.

A full suffix array sorts every position.  Here a difference cover made from the
text itself keeps most positions out of the sort: of the 16-byte strings inside
any 50 bytes, the one with the smallest hash is sampled, so equal 50-byte strings
have equal samples at equal places.  Neighbouring positions with the same sample
form a run, named by it.

Whole copies of an earlier text are settled first, by their digest.

1. Names that a single document has end there.
2. Of equal runs, the one in the earliest document leads.  All others are covered
   whole, which each text finds out for itself with a bit filter of the leaders.
3. Only the bytes of leaders are sorted, by name and document, so that equal
   prefixes meet in one task.  Prefixes of 50 bytes are compared with those of
   earlier documents, and the covered ranges return to their texts.

A full filter lets more runs through to the comparison and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import row_key, settle, split_on_keys
from blotter.llm.text_arrays import RangeHasher, mix, text_blocks
from blotter.sources.tables import read_table

LENGTH = 50
SAMPLE = 16
#: A bit filter has ``1 << WORD_BITS`` words of 64 bits (8 MB, whatever the corpus holds).
WORD_BITS = 20
#: Text bytes whose keys one task sorts at a time while a filter is made.
BUCKET_BYTES = 1 << 24
LAST = (1 << 63) - 1


def sampled_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``row, first, last, name, digest``: runs of positions whose next ``LENGTH`` bytes have the same sample.

    ``digest`` is a hash of all bytes from ``first`` to the end of the last string.
    """
    hasher = RangeHasher(data)
    width, hashes = LENGTH - SAMPLE + 1, hasher.windows(SAMPLE)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(row[:max(len(row) - LENGTH + 1, 0)] == row[LENGTH - 1:])
    if not len(inside):
        return (*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64), np.empty(0, np.uint64))
    least, done = hashes, 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    name, row = least[inside], row[inside]
    opens = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1])))
    first, last = inside[opens], inside[np.append(opens[1:], len(inside)) - 1]
    return row[opens], first, last, name[opens], hasher.ranges(first, last + LENGTH)


def _bits(key: np.ndarray) -> np.ndarray:
    """Three of 64 bits, chosen by the low end of ``key``."""
    one, low = np.uint64(1), np.uint64(63)
    return one << (key & low) | one << (key >> np.uint64(6) & low) | one << (key >> np.uint64(12) & low)


def _held(words: np.ndarray, place: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether a filter may hold ``key`` in the word of ``place``."""
    bits = _bits(key)
    return words[place >> np.uint64(64 - WORD_BITS)] & bits == bits


def bit_filter(docs: DataFrame, bucket_bits: int, entries: Callable, reduce: Callable, marks: Callable) -> np.ndarray:
    """The words of a filter over keys found in ``docs`` (``doc, text``).

    ``entries`` gives the keys of a block of texts as rows of an array, the first of
    which decides the word.  ``reduce`` sorts such an array and leaves out what the
    result does not need, in each block and again where a bucket's blocks meet;
    ``marks`` gives the bits to set.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            keys = reduce(entries(rows, data, offsets))
            bucket = keys[0] >> np.uint64(64 - bucket_bits)
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, int)
            parts = [keys[:, a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(bucket)], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts].astype(np.int64)), pa.array([len(keys)] * len(parts), pa.int32()), pa.array(parts, pa.binary())],
                ["bucket", "height", "keys"])

    def words(bucket: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = reduce(np.concatenate(parts, axis=1))
        found = np.zeros(1 << (WORD_BITS - bucket_bits), np.uint64)
        place = (keys[0] >> np.uint64(64 - WORD_BITS)).astype(np.int64) - bucket * len(found)
        np.bitwise_or.at(found, place, marks(keys))
        return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([found.tobytes()], pa.binary())], ["bucket", "words"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for bucket, height, keys in zip(*(batch[name].to_pylist() for name in ("bucket", "height", "keys")), strict=True):
                if bucket != current and parts:
                    yield words(current, parts)
                    parts = []
                current = bucket
                parts.append(np.frombuffer(keys, np.uint64).reshape(height, -1))
        if parts:
            yield words(current, parts)

    found = (docs.select("doc", "text").mapInArrow(pack, "bucket bigint, height int, keys binary")
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(fill, "bucket bigint, words binary"))
    whole = np.zeros((1 << bucket_bits, 1 << (WORD_BITS - bucket_bits)), np.uint64)
    for bucket, part in found.collect():  # 8 MB at most
        whole[bucket] = np.frombuffer(part, np.uint64)
    return whole.ravel()


def shared_names(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """A filter of the names found in at least two rows of ``docs``."""
    def entries(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, _, _, name, _ = sampled_runs(data, offsets)
        place = mix(name)
        order = np.lexsort((row, place))
        row, place = row[order], place[order]
        return place[np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))[:len(place)]][None]

    def twice_at_most(keys: np.ndarray) -> np.ndarray:
        place = np.sort(keys[0])
        return place[np.append([True, True], place[2:] != place[:-2])[:len(place)]][None]

    def marks(keys: np.ndarray) -> np.ndarray:
        return np.where(np.append(False, keys[0][1:] == keys[0][:-1]), _bits(keys[0]), np.uint64(0))

    return bit_filter(docs, bucket_bits, entries, twice_at_most, marks)


def _leader_key(digest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(digest + mix(doc.astype(np.uint64)))


def leading_runs(docs: DataFrame, bucket_bits: int, names) -> np.ndarray:
    """A filter of the runs with a shared name that no earlier document has whole."""
    def entries(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, _, _, name, digest = sampled_runs(data, offsets)
        place = mix(name)
        known = _held(names.value, place, place)
        return np.stack([digest[known], rows["doc"].to_numpy()[row[known]].astype(np.uint64)])

    def earliest(keys: np.ndarray) -> np.ndarray:
        keys = keys[:, np.lexsort((keys[1].astype(np.int64), keys[0]))]
        return keys[:, np.append(True, keys[0][1:] != keys[0][:-1])[:keys.shape[1]]]

    return bit_filter(docs, bucket_bits, entries, earliest, lambda keys: _bits(_leader_key(*keys)))


def _shared_runs(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, names: np.ndarray,
                 leaders: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """``row, first, last, name`` of runs with a shared name, and whether each may lead."""
    *runs, digest = sampled_runs(data, offsets)
    place = mix(runs[3])
    known = np.flatnonzero(_held(names, place, place))
    row, first, last, name = (column[known] for column in runs)
    digest = digest[known]
    return (row, first, last, name), _held(leaders, digest, _leader_key(digest, rows["doc"].to_numpy()[row]))


def covered_ranges(docs: DataFrame, names, leaders) -> DataFrame:
    """``row_key, begin, end``: bytes of leading runs inside strings that a smaller ``doc`` has too."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            runs, leads = _shared_runs(rows, data, offsets, names.value, leaders.value)
            row, first, last, name = (column[leads] for column in runs)
            text = data.tobytes()
            parts = [text[a:b] for a, b in zip(first.tolist(), (last + LENGTH).tolist(), strict=True)]
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.astype(np.int64)), rows["doc"].take(at), rows["row_key"].take(at), pa.array(first - offsets[row]),
                 pa.array(parts, pa.binary())], ["name", "doc", "row_key", "begin", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (None, np.empty(0, np.uint64), np.empty(0, np.int64))  # name, prefixes, smallest document of each
        for rows, data, offsets in text_blocks(batches, "bytes"):
            names, docs_of = rows["name"].to_numpy(), rows["doc"].to_numpy()
            part = np.repeat(np.arange(len(rows)), np.diff(offsets))
            place = np.flatnonzero(part[:len(part) - LENGTH + 1] == part[LENGTH - 1:])
            prefix, part = RangeHasher(data).windows(LENGTH)[place], part[place]
            old = seen[1:] if seen[0] == names[0] else (seen[1][:0], seen[2][:0])
            every, doc = np.append(old[0], prefix), np.append(old[1], docs_of[part])
            order = np.lexsort((doc, every))
            heads = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1]))
            least = np.empty(len(every), np.int64)
            least[order] = np.repeat(doc[order][heads], np.diff(np.append(heads, len(every))))
            late = np.flatnonzero((doc > least)[len(old[0]):])
            breaks = np.flatnonzero(np.append(True, (np.diff(place[late]) != 1) | (np.diff(part[late]) != 0))) if len(late) else late
            begin, end = late[breaks], late[np.append(breaks[1:], len(late)) - 1] if len(late) else late
            of, shift = part[begin], rows["begin"].to_numpy()
            # prefixes of the last name meet those of the next block
            mine = np.append(np.full(len(old[0]), names[0] == names[-1]), names[part] == names[-1])
            firsts = order[heads]
            firsts = firsts[mine[firsts]]
            seen = (names[-1], every[firsts], doc[firsts])
            yield pa.RecordBatch.from_arrays(
                [rows["row_key"].take(pa.array(of)), pa.array(shift[of] + place[begin] - offsets[of]),
                 pa.array(shift[of] + place[end] - offsets[of] + LENGTH)], ["row_key", "begin", "end"])

    return (docs.select("doc", "row_key", "text")
            .mapInArrow(suffixes, "name bigint, doc bigint, row_key bigint, begin bigint, bytes binary")
            .repartition("name").sortWithinPartitions("name", "doc")
            .mapInArrow(compare, "row_key bigint, begin bigint, end bigint"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id, text``) less the bytes that an earlier document covers.

    A byte goes if it lies in a 50-byte string that also starts in a document with
    a smaller id; strings are judged on the input.  NULL texts are empty, texts
    under 50 bytes stay whole, and a NULL id counts as the largest.  Rows of one id
    do not cover each other.  An empty table gives an empty result.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (bytes).
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("doc"), row_key().alias("row_key"), "text")
    long, short = keyed.where(size >= LENGTH), keyed.where(size < LENGTH)
    firsts = settle(long.groupBy(F.unhex(F.md5("text")).alias("digest"), size.alias("size"))
                    .agg(F.min(F.struct("doc", "row_key")).alias("first")).select("first.row_key", "size"))
    # a copy that the filter takes for a first text is worked out like one, with the same result
    texts, copies = split_on_keys(long, "row_key", firsts)
    total = firsts.agg(F.sum("size")).first()[0] or 0
    bucket_bits = min(max((total // BUCKET_BYTES).bit_length(), 10), WORD_BITS)
    names = spark.sparkContext.broadcast(shared_names(texts, bucket_bits))
    leaders = spark.sparkContext.broadcast(leading_runs(texts, bucket_bits, names))
    ranges = settle(covered_ranges(texts, names, leaders).groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges")))
    touched, clear = split_on_keys(texts, "row_key", ranges)
    rows = (touched.join(ranges, "row_key", "left").select("doc_id", "doc", "text", "ranges")
            .unionByName(clear.unionByName(short).select("doc_id", "doc", "text"), allowMissingColumns=True))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, "text"):
            (_, first, last, _), leads = _shared_runs(part, data, offsets, names.value, leaders.value)
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, first[~leads], 1)
            np.add.at(edge, last[~leads] + LENGTH, -1)
            for found, start in zip(part["ranges"], offsets[:-1], strict=True):
                if found.is_valid:
                    begin, end = (found.values.field(n).to_numpy() for n in (0, 1))
                    np.add.at(edge, start + begin, 1)
                    np.add.at(edge, start + end, -1)
            covered = np.cumsum(edge[:-1]) > 0
            out = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                gone = covered[a:b]
                kept = data[a:b][~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((int(b - a), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(list(column), kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    nothing = F.lit("").cast("binary")
    return (rows.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
            .union(copies.select("doc_id", size, size, F.lit(1).cast("bigint"), F.sha2(nothing, 256), nothing)))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in all ``documents``."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
