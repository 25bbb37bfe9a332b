"""Packing documents into training sequences of a fixed number of tokens.

Each partition packs its own pieces best-fit, longest first.  Nearly full
sequences are finished then.  Underfull ones become items themselves and meet
those of neighbouring partitions in a tree of further best-fit rounds.

After a round no two sequences of a task fit together, so at most one of them is
up to half full, and every later merge takes in such a one.  Of the others a task
therefore hands up only as many of its emptiest as tasks meet in the next round:
the tree loses no merge, and no task's input grows with the table.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import settle
from blotter.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
#: Tasks whose open sequences meet in one task of the next round.
FAN_IN = 64
#: Bytes of words and ids that a task keeps, with 150 more for each word.
CACHED_BYTES = 16 << 20
#: The split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class _WordIds(dict):
    """Ids, as bytes, of `` word``; a word that ends in white space raises ``KeyError``.

    The pattern always splits between a visible character and a space, so a text
    may be encoded word by word wherever a visible character precedes each space.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode, self._held = encode, 0

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise KeyError(word)
        ids = np.array(self._encode(" " + word), "<u4").tobytes()
        if self._held < CACHED_BYTES:  # common words come early
            self._held += len(word) + len(ids) + 150
            self[word] = ids
        return ids


def token_bytes(ranks: bytes) -> Callable[[str], bytes]:
    """An encoder from text to little-endian 32-bit ids, for a file of byte-level ranks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
    known = _WordIds(encode)

    def ids(text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise KeyError(first)
            return np.array(encode(first), "<u4").tobytes() + b"".join(map(known.__getitem__, words))
        except KeyError:
            return np.array(encode(text), "<u4").tobytes()
    return ids


def cut_points(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be short."""
    head = total % capacity or min(capacity, total)
    return [(0, head), *((start, capacity) for start in range(head, total, capacity))]


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of ``docs`` (``doc_id, text``), each text closed by ``end``."""
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_bytes(ranks)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, rows = batch.slice(start, 500), []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = encode(text.as_py() or "") + closing
                    rows += [(doc, n, at, size, zlib.crc32(ids[4 * at:4 * (at + size)]))
                             for n, (at, size) in enumerate(cut_points(len(ids) // 4, capacity))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, each into the fullest bin with room.

    ``free`` has a bit for every amount of room that some open bin has, so the
    tightest fit is one shift away however many bins there are.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, made = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                free ^= 1 << room
        else:
            room, place, made = capacity, made, made + 1
        bins[item], offsets[item] = place, capacity - room
        if room > size:
            by_room[room - size].append(place)
            free |= 1 << (room - size)
    return bins, offsets


def _pack_partition(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        node = TaskContext.get().partitionId()
        parts = list(batches)
        if parts:
            items = pd.concat(parts, ignore_index=True)
            bins, offsets = best_fit(items["length"].to_numpy(), capacity)
            yield items.assign(sequence_id=(node << 33) + bins, offset=offsets)
    return pack


def _merge(capacity: int):
    def merge(opened: pd.DataFrame) -> pd.DataFrame:
        """Sequences as items: ``members`` lists the first-round sequences in each with their shifts."""
        opened = opened.sort_values(["total", "sequence_id"], ascending=[False, True], ignore_index=True)
        bins, offsets = best_fit(opened["total"].to_numpy(), capacity)
        merged: dict[int, list] = {}
        for place, offset, row in zip(bins, offsets, opened.itertuples(), strict=True):
            to = merged.setdefault(place, [row.node, row.sequence_id, 0, []])
            to[2] += row.total
            to[3] += [{"sequence_id": m["sequence_id"], "shift": m["shift"] + int(offset)} for m in row.members]
        return pd.DataFrame(list(merged.values()), columns=["node", "sequence_id", "total", "members"])
    return merge


def pack(pieces: DataFrame, capacity: int = CAPACITY, nearly_full: float = 0.995,
         fan_in: int = FAN_IN) -> DataFrame:
    """Place ``pieces`` (any rows with a ``length`` of 1 to ``capacity``) into sequences.

    Adds ``sequence_id`` and ``offset``; offsets of a sequence leave no gap.
    Equal rows are separate items.  An empty table gives an empty result.
    """
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    packed = settle(pieces.mapInPandas(_pack_partition(capacity), f"{columns}, sequence_id bigint, offset bigint"))
    bins = packed.groupBy("sequence_id").agg(F.sum("length").alias("total"))
    leaf = F.struct("sequence_id", F.lit(0).cast("bigint").alias("shift"))
    opened = bins.where(F.col("total") < nearly_full * capacity).select(
        F.shiftright("sequence_id", 33).alias("node"), "sequence_id", "total", F.array(leaf).alias("members"))
    schema = "node bigint, sequence_id bigint, total bigint, members array<struct<sequence_id: bigint, shift: bigint>>"
    nodes = packed.agg(F.max(F.shiftright("sequence_id", 33))).first()[0] or 0
    finished = []
    while nodes > 0:
        emptiest = Window.partitionBy("node").orderBy("total", "sequence_id")
        ranked = opened.withColumn("rank", F.row_number().over(emptiest))
        finished.append(ranked.where((F.col("rank") > fan_in + 1) & (F.size("members") > 1)))
        met = ranked.where(F.col("rank") <= fan_in + 1).withColumn("node", F.floor(F.col("node") / fan_in))
        opened = settle(met.drop("rank").groupBy("node").applyInPandas(_merge(capacity), schema))
        nodes //= fan_in
    moves = opened.where(F.size("members") > 1)
    for table in finished:
        moves = moves.unionByName(table.drop("rank"))
    moves = moves.select(F.col("sequence_id").alias("into"), F.explode("members").alias("member")).select(
        "into", F.col("member.sequence_id").alias("sequence_id"), "member.shift")
    return packed.join(moves, "sequence_id", "left").select(
        *pieces.columns, F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` placed into sequences; NULL and empty texts are one closing token.

    ``ranks_file`` is a file of byte-level ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return pack(settle(token_pieces(docs, ranks)))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
