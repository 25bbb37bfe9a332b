"""A hash tree over a dataset, with a proof for every row.

The rows of each group, in order of their id, are the leaves of a tree in which 16
neighbours share a parent.  The tops of the groups form one more such tree.  Tasks
hash blocks of 4,096 leaves.  Above the blocks they exchange roots like a butterfly:
in each round 16 aligned blocks swap the digests they have reached, and each hashes
the common parent for itself.  After the last round every block knows all digests
above it, and no pass back down the tree is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import settle

FAN = 16
#: Levels that one task hashes below its block's root.
LOCAL_LEVELS = 3
PATH = "array<struct<place: int, run: string>>"
DIGEST = 64


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for NULL, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``index``, a row's place in its group from 0, and ``size``, the rows of the group.

    The rows are range-partitioned and only the row counts of each partition are
    summed up, so a group of any size is numbered without passing through one task.
    """
    part = F.shiftright("__place", 33)
    placed = settle(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("__place", F.monotonically_increasing_id())).withColumn("__part", part)
    runs = placed.groupBy(group, "__part").agg(F.min("__place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(group, "__part", (before - F.col("first")).alias("__shift"), F.sum("rows").over(whole).alias("size"))
    return placed.join(runs, [group, "__part"]).withColumn("index", F.col("__place") + F.col("__shift")).drop("__place", "__part", "__shift")


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[n:n + FAN]).encode()).hexdigest() for n in range(0, len(nodes), FAN)]


def _levels(leaves: list[str], height: int | None) -> list[list[str]]:
    """The nodes of a block by level; without a ``height`` the block is a whole tree and ends at its top."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        levels.append(_parents(levels[-1]))
    return levels


def _block(rows: pa.Table, height: int) -> pa.Table:
    """One row with all leaves of a block."""
    rows = rows.sort_by("index")
    leaves, blocks = rows["leaf"].to_pylist(), -(-rows["size"][0].as_py() // FAN ** height)
    root = _levels(leaves, height if blocks > 1 else None)[-1][0]
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "blocks": pa.array([blocks], pa.int64()), "digest": [root],
                     "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())), "leaves": ["".join(leaves)],
                     "received": pa.array([rows["received"].to_pylist()], pa.list_(pa.string()))})


def exchange(nodes: DataFrame) -> DataFrame:
    """Bring ``tree, block, blocks, digest`` from the roots of blocks to the top of each tree.

    Adds ``path``: for each level the digests of the run of neighbours, joined, and the
    node's place in it.  ``digest`` becomes the top.  Where the last node of a level has
    fewer blocks than its neighbours, they also answer for the missing ones.
    """
    state = nodes.select("tree", "block", "blocks", "digest", F.array().cast(PATH).alias("path"))
    most, below = nodes.agg(F.max("blocks")).first()[0] or 0, 1
    while below < most:
        node, slot = F.expr(f"block div {below}"), F.pmod("block", F.lit(below))
        last = F.expr(f"(blocks - 1) div {below}")
        members = F.col("blocks") - last * below
        answers = F.when((node == last) & (F.pmod(node, F.lit(FAN)) > 0), F.sequence(slot, F.lit(below - 1).cast("bigint"), members)).otherwise(F.array(slot))
        sent = state.withColumns({"node": node, "own": slot, "slot": answers}).withColumn("slot", F.explode("slot"))
        run = F.sort_array(F.collect_list(F.struct("node", "digest", (F.col("slot") == F.col("own")).alias("real"), "block", "blocks", "path")))
        met = sent.groupBy("tree", F.expr(f"node div {FAN}").alias("parent"), "slot").agg(run.alias("run"))
        swapped = met.select("tree", F.array_join(F.transform("run", lambda member: member["digest"]), "").alias("joined"),
                             F.explode(F.filter("run", lambda member: member["real"])).alias("member"))
        grows = F.col("member.blocks") > below
        step = F.array(F.struct(F.pmod("member.node", F.lit(FAN)).cast("int").alias("place"), F.col("joined").alias("run")))
        state = swapped.select("tree", "member.block", "member.blocks",
                               F.when(grows, F.sha2("joined", 256)).otherwise(F.col("member.digest")).alias("digest"),
                               F.when(grows, F.concat("member.path", step.cast(PATH))).otherwise(F.col("member.path")).alias("path"))
        below *= FAN
    return state


def _proofs(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """Proof and folded root of every leaf of each block."""
    def split(nodes: list[str], n: int) -> tuple[str, str]:
        first = n - n % FAN
        return "".join(nodes[first:n]), "".join(nodes[n + 1:first + FAN])

    for batch in batches:
        for row in batch.to_pylist():
            joined = row["leaves"]
            leaves = [joined[n:n + DIGEST] for n in range(0, len(joined), DIGEST)]
            upper = [(step["run"][:DIGEST * step["place"]], step["run"][DIGEST * (step["place"] + 1):]) for step in row["path"]]
            levels = _levels(leaves, height if row["blocks"] > 1 else None)[:-1]
            sides = [[split(nodes, n) for n in range(len(nodes))] for nodes in levels]
            above = ["".join(before + after for before, after in upper)]  # siblings from a level up, by node
            for level in reversed(sides):
                above = [before + after + above[n // FAN] for n, (before, after) in enumerate(level)]
            folded = []
            for n, received in enumerate(row["received"]):
                node = received or leaves[n]
                for level in sides:
                    before, after = level[n]
                    node, n = sha256((before + node + after).encode()).hexdigest(), n // FAN
                for before, after in upper:
                    node = sha256((before + node + after).encode()).hexdigest()
                folded.append(node)
            count = len(leaves)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(row["ids"], pa.int64()), "leaf": leaves, "subroot": [row["subroot"]] * count, "root": [row["root"]] * count,
                "proof_sha256": [sha256(siblings.encode()).hexdigest() for siblings in above], "folded_root": folded})


def manifest(rows: DataFrame, columns: list[str], group: str = "source", id_col: str = "doc_id",
             received: dict[str, Column] | None = None, height: int = LOCAL_LEVELS) -> DataFrame:
    """A proof for every row of a dataset, checked against the row as it was received.

    A leaf is the digest of ``columns``.  ``received`` gives the columns that may have
    arrived changed; the others, and all by default, arrived as they are.  Returns
    ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified``: the digests
    of the row, its group and the dataset, one digest over all siblings on the way up,
    the root as it follows from the received row and these siblings, and whether that is
    the dataset's root.

    NULL ids and groups come first; rows with one id are ordered by their leaf, and
    repeated rows are leaves of their own.  Columns that are not named are ignored.  An
    empty dataset gives no rows.  ``height`` is the number of levels that one task hashes
    and does not change the result.
    """
    arrived = leaf_digest([(received or {}).get(name, F.col(name)) for name in columns])
    leaf = leaf_digest([F.col(name) for name in columns])
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group)), F.lit("0")).alias("tree")
    leaves = settle(rows.select(tree, F.col(id_col).cast("bigint").alias("id"), leaf.alias("leaf"), (arrived if received else F.lit(None).cast("string")).alias("received"))
                    .withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received"))))
    schema = "tree string, block bigint, blocks bigint, digest string, ids array<bigint>, leaves string, received array<string>"
    blocks = settle(numbered(leaves, "tree", ["id", "leaf"]).withColumn("block", F.expr(f"index div {FAN ** height}"))
                    .groupBy("tree", "block").applyInArrow(lambda rows: _block(rows, height), schema))
    reached = settle(exchange(blocks))
    tops = numbered(reached.where("block = 0").select(F.lit("").alias("all"), F.col("tree").alias("member"), "digest"), "all", ["member"])
    tops = settle(tops.select(F.col("all").alias("tree"), "member", F.col("index").alias("block"), F.col("size").alias("blocks"), "digest"))
    roots = tops.select("block", F.col("member").alias("tree"), F.col("digest").alias("subroot")).join(
        exchange(tops).select("block", F.col("digest").alias("root"), F.col("path").alias("last")), "block").drop("block")
    paths = reached.join(roots, "tree").select("tree", "block", "subroot", "root", F.concat("path", "last").alias("path"))
    proofs = blocks.drop("digest").join(paths, ["tree", "block"]).mapInArrow(
        lambda batches: _proofs(batches, height), "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))
