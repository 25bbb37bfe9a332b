"""Exact nearest neighbours of many vectors, found by products of small whole numbers.

Queries and candidates meet in tiles of a block matrix.  Inside a tile every vector
is rounded to 8-bit numbers with a scale of its own, so one matrix product gives all
distances up to the known lengths of the rounding errors.  Only pairs whose least
possible distance is within reach of the best ones known are computed again from the
original numbers, and heaps keep the nearest of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import settle
from blotter.sources.tables import read_table

#: Queries and candidates of a tile, and the candidates of one matrix product.
TILE_QUERIES, TILE_CANDIDATES, STRIP = 2048, 16384, 2048
#: Covers the rounding of the bounds themselves, relative to the vectors' lengths.
SLACK = 1e-5


class Rounded:
    """Vectors as 8-bit whole numbers with scales, and the length of what rounding took off.

    The numbers are held as floats: a single-precision sum of 1,000 such products is exact.
    """

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.digits = np.rint(vectors / self.scale[:, None]).astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)
        self.error = np.linalg.norm(vectors - self.digits * self.scale[:, None], axis=1)
        self.square = (self.digits.astype(np.float64) ** 2).sum(axis=1) * self.scale ** 2

    def between(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible distance of each vector here to each one there."""
        product = (self.digits @ other.digits.T) * np.outer(self.scale, other.scale)
        middle = np.sqrt(np.maximum(self.square[:, None] + other.square - 2 * product, 0))
        spread = self.error[:, None] + other.error + SLACK * (np.sqrt(self.square)[:, None] + np.sqrt(other.square))
        return middle - spread, middle + spread


def _nearest(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, width: int) -> Iterator[tuple[int, float, int]]:
    """The ``k`` nearest candidates of each query: ``(query_id, distance, vec_id)``."""
    asked, ids = np.stack(queries["vector"]).astype(np.float64), candidates["vec_id"].to_numpy()
    known, asked_ids = Rounded(asked), queries["vec_id"].to_numpy()
    heaps: list[list[tuple[float, int]]] = [[] for _ in asked_ids]  # furthest first, as negative numbers
    for start in range(0, len(ids), width):
        strip = np.stack(candidates["vector"].iloc[start:start + width]).astype(np.float64)
        least, most = known.between(Rounded(strip))
        names = ids[start:start + width]
        most[asked_ids[:, None] == names] = np.inf
        reach = np.partition(most, k - 1, axis=1)[:, k - 1] if len(names) >= k else np.full(len(asked), np.inf)
        reach = np.minimum(reach, [-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
        one, other = np.nonzero((least <= reach[:, None]) & (asked_ids[:, None] != names))
        exact = np.sqrt(((asked[one] - strip[other]) ** 2).sum(axis=1))
        for query, distance, name in zip(one.tolist(), exact.tolist(), names[other].tolist(), strict=True):
            push = heapq.heappushpop if len(heaps[query]) == k else heapq.heappush
            push(heaps[query], (-distance, -name))
    return ((int(query), -distance, -name) for query, heap in zip(asked_ids, heaps, strict=True) for distance, name in heap)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    tile: tuple[int, int, int] = (TILE_QUERIES, TILE_CANDIDATES, STRIP)) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``, nearest first, equal distances by
    smaller id.  A row is never its own neighbour: rows with the query's id are left
    out.  Vectors that are NULL, zero, or hold a NULL or non-finite number take no
    part, and only vectors of equal length are compared.  With fewer than ``k``
    candidates all are returned.  Ids are whole numbers; rows with a NULL id are
    left out, repeated rows count once, other columns are ignored.  ``tile`` gives the
    queries and candidates of a task and the candidates of one product; it does not
    change the result.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150))
        rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
        return rows.where("vec_id IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0)).distinct()

    # of equal vectors only the k + 1 smallest ids can be among the nearest of any query
    same = Window.partitionBy("vector").orderBy("vec_id")
    candidates = settle(usable(vectors).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth"))
    asked = settle(usable(queries))
    rows, columns = (max(-(-table.count() // size), 1) for table, size in ((asked, tile[0]), (candidates, tile[1])))

    def place(count: int, dealt: str, spread: str, copies: int, table: DataFrame) -> DataFrame:
        return table.withColumns({"length": F.size("vector"), dealt: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")}).withColumn(
            spread, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(questions: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        near = _nearest(questions, found, k, tile[2]) if len(questions) and len(found) else ()
        return pd.DataFrame(list(near), columns=["query_id", "score", "vec_id"])

    key = ["length", "tile_row", "tile_column"]
    near = place(rows, "tile_row", "tile_column", columns, asked).groupBy(*key).cogroup(
        place(columns, "tile_column", "tile_row", rows, candidates).groupBy(*key)).applyInPandas(search, "query_id bigint, score double, vec_id bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Ten nearest neighbours of the ``embeddings`` whose id is a multiple of ``every``, among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
