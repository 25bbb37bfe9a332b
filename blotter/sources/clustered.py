"""Datasets sorted into files by a key, with each file's bounds kept beside them.

A reader that knows which keys it needs asks for the files that can hold them
and opens no others.  This suits lookups of a few records or days in a large
table, where even opening every file's footer would take long.

A dataset is a folder with ``rows`` (Parquet files in key order) and ``bounds``
(one row per file with its smallest and greatest key).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_clustered(df: DataFrame, folder: str, key: str, then: str | None = None,
                    files: int | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` in order of ``key``, a whole number or a date that is never NULL.

    Rows with one key may be very many: ``then`` names a column that spreads them
    over several files.  ``files`` defaults to the session's shuffle partitions.
    ``finish`` changes the rows once they are dealt out by key: what it groups by
    the key then needs no shuffle of its own.
    """
    order = [key, then] if then else [key]
    dealt = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    dealt = finish(dealt) if finish else dealt
    dealt.sortWithinPartitions(*order).write.mode("errorifexists").parquet(f"{folder}/rows")
    rows = df.sparkSession.read.parquet(f"{folder}/rows")
    place = _number(rows, key)
    bounds = rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(place).alias("low"), F.max(place).alias("high"))
    bounds.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/bounds")


def _number(df: DataFrame, key: str):
    return F.unix_date(key).cast("bigint") if dict(df.dtypes)[key] == "date" else F.col(key).cast("bigint")


def read_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dataset."""
    return spark.read.parquet(f"{folder}/rows")


def read_keys(spark: SparkSession, folder: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in the column ``key`` of ``keys``, from the files that can hold them.

    Only file bounds and names of files reach the driver, never keys.
    """
    bounds = spark.read.parquet(f"{folder}/bounds").orderBy("low", "high").toPandas()
    lows, highs = bounds["low"].to_numpy(), bounds["high"].to_numpy()

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        change = np.zeros(len(lows) + 1, np.int64)
        for batch in batches:
            wanted = batch["place"].to_numpy()
            first, after = np.searchsorted(highs, wanted, "left"), np.searchsorted(lows, wanted, "right")
            held = first < after
            np.add.at(change, first[held], 1)
            np.add.at(change, after[held], -1)
        yield pd.DataFrame({"number": np.flatnonzero(np.cumsum(change[:-1]) > 0)})

    places = keys.where(F.col(key).isNotNull()).select(_number(keys, key).alias("place"))
    numbers = sorted(row[0] for row in places.mapInPandas(files, "number bigint").distinct().collect())
    schema = read_clustered(spark, folder).schema
    paths = [f"{folder}/rows/{bounds['file'][number]}" for number in numbers]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.join(keys.select(key).distinct(), key, "left_semi").select(*schema.names)
