"""Datasets that are written once under a name of their own and never changed.

A dataset appears under its final name only when it is complete, so a stopped job
leaves nothing half-written there, and a result read earlier stays readable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import _fs, _path, _staging_sibling, path_exists


def input_stamp(spark: SparkSession, *paths: str) -> str:
    """A name for the present content of input datasets: paths, sizes and times of change."""
    keys = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        summary, status = fs.getContentSummary(jpath), fs.getFileStatus(jpath)
        keys.append(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(keys).encode("utf-8")).hexdigest()[:16]


def folder_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill a new folder that becomes ``path``, unless ``path`` is there already.

    Two jobs may write the same path at once: the first to finish wins, and the
    other one's copy is dropped.
    """
    if path_exists(spark, path):
        return
    staged = _staging_sibling(path, "staging")
    write(staged)
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _fs(spark, path)[0].getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(_path(spark, staged), _path(spark, path), no_options)
    except Exception:
        _fs(spark, staged)[0].delete(_path(spark, staged), True)
        if not path_exists(spark, path):
            raise


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The dataset at ``path``, written from ``df`` unless it is there already."""
    folder_once(df.sparkSession, path, lambda folder: df.write.mode("errorifexists").parquet(folder))
    return df.sparkSession.read.parquet(path)
