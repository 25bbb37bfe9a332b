"""Small intermediate tables shared by many jobs within one Spark application.

The daily series, the nine-series panel and the daily feature table are tiny
(one row per day and series) but each costs a full scan of the incident
exports.  Jobs in one application therefore build them once and keep them
persisted (memory, spilling to disk; lost blocks are recomputed from lineage).
An entry is rebuilt when its input tables change (size or modification time).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import _fs

_ENTRIES: dict = {}


def input_stamp(spark: SparkSession, tables_dir: str, tables: Sequence[str]) -> tuple:
    """Size and modification time of each input table, to detect changed inputs."""
    stamp = []
    for name in tables:
        fs, jpath = _fs(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
        summary = fs.getContentSummary(jpath)
        stamp.append((name, int(summary.getLength()), int(summary.getFileCount()),
                      int(fs.getFileStatus(jpath).getModificationTime())))
    return tuple(stamp)


def shared(spark: SparkSession, tables_dir: str, name: str, tables: Sequence[str],
           build: Callable[[], DataFrame]) -> DataFrame:
    """The persisted result of ``build`` for these inputs, built at most once per change."""
    key = (spark.sparkContext.applicationId, tables_dir, name)
    stamp = input_stamp(spark, tables_dir, tables)
    hit = _ENTRIES.get(key)
    if hit is not None and hit[0] == stamp:
        stored = hit[1].storageLevel
        # clearing the session's cache drops the rows but leaves this entry
        return hit[1] if stored.useMemory or stored.useDisk else hit[1].persist(StorageLevel.MEMORY_AND_DISK)
    if hit is not None:
        hit[1].unpersist()
    df = build().persist(StorageLevel.MEMORY_AND_DISK)
    _ENTRIES[key] = (stamp, df)
    return df


def memo(spark: SparkSession, tables_dir: str, name: str, tables: Sequence[str], make):
    """Like :func:`shared` for any object (fitted models), without persisting."""
    key = (spark.sparkContext.applicationId, tables_dir, name)
    stamp = input_stamp(spark, tables_dir, tables)
    hit = _ENTRIES.get(key)
    if hit is not None and hit[0] == stamp:
        return hit[1]
    value = make()
    _ENTRIES[key] = (stamp, value)
    return value
