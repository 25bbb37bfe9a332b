"""Tables of records that later exports revise, kept as a set of parts.

A table is a folder.  Its *full* parts hold every version of every record up to
some batch, sorted by record id, with the latest one marked; its *added* parts
hold the versions of one batch each.  A batch therefore writes in proportion to
itself.  Readers combine the newest full part with what was added since, and only
records that were revised since meet in a shuffle.

The latest version of a record is decided by its version time alone, so parts need
no order: a batch that is replayed or comes late changes nothing it should not.
Parts appear under their name once complete and are never changed, so a stopped
job leaves the table as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_report_time
from blotter.operators.cleaning import latest_versions
from blotter.sources.clustered import read_clustered, read_keys, write_clustered
from blotter.sources.files import _fs, _write_small_file, read_small_file
from blotter.sources.once import folder_once

#: Marks the latest version of a record in a full part.
LATEST = "__latest"
#: The batch that a table starts with.
BASE = "base"


@dataclass(frozen=True)
class Part:
    path: str
    batches: frozenset[str]
    full: bool


def version_keys(version_col: str = "updated_on") -> list[Column]:
    """What orders a record's versions, NULL first: the parsed time, then the text."""
    return [parse_report_time(version_col), F.col(version_col)]


def parts(spark: SparkSession, table: str) -> list[Part]:
    """The complete parts of a table."""
    fs, folder = _fs(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    found = []
    for name in names:
        kind, _, batch = name.partition("-")
        if "." in name or kind not in ("full", "added"):
            continue
        path = f"{table}/{name}"
        batches = read_small_file(spark, f"{path}/batches").split() if kind == "full" else [batch]
        found.append(Part(path, frozenset(batches), kind == "full"))
    return found


def _view(spark: SparkSession, table: str, batches: set[str] | None) -> tuple[Part, list[Part]]:
    """The full part that covers most of ``batches`` and the added parts it lacks."""
    found = [part for part in parts(spark, table) if batches is None or part.batches <= batches]
    full = max((part for part in found if part.full), key=lambda part: (len(part.batches), part.path))
    return full, [part for part in found if not part.full and not part.batches <= full.batches]


def _write_full(versions: DataFrame, table: str, batches: set[str], id_col: str, version_col: str) -> None:
    spark = versions.sparkSession
    name = hashlib.sha1(" ".join(sorted(batches)).encode()).hexdigest()[:16]

    def write(folder: str) -> None:
        newest = Window.partitionBy(id_col).orderBy(*[order.desc_nulls_last() for order in version_keys(version_col)])
        write_clustered(versions, folder, id_col, finish=lambda rows: rows.distinct().withColumn(
            LATEST, F.row_number().over(newest) == 1))
        fs, path = _fs(spark, f"{folder}/batches")
        _write_small_file(fs, path, "\n".join(sorted(batches)))

    folder_once(spark, f"{table}/full-{name}", write)


def create(base: DataFrame, table: str, id_col: str = "id", version_col: str = "updated_on") -> None:
    """Start a table from an export, unless it exists; repeated rows count once."""
    _write_full(base, table, {BASE}, id_col, version_col)


def add(batch: DataFrame, table: str, name: str) -> bool:
    """Add the record versions of ``batch`` under a name of its own; False when it is there already.

    The name holds letters, digits, ``-`` and ``_`` only.
    """
    if any(name in part.batches for part in parts(batch.sparkSession, table)):
        return False
    folder_once(batch.sparkSession, f"{table}/added-{name}", lambda folder: batch.distinct().write.parquet(f"{folder}/rows"))
    return True


def batch_versions(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The different record versions of an added batch."""
    return spark.read.parquet(f"{table}/added-{name}/rows")


def batch_ids(spark: SparkSession, table: str, name: str, id_col: str = "id") -> DataFrame:
    """The ids of the records that an added batch revises or brings."""
    return batch_versions(spark, table, name).select(id_col).distinct()


def _added(spark: SparkSession, added: list[Part], columns: list[str]) -> DataFrame:
    rows = spark.read.parquet(*[f"{part.path}/rows" for part in added])
    return rows.select(*columns)


def current(spark: SparkSession, table: str, batches: set[str] | None = None,
            id_col: str = "id", version_col: str = "updated_on") -> DataFrame:
    """The latest version of every record, over all batches or the named ones.

    Records meet their added versions in one join, which moves only the columns that are used.
    """
    full, added = _view(spark, table, batches)
    latest = read_clustered(spark, full.path).where(LATEST).drop(LATEST)
    if not added:
        return latest
    new = latest_versions(_added(spark, added, latest.columns), id_col, version_col)
    new = new.select(F.col(id_col).alias("__id"), F.struct(*version_keys(version_col)).alias("__version"), F.struct(*latest.columns).alias("__new"))
    newer = F.col("__new").isNotNull() & (F.struct(*version_keys(version_col)) <= F.col("__version"))
    return latest.join(new, F.col(id_col) == F.col("__id"), "full_outer").select(*[
        F.when(newer, F.col("__new")[name]).otherwise(F.col(name)).alias(name) for name in latest.columns])


def versions(spark: SparkSession, table: str, ids: DataFrame | None = None,
             batches: set[str] | None = None, id_col: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Every different version of all records, or of those in ``ids``, over all batches or the named ones.

    With ``columns``, which include the id and the version time, only these are read,
    compared and shuffled.
    """
    full, added = _view(spark, table, batches)
    rows = read_clustered(spark, full.path) if ids is None else read_keys(spark, full.path, ids, id_col)
    rows = rows.select(*columns) if columns else rows.drop(LATEST)
    if not added:  # a full part repeats nothing
        return rows
    new = _added(spark, added, rows.columns)
    return rows.unionByName(new if ids is None else new.join(ids, id_col, "left_semi").select(*rows.columns)).distinct()


def compact(spark: SparkSession, table: str, share: float = 0.2, most_parts: int = 50,
            id_col: str = "id", version_col: str = "updated_on") -> bool:
    """Fold added parts into a new full part once they are many or large against the last one.

    With the default share, every stored byte is rewritten about five times less
    often than it would be by rewriting the table for each batch of that size.
    """
    full, added = _view(spark, table, None)

    def size(part: Part) -> int:
        fs, path = _fs(spark, part.path)
        return fs.getContentSummary(path).getLength()

    if len(added) <= most_parts and sum(map(size, added)) <= share * size(full):
        return False
    covered = set(full.batches).union(*[part.batches for part in added])
    _write_full(versions(spark, table, None, covered), table, covered, id_col, version_col)
    return True


def unneeded(spark: SparkSession, table: str) -> list[str]:
    """Folders of parts that the newest full part replaces.

    They can be removed once no running job reads them; nothing here removes them.
    """
    full, _ = _view(spark, table, None)
    return sorted(part.path for part in parts(spark, table) if part.path != full.path and part.batches <= full.batches)


def changes(versions: DataFrame, id_col: str = "id", version_col: str = "updated_on") -> DataFrame:
    """One row per field that differs between a record's version and the one before it.

    ``versions`` may repeat rows.  Ordered by all fields, copies stand side by side
    and differ in nothing, so rows are shuffled just once, to those of their record.
    A record whose rows share one version time was never revised.
    """
    fields = [name for name in versions.columns if name not in (id_col, version_col)]
    order = Window.partitionBy(id_col).orderBy(*[key.asc_nulls_first() for key in version_keys(version_col)], "__now")
    record = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = versions.where(F.col(id_col).isNotNull()).select(id_col, version_col, F.struct(*fields).alias("__now"))
    pairs = rows.withColumns({
        "__before": F.lag("__now").over(order), f"previous_{version_col}": F.lag(version_col).over(order),
        "__revised": ~F.first(version_col).over(record).eqNullSafe(F.last(version_col).over(record)),
    }).where("__revised AND __before IS NOT NULL")
    compared = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col("__before")[name].cast("string").alias("old_value"),
                                  F.col("__now")[name].cast("string").alias("new_value")) for name in fields])
    differing = F.filter(compared, lambda field: ~field["old_value"].eqNullSafe(field["new_value"]))
    return pairs.select(id_col, version_col, f"previous_{version_col}", F.inline(differing))
