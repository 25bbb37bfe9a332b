"""Writing outputs so that readers never see a half-written result.

Every writer stages its output in a fresh sibling folder first and only then
moves it into place through the Hadoop FileSystem API.  Replacing an output takes
two moves: a stop between them leaves the target missing, with the previous output
beside it under ``.previous-`` and the new one under ``.staging-``, both complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Options that make a CSV write lossless for text: keep spaces, quote as needed.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def _staging_sibling(path: str, tag: str) -> str:
    return f"{path.rstrip('/')}.{tag}-{uuid.uuid4().hex[:12]}"


def _swap_into_place(spark: SparkSession, staged: str, target: str) -> None:
    """Move ``staged`` to ``target``, replacing ``target`` only once staged is whole."""
    fs, tpath = _fs(spark, target)
    spath = _path(spark, staged)
    parent = tpath.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    backup = None
    if fs.exists(tpath):
        backup = _path(spark, _staging_sibling(target, "previous"))
        if not fs.rename(tpath, backup):
            raise IOError(f"could not move aside the previous output {target}")
    if not fs.rename(spath, tpath):
        if backup is not None:
            fs.rename(backup, tpath)
        raise IOError(f"could not move {staged} into place at {target}")
    if backup is not None:
        fs.delete(backup, True)


def write_parquet_replacing(df: DataFrame, path: str, partition_by=None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier copy atomically."""
    spark = df.sparkSession
    staged = _staging_sibling(path, "staging")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    _swap_into_place(spark, staged, path)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder of parts in parallel, replacing an earlier copy."""
    spark = df.sparkSession
    staged = _staging_sibling(path, "staging")
    df.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS).csv(staged)
    _swap_into_place(spark, staged, path)


def _csv_header(columns) -> str:
    """The header line Spark's CSV writer would emit for these column names."""
    def quote(name: str) -> str:
        if any(ch in name for ch in ",\"\r\n"):
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(quote(c) for c in columns) + "\n"


def _write_small_file(fs, jpath, text: str) -> None:
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def _concat_capable(fs, jpath) -> bool:
    """Whether the filesystem can join files by metadata alone (HDFS can)."""
    try:
        return bool(fs.hasPathCapability(jpath, "fs.capability.paths.concat"))
    except Exception:
        return False


def _concat_files(spark: SparkSession, fs, target, sources) -> None:
    """Append ``sources`` to ``target`` in order and remove them (HDFS concat)."""
    jpath_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    array = spark.sparkContext._gateway.new_array(jpath_class, len(sources))
    for i, src in enumerate(sources):
        array[i] = src
    fs.concat(target, array)


def _place_single_file(spark: SparkSession, fs, staged_dir: str, staged_file, path: str) -> None:
    ready = _staging_sibling(path, "ready")
    if not fs.rename(staged_file, _path(spark, ready)):
        fs.delete(_path(spark, staged_dir), True)
        raise IOError(f"could not move the single file staged in {staged_dir}")
    fs.delete(_path(spark, staged_dir), True)
    _swap_into_place(spark, ready, path)


def _append_files(spark: SparkSession, fs, target, sources) -> None:
    """Copy the bytes of ``sources`` to the end of ``target``, for filesystems that cannot join files."""
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    joined = _path(spark, target.toString() + ".joined")
    out = fs.create(joined, True)
    for part in [target, *sources]:
        source = fs.open(part)
        copy(source, out, 1 << 20, False)
        source.close()
    out.close()
    fs.delete(target, False)
    fs.rename(joined, target)


def _publish_parts(df: DataFrame, path: str) -> None:
    """Write parts in parallel, then join header and parts into one file.

    Every task writes its own headerless part.  Where the filesystem can, its
    concat joins them in one metadata operation; where it cannot or refuses, the
    bytes of the finished parts are appended.  Rows are never computed again.
    """
    spark = df.sparkSession
    staged_dir = _staging_sibling(path, "staging")
    fs, dpath = _fs(spark, staged_dir)
    options = {**_CSV_WRITE_OPTIONS, "header": "false"}
    df.write.mode("errorifexists").options(**options).csv(staged_dir)
    parts = [st.getPath() for st in sorted(
        (st for st in fs.listStatus(dpath) if st.getPath().getName().startswith("part-") and st.getLen() > 0),
        key=lambda st: st.getPath().getName())]
    header = _path(spark, staged_dir + "/header.csv")
    _write_small_file(fs, header, _csv_header(df.columns))
    joined = False
    if parts and _concat_capable(fs, dpath):
        try:
            _concat_files(spark, fs, header, parts)
            joined = True
        except Exception:
            joined = False
    if parts and not joined:
        _append_files(spark, fs, header, parts)
    _place_single_file(spark, fs, staged_dir, header, path)


def publish_single_csv(df: DataFrame, path: str, order_by=None) -> None:
    """Publish ``df`` as exactly one headed CSV file at ``path``.

    Without ``order_by`` the rows are written by all tasks in parallel and joined
    by :func:`_publish_parts`, so incident-level exports never funnel through one
    task.  Sorted outputs (the daily series, one row per day) are gathered into
    one task.  Either way the file is staged first, an existing file is replaced
    only after the new one is complete, and any failed move raises.
    """
    spark = df.sparkSession
    if not order_by:
        _publish_parts(df, path)
        return
    staged_dir = _staging_sibling(path, "staging")
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    out = df.repartition(1).sortWithinPartitions(*cols)
    out.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS).csv(staged_dir)
    fs, dpath = _fs(spark, staged_dir)
    parts = [st.getPath() for st in fs.listStatus(dpath)
             if st.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        fs.delete(dpath, True)
        raise IOError(f"expected one part file in {staged_dir}, found {len(parts)}")
    if parts:
        staged_file = parts[0]
    else:
        # An empty result still publishes its header line.
        staged_file = _path(spark, staged_dir + "/part-00000-empty.csv")
        _write_small_file(fs, staged_file, _csv_header(df.columns))
    _place_single_file(spark, fs, staged_dir, staged_file, path)


def write_text_report(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a short text report (a few summary lines) as one file, atomically."""
    fs, _ = _fs(spark, path)
    staged = _path(spark, _staging_sibling(path, "staging"))
    stream = fs.create(staged, True)
    stream.write(bytearray(("\n".join(lines) + "\n").encode("utf-8")))
    stream.close()
    _swap_into_place(spark, staged.toString(), path)
