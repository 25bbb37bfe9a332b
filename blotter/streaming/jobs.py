"""Streaming jobs: ingest record versions, keep counts and features, apply revisions.

Each job reads an export folder as a file stream (new files are new
micro-batches), keeps its progress in a checkpoint folder and can be stopped
and started again at any point: the checkpoint plus an idempotent sink make
every batch count exactly once.  Streaming state (seen record versions, daily
totals) lives in the RocksDB state store so it can grow past executor memory.

``trigger(availableNow=True)`` processes everything available and stops, the
usual way to run a stream as a scheduled job; a long-running deployment
swaps in a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_report_time
from blotter.operators import revisions
from blotter.operators.cleaning import ARRESTS, REPORTS, clean_incidents
from blotter.plans.cities import lag_features
from blotter.session import job_output_dir
from blotter.sources.files import _fs, _swap_into_place, is_folder, path_exists, read_small_file
from blotter.sources.once import input_stamp

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state on disk, unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


# Export parts per micro-batch.  Every batch pays a fixed cost (a commit and its
# own output files), so batches take many parts at once; one part per batch would
# mean one batch per export file.
FILES_PER_TRIGGER = 1000


def export_stream(spark: SparkSession, source_dir: str, file_glob: str,
                  max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream over the export parts in ``source_dir`` matching ``file_glob``.

    When ``file_glob`` names one table that is stored as a folder, its part files
    are the stream.
    """
    own_folder = f"{source_dir.rstrip('/')}/{file_glob}"
    if "*" not in file_glob and is_folder(spark, own_folder):
        source_dir, file_glob = own_folder, "*"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def streaming_report_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            file_glob: str = "crime_reports.parquet",
                            max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append every new (id, updated_on) record version once to a Parquet table.

    Repeats within and across batches are dropped by streaming de-duplication
    (no watermark, so no row is ever dropped for arriving late); the file
    sink's commit log makes each batch land exactly once across restarts.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "streaming_report_ingest")
    _use_rocksdb(spark)
    stream = export_stream(spark, tables_dir, file_glob, max_files_per_trigger)
    query = (stream.dropDuplicates(["id", "updated_on"])
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True)
             .start(f"{out}/versions"))
    query.awaitTermination()
    return spark.read.parquet(f"{out}/versions")


def _replace_days(batch: DataFrame, batch_id: int, table: str) -> None:
    """Upsert re-emitted daily totals: changed days replace their old rows."""
    spark = batch.sparkSession
    batch = batch.persist()  # used twice below; the state behind it must run once
    stage = f"{table}.stages/{batch_id}"
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        if path_exists(spark, table):
            current = spark.read.parquet(table)
            merged = current.join(batch.select("date"), "date", "left_anti").unionByName(batch)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(stage)
    _swap_into_place(spark, stage, table)
    batch.unpersist()


def streaming_daily_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           file_glob: str = "crime_reports.parquet",
                           max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running daily incident counts of distinct record versions, late rows included.

    Counts live in streaming state; each batch re-emits the totals of the days
    it changed (update mode) and those rows replace the days in a small daily
    table.  Replaying a batch writes the same totals again, so restarts never
    double count.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "streaming_daily_counts")
    _use_rocksdb(spark)
    table = f"{out}/daily"
    stream = export_stream(spark, tables_dir, file_glob, max_files_per_trigger)
    counts = (stream.dropDuplicates(["id", "updated_on"])
              .select(F.to_date(parse_report_time("date")).alias("date"))
              .where(F.col("date").isNotNull())
              .groupBy("date").agg(F.count(F.lit(1)).alias("value")))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(lambda df, bid: _replace_days(df, bid, table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "date date, value bigint")
    return spark.read.parquet(table).select("date", "value")


def streaming_lag_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           file_globs: dict[str, str] | None = None,
                           max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Lag features of the merged daily counts while both exports arrive as streams.

    Streaming state holds the count of every day.  Each batch re-emits the days it
    changed; a changed or new day also changes the features of the 30 rows after it.
    Those rows alone replace their old ones in the feature table and are listed
    under ``emitted`` for consumers.  Counts are absolute, so a batch that is
    repeated after a stop writes what it wrote before.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "streaming_lag_features")
    _use_rocksdb(spark)
    days = None
    for spec in (REPORTS, ARRESTS):
        glob = (file_globs or {}).get(spec.name, f"{spec.name}.parquet")
        stream = clean_incidents(export_stream(spark, tables_dir, glob, max_files_per_trigger), spec).select("date")
        days = stream if days is None else days.unionByName(stream)
    counts = days.where("date IS NOT NULL").groupBy("date").agg(F.count(F.lit(1)).alias("count"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        _replace_days(changed, batch_id, f"{out}/daily")
        daily = spark.read.parquet(f"{out}/daily").join(changed.select("date", F.lit(True).alias("new")), "date", "left")
        near = F.max("new").over(Window.partitionBy().orderBy("date").rowsBetween(-30, 0))
        emitted = f"{out}/emitted/{batch_id}"
        lag_features(daily.withColumn("new", near)).where("new").drop("new").write.mode("overwrite").parquet(emitted)
        _replace_days(spark.read.parquet(emitted), batch_id, f"{out}/features")
        changed.unpersist()

    query = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(refresh).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{out}/features"):
        return lag_features(spark.createDataFrame([], "date date, count bigint"))
    return spark.read.parquet(f"{out}/features")


def _stream_token(spark: SparkSession, out: str) -> str:
    """A token naming this stream's lifetime, so batch markers never collide."""
    path = f"{out}/stream_token"
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return read_small_file(spark, path).strip()
    token = uuid.uuid4().hex[:12]
    stream = fs.create(jpath, False)
    stream.write(bytearray(token.encode("utf-8")))
    stream.close()
    return token


def streaming_update_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           file_glob: str = "crime_report_updates.parquet",
                           max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Apply the revision export as a stream to the current city A table.

    The current table starts as ``crime_reports``.  Each micro-batch is added as a
    part of its own (:mod:`blotter.operators.revisions`), so it writes no more than
    it brings; now and then the parts are folded into one.  The latest version per
    id wins, so an older version arriving late never overwrites a newer one, and a
    replayed batch is recognised by its name and skipped.  A changed
    ``crime_reports`` starts a new table and reads the revisions again.
    """
    base = f"{tables_dir.rstrip('/')}/crime_reports.parquet"
    out = (out_dir or job_output_dir(spark, tables_dir, "streaming_update_merge")) + f"/{input_stamp(spark, base)}"
    table = f"{out}/current"
    revisions.create(spark.read.parquet(base), table)
    token = _stream_token(spark, out)
    stream = export_stream(spark, tables_dir, file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        revisions.add(batch, table, f"{token}-{batch_id}")
        revisions.compact(spark, table)

    query = (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    return revisions.current(spark, table)
