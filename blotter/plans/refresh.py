"""The end-to-end refresh run and the publishing of daily series files.

:func:`incident_refresh_run` is the single entry point of a scheduled
refresh: it cleans both exports, merges them, counts per day, builds the
feature table and retrains the calendar models.  Every stage reads the
previous stage's written output, replaces its own output only once complete,
and records completion, so a stopped run restarts from the first unfinished
stage.  Stage outputs are Parquet datasets (written in parallel); single-file
CSV publishing is kept for the small daily series (:func:`publish_series_csv`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import with_calendar_features
from blotter.operators import cleaning, series
from blotter.operators import models as M
from blotter.plans.cities import (
    LABELS,
    build_arrest_daily_series,
    build_report_daily_series,
)
from blotter.session import job_output_dir
from blotter.sources.once import input_stamp
from blotter.sources import publish_single_csv, read_table
from blotter.sources.files import _fs, _swap_into_place, path_exists

STAGES = ["clean_reports", "clean_arrests", "merge_city_incidents", "merged_daily_counts",
          "daily_feature_table", "calendar_model_suite"]


def train_calendar_suite(table: DataFrame, model_dir: str) -> DataFrame:
    """Fit the three calendar regressors on the seeded 80 percent and score the rest."""
    M.require_columns(table)
    split = table.withColumn("part", M.hash_part(F.col("date"))).cache()
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    n_train, n_test = train.count(), test.count()
    pipelines = {
        "linear": M.linear_pipeline(M.CALENDAR_FEATURES, M.CALENDAR_LABEL),
        "forest": M.forest_pipeline(M.CALENDAR_FEATURES, M.CALENDAR_LABEL),
        "boosting": M.boosting_pipeline(M.CALENDAR_FEATURES, M.CALENDAR_LABEL),
    }
    scored = None
    for name, pipeline in pipelines.items():
        model = pipeline.fit(train)
        M.save_model(model, f"{model_dir}/{name}")
        part = model.transform(test).withColumn("model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    metrics = M.regression_metrics(scored, M.CALENDAR_LABEL, keys=["model"])
    return metrics.select("model", F.lit(n_train).cast("bigint").alias("n_train"),
                          F.lit(n_test).cast("bigint").alias("n_test"), "r2", "mae", "rmse")


def _stage(spark: SparkSession, name: str, tables_dir: str, out: str) -> None:
    def read(stage: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{stage}")

    if name == "clean_reports":
        df = cleaning.clean_incidents(read_table(spark, tables_dir, "crime_reports"),
                                      cleaning.REPORTS)
    elif name == "clean_arrests":
        df = cleaning.clean_incidents(read_table(spark, tables_dir, "arrests"),
                                      cleaning.ARRESTS).drop("ts")
    elif name == "merge_city_incidents":
        arrests = read("clean_arrests").withColumn("ts", F.col("date").cast("timestamp_ntz"))
        df = cleaning.merge_sources({"crime_reports": read("clean_reports"), "arrests": arrests})
    elif name == "merged_daily_counts":
        df = series.daily_counts(read("merge_city_incidents"))
    elif name == "daily_feature_table":
        daily = read("merged_daily_counts")
        df = with_calendar_features(daily.select("date", F.col("value").alias("crime_count")))
    elif name == "calendar_model_suite":
        df = train_calendar_suite(read("daily_feature_table"), f"{out}/models")
    else:
        raise ValueError(f"unknown stage {name!r}")
    # a stopped run's half-written stage has this name too and is written over
    staged = f"{out}/_writing/{name}"
    df.write.mode("overwrite").parquet(staged)
    _swap_into_place(spark, staged, f"{out}/{name}")


def run_folder(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The folder of the run over the present content of both exports."""
    inputs = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("crime_reports", "arrests")]
    return f"{out_dir}/{input_stamp(spark, *inputs)}"


def incident_refresh_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the whole refresh; returns the written daily feature table.

    ``stop_after`` ends the run after the named stage, as a scheduler's
    time-boxed slot would; the next call carries on from there, and the
    output of the last finished stage is returned meanwhile.  When an export has
    changed since, a new run begins in a folder of its own.
    """
    out = run_folder(spark, tables_dir, out_dir or job_output_dir(spark, tables_dir, "incident_refresh_run"))
    last = None
    for name in STAGES:
        marker = f"{out}/_stages/{name}.done"
        if not path_exists(spark, marker):
            _stage(spark, name, tables_dir, out)
            fs, jpath = _fs(spark, marker)
            fs.create(jpath, True).close()
        last = name
        if name == stop_after:
            break
    finished = STAGES.index(last) >= STAGES.index("daily_feature_table")
    return spark.read.parquet(f"{out}/{'daily_feature_table' if finished else last}")


def completed_stages(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Stages finished for the present content of the exports."""
    out_dir = run_folder(spark, tables_dir, out_dir)
    return [s for s in STAGES if path_exists(spark, f"{out_dir}/_stages/{s}.done")]


def publish_series_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each city's daily series as one headed CSV file per label.

    Each file holds ``date,value`` then one line per day in date order; a file
    is replaced only once its successor is complete.  Returns the files read
    back, numbered by line, so the published content can be checked.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "publish_series_csv")
    sources = {"crime_reports": build_report_daily_series(spark, tables_dir),
               "arrests": build_arrest_daily_series(spark, tables_dir)}
    paths = []
    for source, frame in sources.items():
        for label in LABELS:
            path = f"{out}/{source}/{label}.csv"
            publish_single_csv(frame.where(F.col("label") == label).select("date", "value"),
                               path, order_by="date")
            paths.append(path)
    return read_published(spark, paths)


def read_published(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read published series files back as ``source, label, line_number, date, value``.

    Lines keep their file order (one file is read in order of offset), the
    header is checked and skipped, and ``line_number`` 1 is the first data line.
    """
    lines = (spark.read.text(paths)
             .withColumn("file", F.input_file_name())
             .withColumn("pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("file").orderBy("pos")
    numbered = lines.withColumn("line", F.row_number().over(w) - 1)
    headers = numbered.where((F.col("line") == 0) & (F.col("value") != "date,value")).count()
    if headers:
        raise ValueError(f"{headers} published files do not start with the header date,value")
    parts = F.split(F.col("value"), ",")
    name_parts = F.split(F.col("file"), "/")
    return numbered.where(F.col("line") >= 1).select(
        F.element_at(name_parts, -2).alias("source"),
        F.regexp_replace(F.element_at(name_parts, -1), r"\.csv$", "").alias("label"),
        F.col("line").cast("bigint").alias("line_number"),
        F.to_date(parts[0], "yyyy-MM-dd").alias("date"),
        parts[1].cast("bigint").alias("value"))
