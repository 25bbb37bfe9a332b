"""Profiling jobs over the raw exports and the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_report_time, whole_int
from blotter.operators import profiling
from blotter.plans.cities import build_daily_feature_table, build_parse_arrests_positional
from blotter.session import job_output_dir
from blotter.sources import read_table, write_text_report
from blotter.sources.once import input_stamp, write_once

FEATURE_COLUMNS = ["crime_count", "day", "month", "year", "day_of_week", "is_weekend"]


def profile_report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row count, column count and trimmed column names of the city A export.

    Also writes the figures as a short text report.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "profile_report_export")
    summary = profiling.table_summary(read_table(spark, tables_dir, "crime_reports"))
    row = summary.first()
    write_text_report(spark, f"{out}/report.txt", [
        f"rows: {row['row_count']}",
        f"columns: {row['column_count']}",
        "column names: " + ", ".join(row["column_names"]),
    ])
    return summary


def profile_arrest_types(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, distinct offence codes (as integers, NULL counted) and distinct dates."""
    out = out_dir or job_output_dir(spark, tables_dir, "profile_arrest_types")
    parsed = build_parse_arrests_positional(spark, tables_dir)
    summary = parsed.agg(
        F.count(F.lit(1)).alias("row_count"),
        profiling.count_with_null(whole_int("type_id")).cast("bigint").alias("distinct_types"),
        F.count_distinct("date").cast("bigint").alias("distinct_dates"),
    )
    row = summary.first()
    write_text_report(spark, f"{out}/report.txt", [
        f"rows: {row['row_count']}",
        f"distinct offence codes: {row['distinct_types']}",
        f"distinct arrest dates: {row['distinct_dates']}",
    ])
    return summary


def frequent_arrest_types(spark: SparkSession, tables_dir: str, above: int = 1000) -> DataFrame:
    """City B offence code and text pairs seen more than ``above`` times."""
    parsed = build_parse_arrests_positional(spark, tables_dir)
    return profiling.frequent_pairs(parsed, ["type_id", "type_desc"], above)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing values and distinct values of every city A export column."""
    return profiling.column_profile(read_table(spark, tables_dir, "crime_reports"))


def distinct_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of every city B export column, NULL counted as a value."""
    return profiling.distinct_counts(read_table(spark, tables_dir, "arrests"))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per city A export column."""
    return profiling.approx_distinct_counts(read_table(spark, tables_dir, "crime_reports"))


def preview_reports(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw city A rows by id, then updated_on text, numbered."""
    raw = read_table(spark, tables_dir, "crime_reports")
    first = raw.orderBy("id", "updated_on").limit(n)
    w = Window.orderBy("id", "updated_on")
    return first.withColumn("row_number", F.row_number().over(w).cast("int"))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric daily feature table columns."""
    return profiling.correlation_matrix(build_daily_feature_table(spark, tables_dir),
                                        FEATURE_COLUMNS)


def running_export_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, missing and distinct values per column of city A's exports, growing month by month.

    The month is that of a row's last change.  Each export's profile is stored
    once with mergeable sketches; a new export adds its own and no other is read again.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "running_export_profile")
    month = F.trunc(F.to_date(parse_report_time("updated_on")), "month")
    stored = None
    for name in ("crime_reports", "crime_report_updates"):
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        part = write_once(profiling.part_profile(spark.read.parquet(path), month), f"{out}/{input_stamp(spark, path)}")
        stored = part if stored is None else stored.unionByName(part)
    return profiling.running_profile(stored).withColumnRenamed("part", "month")
