"""The analysed series panel and every per-series job over it.

The panel is one long table ``scope, label, date, value`` holding nine daily
series: three scopes (``crime_reports``, ``arrests`` and ``merged``, the two
cities added on the days both report) by three categories (``all``, ``type1``,
``type2``).  Every job below works per ``(scope, label)`` key, so adding
sources or categories adds keys, not code, and Spark spreads keys over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import diagnostics, forecasting, profiling, series
from blotter.plans.cities import build_arrest_daily_series, build_report_daily_series
from blotter.plans.shared import shared
from blotter.session import ensure_checkpoint_dir, job_output_dir
from blotter.sources import write_parquet_replacing

KEYS = ("scope", "label")


# ---------------------------------------------------------------- builders

def build_merged_scope_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.sum_aligned(build_report_daily_series(spark, tables_dir),
                              build_arrest_daily_series(spark, tables_dir))


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build():
        reports = build_report_daily_series(spark, tables_dir)
        arrests = build_arrest_daily_series(spark, tables_dir)
        merged = series.sum_aligned(reports, arrests)
        out = None
        for name, df in (("crime_reports", reports), ("arrests", arrests), ("merged", merged)):
            frame = df.select(F.lit(name).alias("scope"), "label", "date", "value")
            out = frame if out is None else out.unionByName(frame)
        return out
    return shared(spark, tables_dir, "panel", ["crime_reports", "arrests"], build)


def build_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared(spark, tables_dir, "monthly_means", ["crime_reports", "arrests"],
                  lambda: series.resample(build_panel(spark, tables_dir), KEYS, "month"))


def build_seasonal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.seasonal_difference(build_monthly_means(spark, tables_dir), KEYS)


def build_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.acf(build_seasonal_difference(spark, tables_dir), KEYS, "month_end",
                           "seasonal_first_difference", max_lag=80, skip=13)


def build_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.seasonal_naive_forecast(build_monthly_means(spark, tables_dir), KEYS)


def merged_scope_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cities added per category on the days both report (others dropped)."""
    return build_merged_scope_series(spark, tables_dir)


def city_series_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cities' daily counts side by side on the days both report."""
    return series.align(build_report_daily_series(spark, tables_dir),
                        build_arrest_daily_series(spark, tables_dir),
                        ("label",), ("reports_value", "arrests_value"))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, both cities' counts summed per day as a union of days."""
    return series.union_totals([build_report_daily_series(spark, tables_dir),
                                build_arrest_daily_series(spark, tables_dir)])


def nine_series_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nine analysed daily series, written as a table partitioned by scope."""
    out = out_dir or job_output_dir(spark, tables_dir, "nine_series_panel")
    write_parquet_replacing(build_panel(spark, tables_dir), f"{out}/panel", partition_by=["scope"])
    return spark.read.parquet(f"{out}/panel").select("scope", "label", "date", "value")


def month_of_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total incidents per calendar month number across all years, per series."""
    return series.month_of_year_totals(build_panel(spark, tables_dir), KEYS) \
        .select("scope", "label", F.col("month").cast("int"), "total")


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily incidents per weekday, seven labelled rows per series."""
    return series.weekday_profile(build_panel(spark, tables_dir), KEYS).select(
        "scope", "label", F.col("weekday").cast("int"), "weekday_name", "mean_value")


def weekday_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday x month matrix of mean daily incidents per series (m1..m12)."""
    return series.weekday_month_pivot(build_panel(spark, tables_dir), KEYS).select(
        "scope", "label", F.col("weekday").cast("int"), "weekday_name",
        *[f"m{m}" for m in range(1, 13)])


def weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of observed days per Monday-to-Sunday week, labelled by its Sunday."""
    return series.resample(build_panel(spark, tables_dir), KEYS, "week") \
        .select("scope", "label", "week_end", "mean_value")


def monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of observed days per calendar month, labelled by its last day."""
    return build_monthly_means(spark, tables_dir).select("scope", "label", "month_end", "mean_value")


def describe_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each series."""
    return profiling.describe(build_panel(spark, tables_dir), KEYS)


def top_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest days of each series, ties to the earlier date."""
    ranked = series.top_k(build_panel(spark, tables_dir), KEYS, k,
                          [F.col("value").desc(), F.col("date").asc()])
    return ranked.select("scope", "label", F.col("rank").cast("int"), "date", "value")


def latest_days(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most recent observed days of each series."""
    ranked = series.top_k(build_panel(spark, tables_dir), KEYS, k, [F.col("date").desc()])
    return ranked.select("scope", "label", F.col("rank").cast("int"), "date", "value")


def lag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values 1, 7 and 30 observed rows earlier in each series."""
    return series.lag_columns(build_panel(spark, tables_dir), KEYS, (1, 7, 30))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-row and 30-row means (current row included) of each series."""
    return series.rolling_means(build_panel(spark, tables_dir), KEYS, (7, 30))


def daily_count_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of daily counts per series, empty bins included."""
    return profiling.histogram(build_panel(spark, tables_dir), KEYS, bins)


def daily_count_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of daily counts per series, scaled to its histogram."""
    return profiling.kernel_density(build_panel(spark, tables_dir), KEYS, 200, 30)


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 1st, 25th, 50th, 75th and 99th percentiles of daily counts."""
    return profiling.approx_quantiles(build_panel(spark, tables_dir), KEYS)


def seasonal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month seasonal difference of every monthly mean series."""
    return build_seasonal_difference(spark, tables_dir)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest 80 percent of each monthly series trains, the rest tests."""
    return series.chronological_split(build_monthly_means(spark, tables_dir), KEYS, "month_end") \
        .select("scope", "label", "month_end", "mean_value", "part")


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation to lag 80 with its band, per seasonally differenced series."""
    return build_acf(spark, tables_dir).drop("n")


def partial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial autocorrelation with band, from each series' autocorrelations."""
    return diagnostics.pacf(build_acf(spark, tables_dir), KEYS)


def adf_stationarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each monthly series: level and seasonal difference."""
    return diagnostics.adf_table(build_seasonal_difference(spark, tables_dir), KEYS)


def trend_difference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend-augmented unit-root test per monthly series: is differencing needed?"""
    return diagnostics.trend_check_table(build_monthly_means(spark, tables_dir), KEYS)


def seasonal_random_walk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out months forecast by the seasonal random walk with drift."""
    return build_seasonal_naive(spark, tables_dir)


def forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the seasonal random-walk forecast over each series' held-out months."""
    return forecasting.forecast_rmse(build_seasonal_naive(spark, tables_dir), KEYS)
