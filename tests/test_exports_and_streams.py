"""Exports with differing headers, profiles that grow, streams over folders, and failing parts of jobs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import diagnostics
from blotter.plans import cities, cities_sql, maintenance_sql, modelling, panel, profiles
from blotter.sources.clustered import read_keys, write_clustered
from blotter.sources.once import input_stamp
from blotter.streaming import jobs as streaming
from blotter.streaming import jobs_sql as streaming_sql
from tests.oracle import assert_matches_sql, normalized


def test_running_profile_is_near_exact_counts(spark, mid_dir, tmp_path):
    found = {(row.month, row.column_name): row for row in profiles.running_export_profile(spark, mid_dir, str(tmp_path)).collect()}
    month = F.trunc(F.to_date(cities.cleaning.parse_report_time("updated_on")), "month")
    reports = spark.read.parquet(f"{mid_dir}/crime_reports.parquet")
    rows = reports.unionByName(spark.read.parquet(f"{mid_dir}/crime_report_updates.parquet")).withColumn("__month", month).toPandas()
    rows = rows.sort_values("__month", na_position="first")
    months = sorted(set(rows["__month"].dropna()))
    for until in (months[0], months[len(months) // 2], months[-1]):
        part = rows[rows["__month"].isna() | (rows["__month"] <= until)]
        for name in reports.columns:
            got, exact = found[until, name], part[name].nunique()
            assert (got.rows_so_far, got.missing_so_far) == (len(part), part[name].isna().sum())
            assert abs(got.distinct_so_far - exact) <= max(0.05 * exact, 2), (until, name, exact, got)


def test_a_new_export_leaves_stored_profiles_alone(spark, small_dir, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{small_dir}/crime_reports.parquet")
    rows.write.parquet(f"{tables}/crime_reports.parquet")
    stored = f"{out}/{input_stamp(spark, f'{tables}/crime_reports.parquet')}"
    for size in (10, 20):
        rows.limit(size).write.mode("overwrite").parquet(f"{tables}/crime_report_updates.parquet")
        last = profiles.running_export_profile(spark, tables, out).agg(F.max("rows_so_far")).first()[0]
        assert last == rows.count() + size
        written = os.stat(stored).st_mtime_ns if size == 10 else written
    assert os.stat(stored).st_mtime_ns == written and len(os.listdir(out)) == 3


def _parts(spark, source, target, name, parts):
    """A table as a folder of part files, latest rows first; returns the part files."""
    spark.read.parquet(f"{source}/{name}.parquet").orderBy(F.monotonically_increasing_id().desc()).coalesce(1).write.option(
        "maxRecordsPerFile", -(-spark.read.parquet(f"{source}/{name}.parquet").count() // parts)).parquet(f"{target}/{name}.parquet")
    return sorted(path for path in os.listdir(f"{target}/{name}.parquet") if path.startswith("part-"))


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    tables, aside = str(tmp_path / "tables"), tmp_path / "aside"
    aside.mkdir()
    held = {name: _parts(spark, small_dir, tables, name, 3)[-1] for name in ("crime_reports", "arrests", "crime_report_updates")}
    one = {"max_files_per_trigger": 1}
    jobs = [(streaming.streaming_report_ingest, streaming_sql.STREAMING_REPORT_INGEST_SQL, "crime_reports"),
            (streaming.streaming_daily_counts, streaming_sql.STREAMING_DAILY_COUNTS_SQL, "crime_reports"),
            (streaming.streaming_lag_features, cities_sql.LAG_FEATURE_TABLE_SQL, "arrests"),
            (streaming.streaming_update_merge, maintenance_sql.UPSERT_REPORT_UPDATES_SQL, "crime_report_updates")]
    for job, sql, late in jobs:
        out, path = str(tmp_path / job.__name__), f"{tables}/{late}.parquet/{held[late]}"
        os.rename(path, aside / "late")
        before = job(spark, tables, out, **one).count()  # a run that ends before the last part arrives
        os.rename(aside / "late", path)
        assert before
        assert_matches_sql(job(spark, tables, out, **one), sql, small_dir)


def test_late_records_re_emit_only_the_rows_they_reach(spark, tmp_path):
    # made up for the test: one incident on each of 200 days, then a late one on the hundredth
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=n) for n in range(200)]
    reports = spark.createDataFrame([(n, day.strftime("%m/%d/%Y 10:00:00 AM"), "THEFT", "X") for n, day in enumerate(days)],
                                    "id bigint, date string, primary_type string, description string")
    arrests = spark.createDataFrame([(1, days[99].strftime("%m/%d/%Y"), "A", "B")], "arrest_key bigint, arrest_date string, ofns_desc string, pd_desc string")
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    reports.coalesce(1).write.parquet(f"{tables}/crime_reports.parquet")
    arrests.limit(0).coalesce(1).write.parquet(f"{tables}/arrests.parquet")
    assert streaming.streaming_lag_features(spark, tables, out).count() == 170
    arrests.coalesce(1).write.mode("append").parquet(f"{tables}/arrests.parquet")
    features = streaming.streaming_lag_features(spark, tables, out)
    emitted = [spark.read.parquet(f"{out}/emitted/{name}").select("date").collect() for name in sorted(os.listdir(f"{out}/emitted"))]
    assert sorted(row.date for row in emitted[-1]) == days[99:130]
    assert features.where("count = 2 OR lag1 = 2 OR lag7 = 2 OR lag30 = 2").count() == 4


def test_shared_tables_are_stored_again_after_a_cleared_cache(spark, small_dir):
    first = normalized(cities.build_merged_daily_counts(spark, small_dir).collect())
    spark.catalog.clearCache()
    again = cities.build_merged_daily_counts(spark, small_dir)
    assert again.storageLevel.useMemory and normalized(again.collect()) == first


def test_a_model_that_fails_while_scoring_gives_its_rows(spark, small_dir, tmp_path, monkeypatch):
    class Broken:
        def transform(self, table):
            return table.withColumn("prediction", F.raise_error(F.lit("made up for the test")).cast("double"))

    table = cities.build_daily_feature_table(spark, small_dir)
    modelling.M.save_model(modelling.M.linear_pipeline(modelling.M.CALENDAR_FEATURES, "crime_count").fit(table), f"{tmp_path}/linear")
    load = modelling.M.load_model
    monkeypatch.setattr(modelling.M, "load_model", lambda path: Broken() if path.endswith("forest") else load(path))
    dates = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2030, 5, 5),)], "date date")
    rows = modelling.score_dates(spark, str(tmp_path), dates, ["linear", "forest"]).collect()
    assert len(rows) == 4
    for row in rows:
        assert (row.predicted is None and "made up" in row.error) if row.model == "forest" else (row.predicted is not None and row.error is None)


def _t_ratio(target, inputs, place):
    """A coefficient over its standard error, from the normal equations."""
    inverse = np.linalg.inv(inputs.T @ inputs)
    weights = inverse @ inputs.T @ target
    rest = target - inputs @ weights
    return weights[place] / math.sqrt(rest @ rest / (len(target) - inputs.shape[1]) * inverse[place, place]), rest @ rest


def _unit_root(values, trend, lag):
    """Rows of the test's regression written out one by one, with the lag order searched when none is given."""
    def rows(order, start):
        for t in range(start, len(values)):
            past = [values[t - j] - values[t - j - 1] for j in range(1, order + 1)]
            yield values[t] - values[t - 1], [1.0, *([t + 1.0] if trend else []), values[t - 1], *past]

    def fit(order, start):
        target, inputs = zip(*rows(order, start))
        return (*_t_ratio(np.array(target), np.array(inputs), 2 if trend else 1), len(target))

    if lag is None:
        most = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
        scores = [count * math.log(rest / count) + 2 * (order + 2) for order in range(most + 1) for _, rest, count in [fit(order, most + 1)]]
        lag = scores.index(min(scores))
    ratio, _, count = fit(lag, lag + 1)
    return ratio, lag, count


def test_unit_root_tests_equal_a_separate_fit(spark, mid_dir):
    monthly = {key: [row.mean_value for row in rows] for key, rows in itertools.groupby(
        panel.monthly_means(spark, mid_dir).orderBy("scope", "label", "month_end").collect(), lambda row: (row.scope, row.label))}
    level = [row for row in panel.adf_stationarity(spark, mid_dir).collect() if row.variant == "level"]
    trend = panel.trend_difference_check(spark, mid_dir).collect()
    assert len(level) == len(trend) == len(monthly) == 9 and sum(None not in values for values in monthly.values()) > 2
    for row in level + trend:
        values = monthly[row.scope, row.label]
        if None in values:
            assert (row.status, row.statistic) == ("null_month", None)
            continue
        with_trend = "should_difference" in row
        ratio, lag, count = _unit_root(values, with_trend, int((len(values) - 1) ** (1 / 3)) if with_trend else None)
        assert row.status == "ok" and (row.used_lag, row.nobs) == (lag, count)
        assert row.statistic == pytest.approx(ratio, rel=1e-6)


def test_trend_check_of_known_series():
    noise = np.random.default_rng(4).normal(size=200)
    assert diagnostics.trend_adf(3.0 * np.arange(200) + noise)["should_difference"] is False
    assert diagnostics.trend_adf(np.cumsum(noise))["should_difference"] is True
    assert diagnostics.trend_adf(np.full(40, 2.0))["status"] == "constant"
    assert diagnostics.trend_adf(noise[:6])["status"] == "too_short"


def test_partial_autocorrelations_follow_from_autocorrelations(spark, mid_dir):
    plain = {(row.scope, row.label, row.lag): row.acf for row in panel.autocorrelation(spark, mid_dir).collect()}
    for row in panel.partial_autocorrelation(spark, mid_dir).where("lag BETWEEN 1 AND 5").collect():
        r = np.array([plain[row.scope, row.label, lag] for lag in range(row.lag + 1)])
        matrix = r[np.abs(np.subtract.outer(np.arange(row.lag), np.arange(row.lag)))]
        assert row.pacf == pytest.approx(np.linalg.solve(matrix, r[1:])[-1], abs=1e-9)


def test_one_day_is_recounted_from_few_files(spark, mid_dir, tmp_path):
    incidents = cities.build_merge_city_incidents(spark, mid_dir).where("date IS NOT NULL")
    write_clustered(incidents, str(tmp_path / "incidents"), "date", then="id", files=50)
    day = incidents.select("date").limit(1)
    found = read_keys(spark, str(tmp_path / "incidents"), day, "date")
    assert sum("/incidents/rows/" in path for path in found.inputFiles()) <= 2
    assert found.count() == incidents.join(day, "date", "left_semi").count()
