"""Known answers and invariants of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions import parsing
from blotter.functions.calendar import with_calendar_features
from blotter.operators import diagnostics, forecasting, profiling, revisions, series
from blotter.operators import models as M
from blotter.operators.cleaning import REPORTS, latest_versions

D = dt.date

# The gap series: four observed days with gaps between them.
GAP = [(D(2024, 1, 1), 2), (D(2024, 1, 7), 4), (D(2024, 1, 15), 9), (D(2024, 3, 1), 5)]


@pytest.fixture()
def gap(spark):
    return spark.createDataFrame([("s", "x", d, v) for d, v in GAP],
                                 "scope string, label string, date date, value bigint")


def test_report_time_parsing(spark):
    rows = ["01/05/2020 12:30:00 AM", "12/31/2020 12:00:00 PM", "02/30/2020 01:00:00 PM",
            "2020-01-05T00:30:00", "01/05/2020 13:30:00", "UNKNOWN", "1/5/2020 01:00:00 AM",
            None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parsing.parse_report_time("s")).collect()]
    assert got[0] == dt.datetime(2020, 1, 5, 0, 30)
    assert got[1] == dt.datetime(2020, 12, 31, 12, 0)
    assert got[2:] == [None] * 6


def test_date_and_number_parsing(spark):
    df = spark.createDataFrame([("02/30/2020", "3000000000", "0118", "1.5"),
                                ("1/5/2020", "x", " 12", "NaN"),
                                ("04/02/2020", "-7", "12", "-83.1")],
                               "d string, l string, i string, x string")
    got = df.select(parsing.parse_arrest_date("d"), parsing.whole_long("l"),
                    parsing.whole_int("i"), parsing.whole_double("x")).collect()
    assert tuple(got[0]) == (None, 3000000000, 118, 1.5)
    assert tuple(got[1]) == (None, None, None, None)
    assert tuple(got[2]) == (D(2020, 4, 2), -7, 12, -83.1)


def test_calendar_features(spark):
    df = spark.createDataFrame([(D(2024, 1, 7),), (D(2021, 1, 1),)], "date date")
    r = with_calendar_features(df).withColumn("w", F.weekofyear("date")).collect()
    assert (r[0]["day_of_week"], r[0]["is_weekend"]) == (6, 1)
    assert r[1]["w"] == 53 and r[1]["day_of_week"] == 4 and r[1]["is_weekend"] == 0


def test_distinct_and_profile_count_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "a bigint")
    assert profiling.distinct_counts(df).first()["distinct_values"] == 3
    prof = profiling.column_profile(df).first()
    assert (prof["distinct_values"], prof["missing"], prof["data_type"]) == (2, 1, "bigint")


def test_weekday_profile_and_resampling(spark, gap):
    prof = {r["weekday_name"]: r["mean_value"]
            for r in series.weekday_profile(gap, ("scope", "label")).collect()}
    assert prof == {"Mon": 5.5, "Tue": None, "Wed": None, "Thu": None, "Fri": 5.0,
                    "Sat": None, "Sun": 4.0}
    weeks = {r["week_end"]: r["mean_value"]
             for r in series.resample(gap, ("scope", "label"), "week").collect()}
    assert len(weeks) == 9
    assert weeks[D(2024, 1, 7)] == 3 and weeks[D(2024, 1, 21)] == 9 and weeks[D(2024, 3, 3)] == 5
    assert sum(v is None for v in weeks.values()) == 6
    months = {r["month_end"]: r["mean_value"]
              for r in series.resample(gap, ("scope", "label"), "month").collect()}
    assert months == {D(2024, 1, 31): 5.0, D(2024, 2, 29): None, D(2024, 3, 31): 5.0}


def test_rolling_and_split(spark, gap):
    r = series.rolling_means(gap, ("scope", "label"), (3,)).orderBy("date").collect()
    assert [x["rolling3"] for x in r] == [None, None, 5.0, 6.0]
    parts = series.chronological_split(gap, ("scope", "label"), "date").orderBy("date").collect()
    assert [x["part"] for x in parts] == ["train", "train", "train", "test"]


def test_describe_histogram_correlation(spark):
    vals = spark.createDataFrame([("k", v) for v in (1, 2, 3, 10)], "k string, value bigint")
    d = profiling.describe(vals, ("k",)).first()
    assert d["mean"] == 4 and abs(d["std"] - 4.082483) < 1e-6
    assert (d["q25"], d["median"], d["q75"]) == (1.75, 2.5, 4.75)
    h = spark.createDataFrame([("k", v) for v in range(5)], "k string, value bigint")
    bins = profiling.histogram(h, ("k",), bins=2).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2, 3]
    const = spark.createDataFrame([("k", 7)] * 3, "k string, value bigint")
    cb = profiling.histogram(const, ("k",), bins=30).where(F.col("count") > 0).first()
    assert cb["bin"] == 15 and cb["lower"] == 7.0
    pairs = spark.createDataFrame([(1, 2), (2, 1), (None, 9), (4, 7), (8, None)], "a int, b int")
    c = {(r["col_a"], r["col_b"]): r["corr"]
         for r in profiling.correlation_matrix(pairs, ["a", "b"]).collect()}
    assert abs(c[("a", "b")] - 0.882498) < 1e-6 and c[("a", "b")] == c[("b", "a")]
    flat = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    assert {(r["col_a"], r["col_b"]): r["corr"]
            for r in profiling.correlation_matrix(flat, ["a", "b"]).collect()}[("a", "b")] is None


def test_kernel_density_matches_numpy(spark):
    vals = [3, 5, 5, 8, 13, 21]
    df = spark.createDataFrame([("k", v) for v in vals], "k string, value bigint")
    got = profiling.kernel_density(df, ("k",), points=5, bins=30).orderBy("i").collect()
    v = np.array(vals, float)
    h = v.std(ddof=1) * len(v) ** -0.2
    xs = np.linspace(v.min(), v.max(), 5)
    dens = [np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
            for x in xs]
    np.testing.assert_allclose([r["density"] for r in got], dens, rtol=1e-9)
    np.testing.assert_allclose([r["x"] for r in got], xs, rtol=1e-12)


def test_mackinnon_p_values():
    for tau, p in [(-3.43, 0.0100), (-2.86, 0.0502), (-2.57, 0.0994)]:
        assert abs(diagnostics.mackinnon_p(tau) - p) < 5e-4


def _pacf_brute_force(y: np.ndarray, kmax: int) -> list[float]:
    """Partial autocorrelation as the last coefficient of Yule-Walker fits."""
    n = len(y)
    c = y - y.mean()
    r = np.array([c[: n - k] @ c[k:] for k in range(kmax + 1)]) / (c @ c)
    out = [1.0]
    for k in range(1, kmax + 1):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(float(np.linalg.solve(R, r[1:k + 1])[-1]))
    return out


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(11)
    y = np.zeros(60)
    for t in range(1, 60):
        y[t] = 0.6 * y[t - 1] + rng.normal()
    df = spark.createDataFrame([("k", i, float(v)) for i, v in enumerate(y)], "k string, t int, y double")
    p = diagnostics.pacf(diagnostics.acf(df, ("k",), "t", "y", max_lag=80, skip=0), ("k",))
    got = [r["pacf"] for r in p.orderBy("lag").collect()]
    assert len(got) == 30
    np.testing.assert_allclose(got, _pacf_brute_force(y, 29), atol=1e-9)
    assert abs(got[1] - 0.6) < 0.25 and max(abs(v) for v in got[3:]) < 0.4


def test_acf_and_pacf_known_answer(spark):
    df = spark.createDataFrame([("k", i, float(i)) for i in range(1, 6)], "k string, t int, y double")
    a = diagnostics.acf(df, ("k",), "t", "y", max_lag=80, skip=0)
    acf = [r["acf"] for r in a.orderBy("lag").collect()]
    np.testing.assert_allclose(acf[:3], [1.0, 0.4, -0.1], atol=1e-12)
    p = {r["lag"]: r["pacf"] for r in diagnostics.pacf(a, ("k",)).collect()}
    assert abs(p[2] + 0.309524) < 1e-6 and max(p) == 2


def test_adf_separates_noise_from_random_walk():
    rng = np.random.default_rng(7)
    noise_p = [diagnostics.adf_statistic(rng.normal(size=240))["p_value"] for _ in range(20)]
    walk_p = [diagnostics.adf_statistic(np.cumsum(rng.normal(size=240)))["p_value"]
              for _ in range(20)]
    assert np.mean(np.array(noise_p) <= 0.05) >= 0.9
    assert np.mean(np.array(walk_p) <= 0.05) <= 0.3
    assert diagnostics.adf_statistic(np.ones(30))["status"] == "constant"
    assert diagnostics.adf_statistic(np.arange(5.0))["status"] == "too_short"
    walk = diagnostics.trend_adf(np.cumsum(rng.normal(size=120)))
    assert walk["should_difference"] and 0.01 <= walk["p_value"] <= 0.99


def _monthly_frame(spark, rows):
    return spark.createDataFrame(rows, "scope string, label string, month_end date, mean_value double")


def _months(n):
    out, y, m = [], 2010, 1
    for _ in range(n):
        nxt = D(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def test_seasonal_naive_is_exact_on_noiseless_cycle(spark):
    months = _months(60)
    vals = [10 + 0.5 * i + 3 * math.sin(2 * math.pi * (i % 12) / 12) for i in range(60)]
    df = _monthly_frame(spark, [("s", "x", d, v) for d, v in zip(months, vals)])
    err = forecasting.forecast_rmse(forecasting.seasonal_naive_forecast(df, ("scope", "label")),
                                    ("scope", "label")).first()
    assert err["n_test"] == 12 and err["rmse"] < 1e-9


def test_regression_metrics_known_answer(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, prediction double")
    m = M.regression_metrics(df, "y").first()
    assert (m["n"], m["mae"], m["rmse"], m["r2"]) == (3, 1.0, 1.0, -0.5)


def test_counts_do_not_depend_on_partitioning(spark, small_dir):
    from blotter.plans import cities
    cleaned = cities.build_clean_reports(spark, small_dir)
    preds = cities._predicates("type", cities.REPORT_CATEGORIES)
    a = series.labelled_counts(cleaned, preds)
    b = series.labelled_counts(cleaned.repartition(7, "description"), preds)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _report_rows(spark, rows):
    cols = ["id", "case_number", "date", "block", "iucr", "primary_type", "description",
            "location_description", "arrest", "domestic", "beat", "district", "ward",
            "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year", "updated_on",
            "latitude", "longitude", "location"]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    schema = "id bigint, " + ", ".join(f"{c} string" for c in cols[1:])
    return spark.createDataFrame(full, schema)


def test_latest_version_wins_even_when_late(spark, scratch):
    # Invented revisions for the test: version times out of order, one unparseable.
    v1 = {"id": 5, "date": "01/02/2020 10:00:00 AM", "primary_type": "THEFT",
          "updated_on": "01/03/2020 10:00:00 AM"}
    v2 = {**v1, "primary_type": "BATTERY", "updated_on": "02/03/2020 10:00:00 AM"}
    v3 = {**v1, "primary_type": "ROBBERY", "updated_on": "garbled"}
    table = os.path.join(scratch, "late-upsert")
    revisions.create(_report_rows(spark, [v1]), table)
    revisions.add(_report_rows(spark, [v2]), table, "b1")
    revisions.add(_report_rows(spark, [v1, v3]), table, "b2")
    assert revisions.add(_report_rows(spark, [v1]), table, "b2") is False
    kept = revisions.current(spark, table)
    revisions.add(_report_rows(spark, [{**v2, "id": 6}]), table, "b3")
    assert revisions.current(spark, table).count() == 2
    cur = kept.collect()  # a result read before a merge stays readable
    assert len(cur) == 1 and cur[0]["primary_type"] == "BATTERY"
    latest = latest_versions(_report_rows(spark, [v3, v1])).first()
    assert latest["updated_on"] == "01/03/2020 10:00:00 AM"


def test_csv_publish_and_load_round_trip(spark, scratch):
    from blotter.sources import csv_scan, publish_single_csv, series_load, write_csv_folder
    rows = [(D(2024, 1, 3), 7), (D(2024, 1, 1), 2), (D(2024, 1, 2), 0)]
    df = spark.createDataFrame(rows, "date date, value bigint")
    path = os.path.join(scratch, "roundtrip", "series.csv")
    publish_single_csv(df, path, order_by="date")
    publish_single_csv(df.where(F.col("value") > 0), path, order_by="date")
    with open(path) as fh:
        assert fh.read().splitlines() == ["date,value", "2024-01-01,2", "2024-01-03,7"]
    back = series_load(spark, path).collect()
    assert [tuple(r) for r in back] == [("roundtrip", "series", D(2024, 1, 1), 2), ("roundtrip", "series", D(2024, 1, 3), 7)]
    # invented text values for the test: spaces, commas, quotes and a line break
    texts = spark.createDataFrame([("THEFT ", 'a, "b"'), ("x\ny", None)], "t string, u string")
    folder = os.path.join(scratch, "roundtrip", "texts")
    write_csv_folder(texts, folder)
    got = sorted(tuple(r) for r in csv_scan(spark, folder, "t string, u string").collect())
    assert got == sorted([("THEFT ", 'a, "b"'), ("x\ny", None)])


def _append_like_hdfs(spark, fs, target, sources):
    """Stand-in for HDFS concat on the local disk: append the parts, remove them."""
    dst = target.toUri().getPath()
    with open(dst, "ab") as out:
        for src in sources:
            local = src.toUri().getPath()
            with open(local, "rb") as fh:
                out.write(fh.read())
            fs.delete(src, False)
    crc = os.path.join(os.path.dirname(dst), "." + os.path.basename(dst) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


def _refuse_concat(spark, fs, target, sources):
    raise RuntimeError("concat refused")


@pytest.mark.parametrize("concat", [_append_like_hdfs, _refuse_concat])
def test_single_csv_written_in_parallel_parts(spark, scratch, monkeypatch, concat):
    from blotter.sources import csv_scan, files, publish_single_csv
    monkeypatch.setattr(files, "_concat_capable", lambda fs, path: True)
    monkeypatch.setattr(files, "_concat_files", concat)
    # invented incident rows for the test, some with commas, quotes and line breaks
    rows = [(i, f"TYPE {i % 7}", None if i % 11 == 0 else f'desc, "{i}"\nmore')
            for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, type string, description string")
    spread = df.repartition(9, "id").union(df.where(F.lit(False)).repartition(3))
    folder = os.path.join(scratch, "parallel-single", concat.__name__)
    path = os.path.join(folder, "incidents.csv")
    publish_single_csv(spread, path)
    publish_single_csv(spread, path)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["incidents.csv"]
    with open(path) as fh:
        assert fh.readline() == "id,type,description\n"
    back = csv_scan(spark, path, "id bigint, type string, description string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_concat_header_matches_spark_header(spark, scratch):
    from blotter.sources import files
    # column names invented for the test: one needs quoting, one holds a quote
    df = spark.createDataFrame([(1, "a", "b")], 'plain bigint, `kind, sub` string, `say "x"` string')
    path = os.path.join(scratch, "header-check", "one.csv")
    files.publish_single_csv(df, path, order_by="plain")
    with open(path) as fh:
        assert fh.readline() == files._csv_header(df.columns)


def test_rule_modes_including_regex(spark):
    incidents = spark.createDataFrame(
        [("a", D(2024, 1, 1), "Petit larceny"), ("a", D(2024, 1, 1), "FELONY ASSAULT"),
         ("a", D(2024, 1, 2), "ASSAULT 3"), ("b", D(2024, 1, 1), "ASSAULT 3"),
         ("a", None, "ASSAULT 3")],
        "source string, date date, type string")
    rules = spark.createDataFrame(
        [(1, "a", "all", "all", None, False), (2, "a", "assault", "contains", "ASSAULT", False),
         (3, "a", "larceny", "contains", "LARCENY", True), (4, "a", "exact", "equals", "ASSAULT 3", False),
         (5, "a", "starts", "regex", "^(FELONY|PETIT) ", True)],
        "rule_id bigint, source string, label string, mode string, pattern string, upper_case boolean")
    got = sorted((r["rule_id"], str(r["date"]), r["value"])
                 for r in series.rule_counts(incidents, rules).collect())
    assert got == [(1, "2024-01-01", 2), (1, "2024-01-02", 1), (2, "2024-01-01", 1),
                   (2, "2024-01-02", 1), (3, "2024-01-01", 1), (4, "2024-01-02", 1),
                   (5, "2024-01-01", 2)]


def test_frequent_pairs_exceed_the_threshold_in_order(spark):
    pairs = [(2, "b")] * 4 + [(1, "a")] * 4 + [(3, None)] * 5 + [(4, "d")] * 3
    df = spark.createDataFrame(pairs, "type_id int, type_desc string")
    found = profiling.frequent_pairs(df, ["type_id", "type_desc"], above=3).collect()
    assert [tuple(r) for r in found] == [(3, None, 5), (1, "a", 4), (2, "b", 4)]
