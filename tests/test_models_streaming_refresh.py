"""Model, streaming and refresh jobs: expected-result SQL where it exists, laws elsewhere."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import models as M
from blotter.plans import modelling, modelling_sql, refresh, refresh_sql
from blotter.streaming import jobs as streaming
from blotter.streaming import jobs_sql as streaming_sql
from tests.oracle import assert_matches_sql

CASES = [
    (modelling.seeded_random_split, modelling_sql.SEEDED_RANDOM_SPLIT_SQL),
    (modelling.validate_feature_columns, modelling_sql.VALIDATE_FEATURE_COLUMNS_SQL),
    (modelling.resolve_count_column, modelling_sql.RESOLVE_COUNT_COLUMN_SQL),
    (modelling.standardized_features, modelling_sql.STANDARDIZED_FEATURES_SQL),
    (refresh.publish_series_csv, refresh_sql.PUBLISH_SERIES_CSV_SQL),
    (streaming.streaming_report_ingest, streaming_sql.STREAMING_REPORT_INGEST_SQL),
    (streaming.streaming_daily_counts, streaming_sql.STREAMING_DAILY_COUNTS_SQL),
    (streaming.streaming_update_merge, streaming_sql.STREAMING_UPDATE_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


def test_split_share_within_tolerance(spark, mid_dir):
    parts = modelling.seeded_random_split(spark, mid_dir)
    n = parts.count()
    share = parts.where(F.col("part") == "test").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_linear_model_matches_lstsq(spark, small_dir):
    coefs = {r["term"]: r["coefficient"]
             for r in modelling.linear_calendar_model(spark, small_dir).collect()}
    pdf = modelling._features(spark, small_dir).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float)
                                               for c in ["day", "month", "year", "day_of_week",
                                                         "is_weekend"]])
    beta, *_ = np.linalg.lstsq(X, pdf["crime_count"].to_numpy(float), rcond=None)
    got = [coefs["intercept"]] + [coefs[c] for c in ["day", "month", "year", "day_of_week",
                                                     "is_weekend"]]
    np.testing.assert_allclose(got, beta, rtol=1e-6, atol=1e-6)


def test_model_laws(spark, small_dir):
    table = modelling._features(spark, small_dir)
    lo, hi = table.agg(F.min("crime_count"), F.max("crime_count")).first()
    for job in (modelling.forest_calendar_model, modelling.final_calendar_model):
        preds = job(spark, small_dir)
        assert preds.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    boosted = modelling.boosted_calendar_model(spark, small_dir)
    mse_model = boosted.agg(F.avg((F.col("crime_count") - F.col("prediction")) ** 2)).first()[0]
    mse_mean = table.agg(F.var_pop("crime_count")).first()[0]
    assert mse_model <= mse_mean + 1e-9
    imp = modelling.feature_importance(spark, small_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    dates = modelling.dashboard_predict_dates(spark, small_dir)
    assert dates.where((F.col("predicted") < math.floor(lo)) | (F.col("predicted") > hi)).count() == 0


def test_save_load_and_dashboard_metrics(spark, small_dir):
    rows = {r["model"]: r for r in modelling.model_save_load(spark, small_dir).collect()}
    assert set(rows) == {"linear", "forest", "boosting", "final"}
    assert all(r["loaded"] and r["same_predictions"] for r in rows.values())
    metrics = modelling.dashboard_model_metrics(spark, small_dir).collect()
    assert {r["model"] for r in metrics} == set(rows)
    assert all(r["error"] is None and r["mae"] <= r["rmse"] for r in metrics)


def test_suite_and_backtest_laws(spark, small_dir):
    suite = modelling.calendar_model_suite(spark, small_dir).collect()
    n = modelling._features(spark, small_dir).count()
    for r in suite:
        assert r["n_train"] + r["n_test"] == n
        assert r["r2"] <= 1 and 0 <= r["mae"] <= r["rmse"]
    back = modelling.lag_model_backtest(spark, small_dir).collect()
    assert {r["model"] for r in back} == {"linear", "forest", "boosting"}
    assert all(0 <= r["mae"] <= r["rmse"] for r in back)


def test_missing_feature_columns_fail(spark):
    df = spark.createDataFrame([(1, 2)], "day int, month int")
    with pytest.raises(ValueError, match="year, day_of_week, is_weekend, crime_count"):
        modelling.M.require_columns(df)


def test_refresh_run_resumes(spark, small_dir, scratch):
    out = os.path.join(scratch, "refresh-resume")
    refresh.incident_refresh_run(spark, small_dir, out_dir=out, stop_after="merged_daily_counts")
    assert refresh.completed_stages(spark, small_dir, out) == refresh.STAGES[:4]
    first_marker = os.path.getmtime(os.path.join(refresh.run_folder(spark, small_dir, out), "_stages", "clean_reports.done"))
    result = refresh.incident_refresh_run(spark, small_dir, out_dir=out)
    assert refresh.completed_stages(spark, small_dir, out) == refresh.STAGES
    assert os.path.getmtime(os.path.join(refresh.run_folder(spark, small_dir, out), "_stages", "clean_reports.done")) == first_marker
    assert_matches_sql(result, refresh_sql.INCIDENT_REFRESH_RUN_SQL, small_dir)


def test_refresh_follows_changed_exports(spark, small_dir, scratch):
    tables, out = f"{scratch}/refresh-tables", f"{scratch}/refresh-changed"
    spark.read.parquet(f"{small_dir}/arrests.parquet").write.parquet(f"{tables}/arrests.parquet")
    reports = spark.read.parquet(f"{small_dir}/crime_reports.parquet")
    totals = []
    for size in (400, 100):
        reports.orderBy("id").limit(size).write.mode("overwrite").parquet(f"{tables}/crime_reports.parquet")
        daily = refresh.incident_refresh_run(spark, tables, out, stop_after="merged_daily_counts")
        totals.append(sum(r["value"] for r in daily.collect()))
    assert totals[0] > totals[1]


def test_damaged_model_gives_error_rows_and_others_carry_on(spark, small_dir):
    dates = spark.sql("SELECT DATE'2025-02-03' AS date UNION ALL SELECT DATE'2030-01-01'")
    folder = modelling.saved_models(spark, small_dir)
    rows = modelling.score_dates(spark, folder, dates, ["final", "never-saved"]).collect()
    assert [r["model"] for r in rows] == ["final"] * 2 + ["never-saved"] * 2
    assert all((r["predicted"] is None) == (r["error"] is not None) == (r["model"] == "never-saved") for r in rows)


def test_model_tables_have_partitions_for_their_rows(spark):
    for rows, partitions in ((1, 1), (500, 1), (M.TASK_ROWS + 1, 2)):
        table = M.gathered(spark.range(rows).repartition(40, "id"), "id")
        assert table.rdd.getNumPartitions() == partitions and table.count() == rows
    found = [r["id"] for r in M.gathered(spark.range(500).repartition(40, "id"), "id").collect()]
    assert found == list(range(500))


def test_scored_days_are_in_one_partition(spark, small_dir):
    assert modelling._features(spark, small_dir).rdd.getNumPartitions() == 1


def test_forest_does_not_depend_on_partitions_of_its_table(spark):
    days = spark.range(400).select("id", (F.col("id") % 7).alias("day"), (F.col("id") * 37 % 101).alias("n"))
    scored = []
    for partitions in (3, 40):
        table = M.gathered(days.repartition(partitions, "id"), "id").cache()
        scored.append(M.forest_pipeline(["id", "day"], "n", trees=5).fit(table).transform(table).select("id", "prediction").collect())
    assert scored[0] == scored[1]


def test_split_days_are_in_one_partition(spark, small_dir):
    assert modelling.split_table(spark, small_dir).rdd.getNumPartitions() == 1
