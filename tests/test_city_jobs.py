"""City jobs against their expected-result SQL, plus the laws the jobs promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import cities, cities_sql
from tests.oracle import assert_matches_sql

CASES = [
    (cities.clean_reports, cities_sql.CLEAN_REPORTS_SQL),
    (cities.clean_arrests, cities_sql.CLEAN_ARRESTS_SQL),
    (cities.report_daily_series, cities_sql.REPORT_DAILY_SERIES_SQL),
    (cities.arrest_daily_series, cities_sql.ARREST_DAILY_SERIES_SQL),
    (cities.parse_reports_droplist, cities_sql.PARSE_REPORTS_DROPLIST_SQL),
    (cities.parse_arrests_positional, cities_sql.PARSE_ARRESTS_POSITIONAL_SQL),
    (cities.parsed_report_daily_series, cities_sql.PARSED_REPORT_DAILY_SERIES_SQL),
    (cities.parsed_arrest_daily_series, cities_sql.PARSED_ARREST_DAILY_SERIES_SQL),
    (cities.merge_city_incidents, cities_sql.MERGE_CITY_INCIDENTS_SQL),
    (cities.merged_daily_counts, cities_sql.MERGED_DAILY_COUNTS_SQL),
    (cities.daily_feature_table, cities_sql.DAILY_FEATURE_TABLE_SQL),
    (cities.rule_category_series, cities_sql.RULE_CATEGORY_SERIES_SQL),
    (cities.offence_type_ranking, cities_sql.OFFENCE_TYPE_RANKING_SQL),
    (cities.shared_category_series, cities_sql.SHARED_CATEGORY_SERIES_SQL),
    (cities.lag_feature_table, cities_sql.LAG_FEATURE_TABLE_SQL),
    (cities.dashboard_kpis, cities_sql.DASHBOARD_KPIS_SQL),
    (cities.recent_rolling_trend, cities_sql.RECENT_ROLLING_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_city_job_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), sql, mid_dir)


def test_all_series_dominates_categories(spark, small_dir):
    s = cities.build_report_daily_series(spark, small_dir)
    wide = s.groupBy("date").pivot("label", ["all", "type1", "type2"]).sum("value").fillna(0)
    assert wide.where(F.col("all") < F.col("type1") + F.col("type2")).count() == 0


def test_rules_equal_city_series(spark, small_dir):
    rules = cities.rule_category_series(spark, small_dir)
    reports = cities.build_report_daily_series(spark, small_dir)
    arrests = cities.build_arrest_daily_series(spark, small_dir)
    expected = (reports.select(F.lit("crime_reports").alias("source"), "label", "date", "value")
                .unionByName(arrests.select(F.lit("arrests").alias("source"), "label", "date", "value")))
    got = rules.select("source", "label", "date", "value")
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_merge_keeps_every_cleaned_row(spark, small_dir):
    merged = cities.build_merge_city_incidents(spark, small_dir)
    assert merged.count() == (cities.build_clean_reports(spark, small_dir).count()
                              + cities.build_clean_arrests(spark, small_dir).count())
