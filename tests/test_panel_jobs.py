"""Per-series panel jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from blotter.plans import panel, panel_sql
from tests.oracle import assert_matches_sql

CASES = [
    (panel.merged_scope_series, panel_sql.MERGED_SCOPE_SERIES_SQL),
    (panel.city_series_alignment, panel_sql.CITY_SERIES_ALIGNMENT_SQL),
    (panel.daily_totals, panel_sql.DAILY_TOTALS_SQL),
    (panel.nine_series_panel, panel_sql.NINE_SERIES_PANEL_SQL),
    (panel.month_of_year_totals, panel_sql.MONTH_OF_YEAR_TOTALS_SQL),
    (panel.weekday_profile, panel_sql.WEEKDAY_PROFILE_SQL),
    (panel.weekday_month_pivot, panel_sql.WEEKDAY_MONTH_PIVOT_SQL),
    (panel.weekly_means, panel_sql.WEEKLY_MEANS_SQL),
    (panel.monthly_means, panel_sql.MONTHLY_MEANS_SQL),
    (panel.describe_series, panel_sql.DESCRIBE_SERIES_SQL),
    (panel.top_days, panel_sql.TOP_DAYS_SQL),
    (panel.latest_days, panel_sql.LATEST_DAYS_SQL),
    (panel.lag_values, panel_sql.LAG_VALUES_SQL),
    (panel.rolling_means, panel_sql.ROLLING_MEANS_SQL),
    (panel.daily_count_histogram, panel_sql.DAILY_COUNT_HISTOGRAM_SQL),
    (panel.daily_count_density, panel_sql.DAILY_COUNT_DENSITY_SQL),
    (panel.seasonal_difference, panel_sql.SEASONAL_DIFFERENCE_SQL),
    (panel.chronological_split, panel_sql.CHRONOLOGICAL_SPLIT_SQL),
    (panel.autocorrelation, panel_sql.AUTOCORRELATION_SQL),
    (panel.seasonal_random_walk_forecast, panel_sql.SEASONAL_RANDOM_WALK_FORECAST_SQL),
    (panel.forecast_error, panel_sql.FORECAST_ERROR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_job_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), sql, mid_dir)


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    from pyspark.sql import functions as F
    quant = panel.approx_daily_quantiles(spark, mid_dir)
    pan = panel.build_panel(spark, mid_dir)
    joined = pan.join(quant.withColumnRenamed("value", "q_value"), ["scope", "label"])
    shares = joined.groupBy("scope", "label", "q").agg(
        F.avg((F.col("value") < F.col("q_value")).cast("double")).alias("below"),
        F.avg((F.col("value") <= F.col("q_value")).cast("double")).alias("at_or_below"))
    for r in shares.collect():
        assert r["below"] <= r["q"] + 0.01 and r["at_or_below"] >= r["q"] - 0.01, r


def test_daily_totals_all_equals_merged_counts(spark, mid_dir):
    from blotter.plans import cities
    from pyspark.sql import functions as F
    totals = panel.daily_totals(spark, mid_dir).where(F.col("label") == "all").select("date", "value")
    merged = cities.build_merged_daily_counts(spark, mid_dir)
    assert totals.exceptAll(merged).count() == 0 and merged.exceptAll(totals).count() == 0
    kpis = cities.dashboard_kpis(spark, mid_dir).first()
    assert kpis["sources"] == 2 and kpis["days"] == merged.count()
