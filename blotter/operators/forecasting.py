"""Forecasting many series at once.

:func:`seasonal_naive_forecast` uses the fixed order (0,1,0)(0,1,0)[12], whose
forecast has the closed form ``y[T+h-12j] + j (y[T] - y[T-12])`` with
``j = ceil(h/12)``; it is built from windows and an equi-join.

:func:`fit_lag_models` and :func:`forecast_days` predict daily series from their own
past, one day after the other: every forecast becomes an input of the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import day_of_week
from blotter.operators.series import _keys, lag_columns, series_window, train_rows

#: Inputs of a lag model: three parts of the date, then the series' own past.
LAGS, MEANS = (1, 7, 30), (7, 30)
LAG_MODEL_TERMS = ["intercept", "day_of_week", "month", "week_of_year",
                   *(f"lag{k}" for k in LAGS), *(f"rolling{k}" for k in MEANS)]


def seasonal_naive_forecast(monthly: DataFrame, keys: Sequence[str], period: int = 12,
                            train_share: float = 0.8, order_col: str = "month_end",
                            value_col: str = "mean_value") -> DataFrame:
    """Backtest forecast of the held-out months with the seasonal random walk with drift.

    The first floor(0.8 n) rows train.  A series with fewer than ``period + 1``
    training rows, or a NULL among the training values used, gives no rows.
    """
    k = _keys(keys)
    w = series_window(keys, order_col)
    whole = Window.partitionBy(*k) if k else Window.partitionBy()
    df = (monthly.withColumn("_rn", F.row_number().over(w))
          .withColumn("_T", train_rows(F.count(F.lit(1)).over(whole), train_share)))
    train = df.where(F.col("_rn") <= F.col("_T")).select(
        *k, F.col("_rn").alias("_src"), F.col(value_col).alias("_y_src"))
    anchors = df.groupBy(*k).agg(
        F.max(F.when(F.col("_rn") == F.col("_T"), F.col(value_col))).alias("_yT"),
        F.max(F.when(F.col("_rn") == F.col("_T") - period, F.col(value_col))).alias("_yT12"),
        F.max("_T").alias("_T_"))
    h = F.col("_rn") - F.col("_T")
    j = F.ceil(h / F.lit(period)).cast("int")
    test = (df.where(F.col("_rn") > F.col("_T"))
            .withColumn("_j", j)
            .withColumn("_src", F.col("_T") + h - F.lit(period) * F.col("_j")))
    joined = test.join(train, k + ["_src"], "left").join(anchors, k, "inner")
    forecast = F.col("_y_src") + F.col("_j") * (F.col("_yT") - F.col("_yT12"))
    bad = F.max(F.when(F.col("_y_src").isNull() | F.col("_yT").isNull()
                       | F.col("_yT12").isNull(), 1).otherwise(0)).over(whole)
    out = (joined.withColumn("_bad", bad)
           .where((F.col("_bad") == 0) & (F.col("_T_") >= period + 1)))
    return out.select(*k, order_col, F.col(value_col).alias("actual"), forecast.alias("forecast"))


def forecast_rmse(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """RMSE per series over test months whose actual value is known."""
    k = _keys(keys)
    err = F.col("actual") - F.col("forecast")
    return (forecasts.where(F.col("actual").isNotNull())
            .groupBy(*k).agg(F.count(F.lit(1)).alias("n_test"),
                             F.sqrt(F.avg(err * err)).alias("rmse")))


def _date_parts(date: Column) -> list[Column]:
    return [day_of_week(date), F.month(date), F.weekofyear(date)]


def lag_model_rows(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Features and ``value`` of every row that has 30 rows before it; means leave out the row itself."""
    order = series_window(keys, "date")
    means = {f"rolling{k}": F.avg("value").over(order.rowsBetween(-k, -1)) for k in MEANS}
    parts = dict(zip(LAG_MODEL_TERMS[1:4], _date_parts(F.col("date")), strict=True))
    return lag_columns(series, keys, LAGS).withColumns(means | parts).where(f"lag{max(LAGS)} IS NOT NULL")


def fit_lag_models(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One least-squares model per daily series ``keys..., date, value`` (no NULLs).

    Returns ``keys..., coefficients, last_date, recent``: the weights in the order of
    ``LAG_MODEL_TERMS``, and the series' end, from which forecasts start.  A series
    whose rows do not determine the weights has no model.  A series has one row per
    day at most, so each is fitted within one task.
    """
    k = _keys(keys)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        inputs = np.column_stack([np.ones(len(rows)), rows[LAG_MODEL_TERMS[1:]].to_numpy(float)])
        scale = np.sqrt((inputs ** 2).sum(axis=0))
        scale[scale == 0] = 1.0
        weights, _, rank, _ = np.linalg.lstsq(inputs / scale, rows["value"].to_numpy(float), rcond=None)
        found = rows[k].head(1).assign(coefficients=[(weights / scale).tolist()])
        return found if rank == len(LAG_MODEL_TERMS) else found.head(0)

    names = ", ".join(f"`{name}` {kind}" for name, kind in series.select(*k).dtypes)
    models = lag_model_rows(series, keys).groupBy(*k).applyInPandas(fit, f"{names}, coefficients array<double>")
    latest = Window.partitionBy(*k).orderBy(F.col("date").desc())
    ends = series.withColumn("__n", F.row_number().over(latest)).where(F.col("__n") <= max(LAGS)).groupBy(*k).agg(
        F.max("date").alias("last_date"),
        F.transform(F.sort_array(F.collect_list(F.struct("date", F.col("value").cast("double").alias("value")))),
                    lambda row: row["value"]).alias("recent"))
    return models.join(ends, k)


def forecast_days(models: DataFrame, keys: Sequence[str], days: int = 30) -> DataFrame:
    """The ``days`` days after each series' last date: ``keys..., date, horizon, forecast``."""
    def following(values: Column, step: Column) -> Column:
        past = [F.element_at(values, -k) for k in LAGS]
        past += [F.aggregate(F.slice(values, -k, k), F.lit(0.0), lambda total, value: total + value) / k for k in MEANS]
        terms = [F.lit(1.0), *_date_parts(F.date_add("last_date", step)), *past]
        total = F.lit(0.0)
        for place, term in enumerate(terms):
            total = total + F.col("coefficients")[place] * term
        return F.concat(values, F.array(total))

    whole = F.aggregate(F.sequence(F.lit(1), F.lit(days)), F.col("recent"), following)
    return models.select(*keys, "last_date", F.posexplode(F.slice(whole, -days, days)).alias("place", "forecast")).select(
        *keys, F.date_add("last_date", F.col("place") + 1).alias("date"), (F.col("place") + 1).alias("horizon"), "forecast")
