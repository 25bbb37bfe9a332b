"""Time-series diagnostics over a table of many series.

Each series (one key) is a monthly mean series, so its length is bounded by
the calendar (12 points a year), not by the data volume.  Autocorrelations and
the Durbin-Levinson recursion for partial autocorrelations are computed
JVM-side with higher-order array functions over one sorted array per series;
the small least-squares fits of the unit-root tests run as NumPy kernels in
``applyInPandas``, one series per call, spread across executors by key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.series import _keys, series_window

# ---------------------------------------------------------------- helpers


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of the constant-only Dickey-Fuller statistic (MacKinnon 1994)."""
    if tau < -18.83:
        return 0.0
    if tau > 2.74:
        return 1.0
    if tau <= -1.61:
        return normal_cdf(2.1659 + 1.4412 * tau + 0.038269 * tau ** 2)
    return normal_cdf(1.7339 + 0.93202 * tau - 0.12745 * tau ** 2 - 0.010368 * tau ** 3)


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid)


def _adf_design(y: np.ndarray, k: int, t_start: int, trend: bool = False):
    """Rows t = t_start..n (1-based): dy_t on [1, (t), y_{t-1}, dy_{t-1..t-k}]."""
    n = len(y)
    dy = np.diff(y)
    t = np.arange(t_start, n + 1)
    cols = [np.ones(len(t))]
    if trend:
        cols.append(t.astype(float))
    cols.append(y[t - 2])
    for j in range(1, k + 1):
        cols.append(dy[t - 2 - j])
    return np.column_stack(cols), dy[t - 2]


def adf_statistic(y: np.ndarray) -> dict:
    """Augmented Dickey-Fuller test with a constant and AIC-chosen lag order."""
    n = len(y)
    if n < 8:
        return {"status": "too_short"}
    if float(np.max(y) - np.min(y)) == 0.0:
        return {"status": "constant"}
    max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    best_k, best_aic = 0, None
    for k in range(0, max_lag + 1):
        X, target = _adf_design(y, k, max_lag + 2)
        m = len(target)
        _, ssr = _ols(X, target)
        aic = m * math.log(ssr / m) + 2 * (k + 2) if ssr > 0 else -math.inf
        if best_aic is None or aic < best_aic:
            best_k, best_aic = k, aic
    X, target = _adf_design(y, best_k, best_k + 2)
    beta, ssr = _ols(X, target)
    nobs, p = X.shape
    sigma2 = ssr / (nobs - p) if nobs > p else float("nan")
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    tau = float(beta[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")
    pval = mackinnon_p(tau) if not math.isnan(tau) else None
    return {"status": "ok", "statistic": tau, "p_value": pval, "used_lag": best_k,
            "nobs": nobs, "stationary": None if pval is None else pval <= 0.05}


# Critical values of the Dickey-Fuller statistic with constant and linear trend
# (Fuller 1976, Table 8.5.2): rows are sample sizes, columns the left-tail
# probabilities in TREND_TABLE_P.
TREND_TABLE_N = [25, 50, 100, 250, 500, 100000]
TREND_TABLE_P = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
TREND_TABLE = [
    [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
    [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
    [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
    [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
    [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
    [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
]


def trend_adf(y: np.ndarray, alpha: float = 0.05) -> dict:
    """Unit-root test with constant and trend at lag trunc((n-1)^(1/3)).

    The p-value interpolates the Dickey-Fuller table, first across sample sizes
    and then across probabilities, clipped to 0.01..0.99.  Differencing is
    needed when the unit root is not rejected (``p > alpha``).
    """
    n = len(y)
    k = int(math.trunc((n - 1) ** (1.0 / 3.0))) if n > 1 else 0
    if n < k + 4 + 2:
        return {"status": "too_short", "used_lag": k}
    if float(np.max(y) - np.min(y)) == 0.0:
        return {"status": "constant", "used_lag": k}
    X, target = _adf_design(y, k, k + 2, trend=True)
    beta, ssr = _ols(X, target)
    nobs, p = X.shape
    if nobs <= p:
        return {"status": "too_short", "used_lag": k}
    sigma2 = ssr / (nobs - p)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    if not cov[2, 2] > 0:
        return {"status": "constant", "used_lag": k}
    tau = float(beta[2] / math.sqrt(cov[2, 2]))
    table = np.array(TREND_TABLE)
    crit = np.array([np.interp(nobs, TREND_TABLE_N, table[:, j]) for j in range(table.shape[1])])
    pval = float(np.clip(np.interp(tau, crit, TREND_TABLE_P), 0.01, 0.99))
    return {"status": "ok", "statistic": tau, "p_value": pval, "used_lag": k, "nobs": nobs,
            "should_difference": pval > alpha}


# ------------------------------------------------------------ operators


def acf(values: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
        max_lag: int = 80, skip: int = 13) -> DataFrame:
    """Autocorrelation per lag with Bartlett's 95% band, per series.

    Drops the first ``skip`` rows; a series with a NULL among the rest, fewer
    than two values or no variation gives no rows.  ``r_k = sum (y_t - m)
    (y_{t+k} - m) / sum (y_t - m)^2`` with one mean ``m`` for the series.
    """
    k = _keys(keys)
    w = series_window(keys, order_col)
    kept = values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > skip)
    per = kept.groupBy(*k).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(value_col).cast("double").alias("y"))))
        .alias("pts"),
        F.count(F.lit(1)).alias("n"),
        F.count(value_col).alias("nn"),
        F.avg(value_col).alias("m"),
        F.min(value_col).alias("lo"),
        F.max(value_col).alias("hi"),
    ).where((F.col("n") == F.col("nn")) & (F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
    per = per.withColumn("c", F.expr("transform(pts, p -> p.y - m)"))
    per = per.withColumn("den", F.expr("aggregate(c, 0D, (a, v) -> a + v * v)"))
    per = per.withColumn("r", F.expr(
        f"transform(sequence(0, least({max_lag}, n - 1)), "
        "k -> aggregate(sequence(0, n - 1 - k), 0D, (a, t) -> a + c[t] * c[t + k]) / den)"))
    out = per.select(*k, "n", F.posexplode("r").alias("lag", "acf"))
    wl = (Window.partitionBy(*k) if k else Window.partitionBy()).orderBy("lag") \
        .rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(0.0)).over(wl)
    band = F.when(F.col("lag") >= 1,
                  1.96 * F.sqrt((1 + 2 * F.coalesce(sq, F.lit(0.0))) / F.col("n")))
    return out.select(*k, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"), "n")


# One Durbin-Levinson step in Spark SQL: from the state (phi_{k-1,*}, pacf so
# far) and the autocorrelations r, compute phi_kk, bind it through a
# one-element transform, and return the updated state.
_DL_STEP = """
CASE WHEN k = 1 THEN named_struct('phi', array(r[1]), 'out', concat(st.out, array(r[1])))
ELSE transform(
  array((r[k] - aggregate(sequence(0, k - 2), 0D, (a, j) -> a + st.phi[j] * r[k - 1 - j]))
        / (1D - aggregate(sequence(0, k - 2), 0D, (a, j) -> a + st.phi[j] * r[j + 1]))),
  kk -> named_struct(
    'phi', concat(transform(st.phi, (p, i) -> p - kk * st.phi[k - 2 - i]), array(kk)),
    'out', concat(st.out, array(kk))))[0]
END"""


def pacf(acf_rows: DataFrame, keys: Sequence[str], max_lag: int = 80) -> DataFrame:
    """Partial autocorrelation from autocorrelations (Durbin-Levinson), band 1.96/sqrt(n).

    Lags run to the largest k with k <= ``max_lag`` and k < n/2.  The
    recursion runs JVM-side with ``aggregate`` over each series' sorted array
    of autocorrelations (at most ``max_lag + 1`` values).
    """
    k = _keys(keys)
    per = acf_rows.groupBy(*k).agg(
        F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_pts"),
        F.max("n").alias("_n"))
    per = per.withColumn("r", F.expr("transform(_pts, p -> p.acf)"))
    per = per.withColumn("_K", F.least(F.lit(max_lag), F.expr("(_n - 1) div 2"),
                                       F.size("r") - 1))
    init = "named_struct('phi', cast(array() as array<double>), 'out', array(1D))"
    per = per.withColumn("_pacf", F.expr(
        f"CASE WHEN _K >= 1 THEN aggregate(sequence(1, _K), {init}, (st, k) -> {_DL_STEP}).out "
        "ELSE array(1D) END"))
    out = per.select(*k, "_n", F.posexplode("_pacf").alias("lag", "pacf"))
    band = F.when(F.col("lag") >= 1, F.lit(1.96) / F.sqrt(F.col("_n")))
    return out.select(*k, F.col("lag").cast("int").alias("lag"), "pacf", band.alias("band"))


def adf_table(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ADF test of every series on its level and on its seasonal difference.

    ``monthly`` has ``keys, month_end, mean_value, seasonal_first_difference``.
    """
    k = _keys(keys)
    schema = (", ".join(f"`{c}` string" for c in k) + ", " if k else "") + (
        "variant string, status string, statistic double, p_value double, used_lag int, "
        "nobs int, stationary boolean")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        rows = []
        level = pdf["mean_value"].to_numpy(dtype=float)
        if np.isnan(level).any():
            rows.append({"variant": "level", "status": "null_month"})
        else:
            rows.append({"variant": "level", **adf_statistic(level)})
        diff = pdf["seasonal_first_difference"].to_numpy(dtype=float)
        rows.append({"variant": "seasonal_diff", **adf_statistic(diff[~np.isnan(diff)])})
        out = pd.DataFrame(rows, columns=["variant", "status", "statistic", "p_value",
                                          "used_lag", "nobs", "stationary"])
        out["used_lag"] = out["used_lag"].astype("Int32")
        out["nobs"] = out["nobs"].astype("Int32")
        out["stationary"] = out["stationary"].astype("boolean")
        for c in k:
            out[c] = pdf[c].iloc[0]
        return out[k + ["variant", "status", "statistic", "p_value", "used_lag", "nobs",
                        "stationary"]]

    cols = [F.col(c).cast("string").alias(c) for c in k]
    return monthly.select(*cols, "month_end", F.col("mean_value").cast("double"),
                          F.col("seasonal_first_difference").cast("double")) \
        .groupBy(*k).applyInPandas(run, schema)


def trend_check_table(monthly: DataFrame, keys: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Trend-augmented unit-root test per series: does the level need differencing?"""
    k = _keys(keys)
    schema = (", ".join(f"`{c}` string" for c in k) + ", " if k else "") + (
        "status string, n int, used_lag int, nobs int, statistic double, p_value double, "
        "should_difference boolean")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        y = pdf["mean_value"].to_numpy(dtype=float)
        if np.isnan(y).any():
            res = {"status": "null_month"}
        else:
            res = trend_adf(y, alpha)
        out = pd.DataFrame([{**res, "n": len(y)}], columns=[
            "status", "n", "used_lag", "nobs", "statistic", "p_value", "should_difference"])
        for c in ("n", "used_lag", "nobs"):
            out[c] = out[c].astype("Int32")
        out["should_difference"] = out["should_difference"].astype("boolean")
        for c in k:
            out[c] = pdf[c].iloc[0]
        return out[k + ["status", "n", "used_lag", "nobs", "statistic", "p_value",
                        "should_difference"]]

    cols = [F.col(c).cast("string").alias(c) for c in k]
    return monthly.select(*cols, "month_end", F.col("mean_value").cast("double")) \
        .groupBy(*k).applyInPandas(run, schema)
