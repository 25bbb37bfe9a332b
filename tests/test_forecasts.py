"""Recursive forecasts of stored series against a plain loop."""

from __future__ import annotations

import datetime as dt

import numpy as np

from blotter.operators.forecasting import fit_lag_models, forecast_days
from blotter.plans import modelling
from blotter.sources import series_load


def _inputs(past: list[float], day: dt.date) -> list[float]:
    return [1, day.weekday(), day.month, day.isocalendar()[1], past[-1], past[-7], past[-30],
            sum(past[-7:]) / 7, sum(past[-30:]) / 30]


def _forecast(rows: list[tuple[dt.date, int]]) -> list[tuple[dt.date, float]]:
    """The next thirty days of one series, with one model fit and a plain loop."""
    values = [float(value) for _, value in rows]
    inputs = np.array([_inputs(values[:n], rows[n][0]) for n in range(30, len(rows))], float)
    centre = inputs[:, 1:].mean(axis=0)
    shifted = np.column_stack([np.ones(len(inputs)), inputs[:, 1:] - centre])
    weights = np.linalg.solve(shifted.T @ shifted, shifted.T @ np.array(values[30:]))
    out, day = [], rows[-1][0]
    for _ in range(30):
        day += dt.timedelta(days=1)
        row = np.array(_inputs(values, day), float)
        values.append(float(weights[0] + (row[1:] - centre) @ weights[1:]))
        out.append((day, values[-1]))
    return out


def test_stored_series_are_forecast_day_by_day(spark, mid_dir, tmp_path):
    found = modelling.stored_series_forecast(spark, mid_dir, str(tmp_path)).collect()
    stored = series_load(spark, f"{tmp_path}/series/*/*.csv").orderBy("date").collect()
    names = {(row.source, row.label) for row in stored}
    assert len(names) == 6 and len(found) == 180
    for source, label in names:
        expected = _forecast([(row.date, row.value) for row in stored if (row.source, row.label) == (source, label)])
        got = sorted((row.horizon, row.date, row.forecast) for row in found if (row.source, row.label) == (source, label))
        assert [day for _, day, _ in got] == [day for day, _ in expected]
        np.testing.assert_allclose([value for _, _, value in got], [value for _, value in expected], rtol=1e-6)
    assert spark.read.parquet(f"{tmp_path}/models").count() == 6


def test_series_without_one_solution_have_no_forecast(spark):
    # made up for the test: a constant series, one too short, one with noise, and gaps between its days
    noise = np.random.default_rng(5).integers(0, 50, 120)
    first = dt.date(2021, 11, 3)
    rows = [("constant", first + dt.timedelta(days=n), 4) for n in range(120)]
    rows += [("short", first + dt.timedelta(days=n), int(noise[n])) for n in range(36)]
    rows += [("noise", first + dt.timedelta(days=3 * n), int(noise[n])) for n in range(120)]
    series = spark.createDataFrame(rows, "name string, date date, value bigint")
    found = forecast_days(fit_lag_models(series, ["name"]), ["name"]).orderBy("horizon").collect()
    assert {row.name for row in found} == {"noise"}
    expected = _forecast([(day, value) for name, day, value in rows if name == "noise"])
    np.testing.assert_allclose([row.forecast for row in found], [value for _, value in expected], rtol=1e-6)
