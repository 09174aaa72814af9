"""Forecast scored against later deliveries; logistic fit on a known curve."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cumulus.operators.growth import fit_logistic, growth_curves


def curve(size, rate, mid, days=150):
    return size / (1 + np.exp(-rate * (np.arange(days) - mid)))


def test_logistic_fit_recovers_known_curves():
    known = [(1000.0, 0.1, 60), (1000.0, 0.1, 140), (7.0, 0.03, 20), (5e6, 0.5, 100), (40.0, 0.08, -5)]
    found = fit_logistic(np.array([curve(*k) for k in known]))
    assert found[:, :3] == pytest.approx(np.array(known), rel=1e-3)
    whole = fit_logistic(np.floor([curve(1000.0, 0.1, 60)]))[0]
    assert abs(whole[0] - 1000) < 2 and abs(whole[1] - 0.1) < 0.002 and abs(whole[2] - 60) < 0.5


def test_no_curve_of_a_fine_grid_fits_better():
    rng = np.random.RandomState(3)
    series = np.cumsum(rng.gamma(0.3, 10, (12, 90)) * rng.rand(12, 90), axis=1)
    for y, (size, rate, mid, rmse) in zip(series, fit_logistic(series)):
        assert rmse == pytest.approx(np.sqrt(((curve(size, rate, mid, 90) - y) ** 2).mean()))
        for r in np.geomspace(0.002, 2, 60):
            for m in np.arange(-50, 149, 2.5):
                shape = curve(1, r, m, 90)
                assert rmse <= 1.001 * np.sqrt((((y @ shape) / (shape @ shape) * shape - y) ** 2).mean())


def test_growth_curves_of_odd_series(spark):
    first = datetime.date(2020, 1, 22)
    rows = [("flat", [3.0] * 9), ("zero", [0.0] * 9), ("one", [4.0]), ("none", []), ("step", [0.0] * 8 + [5.0]), ("line", [float(n) for n in range(40)])]
    series = spark.createDataFrame([(None, name, first, values) for name, values in rows], "State string, Country string, first_day date, repaired array<double>")
    found = {r.Country: r for r in growth_curves(series).collect()}
    assert found.keys() == {name for name, _ in rows}
    assert all(found[name].size is None and found[name].midpoint is None for name in ("flat", "zero", "one", "none"))
    assert found["step"].rmse < 1 and 0 < (found["line"].midpoint - first).days < 100
