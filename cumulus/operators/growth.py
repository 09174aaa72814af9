"""Logistic growth curves ``size / (1 + exp(-rate * (t - midpoint)))`` fitted to cumulative series by least squares."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cumulus.operators.updates import KEYS

#: Daily rates that a curve may have, and how many days outside the series its midpoint may lie.
RATES, BEYOND = (0.001, 3.0), 60
#: Steps of refinement, and series fitted at once.
STEPS, AT_ONCE = 60, 512


def _rise(t: np.ndarray, rate: np.ndarray, mid: np.ndarray) -> np.ndarray:
    """A curve of size 1 a row."""
    return 1 / (1 + np.exp(np.minimum(-rate[:, None] * (t - mid[:, None]), 700)))


@lru_cache(maxsize=8)
def _starts(days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rates and midpoints over their whole range, with their curves scaled to length 1."""
    rate, mid = (v.ravel() for v in np.meshgrid(np.geomspace(*RATES, 24), np.arange(-BEYOND, days + BEYOND, 6.0)))
    curves = _rise(np.arange(days), rate, mid)
    return rate, mid, curves / np.sqrt((curves * curves).sum(axis=1, keepdims=True))


def fit_logistic(y: np.ndarray) -> np.ndarray:
    """``size, rate, midpoint, rmse`` of the best curve for every row of ``y``; NaN for rows that never rise.

    The best start is the curve that explains most of a row, whatever its size;
    damped Gauss-Newton steps refine all rows together.  A series that does not
    slow down yet has its midpoint at most ``BEYOND`` days after its end.
    """
    found = np.full((len(y), 4), np.nan)
    rising = y[:, -1] > np.maximum(y[:, 0], 0) if y.shape[1] else np.zeros(len(y), bool)
    if not rising.any():
        return found
    scale = y[rising, -1:]
    y, t = y[rising] / scale, np.arange(y.shape[1])
    rates, mids, curves = _starts(y.shape[1])
    best = (y @ curves.T).argmax(axis=1)
    rate, mid, damping = rates[best], mids[best], np.full(len(y), 1e-3)

    def sized(rate, mid):
        """The curves, the best size of each and what it leaves."""
        rise = _rise(t, rate, mid)
        size = (y * rise).sum(axis=1) / (rise * rise).sum(axis=1)
        return rise, size, ((y - size[:, None] * rise) ** 2).sum(axis=1)

    rise, size, left = sized(rate, mid)
    for _ in range(STEPS):
        slope = size[:, None] * rise * (1 - rise)
        # by size, by the logarithm of the rate and by the midpoint
        moves = np.stack([rise, slope * (t - mid[:, None]) * rate[:, None], -slope * rate[:, None]], axis=2)
        normal = np.einsum("nti,ntj->nij", moves, moves)
        normal += np.eye(3) * (damping[:, None] * np.einsum("nii->ni", normal) + 1e-12)[:, None, :]
        step = np.linalg.solve(normal, np.einsum("nti,nt->ni", moves, y - size[:, None] * rise)[:, :, None])[:, :, 0]
        new_rate = np.clip(rate * np.exp(np.clip(step[:, 1], -1, 1)), *RATES)
        new_mid = np.clip(mid + step[:, 2], -BEYOND, len(t) + BEYOND)
        new = sized(new_rate, new_mid)
        better = new[2] < left
        rate, mid = np.where(better, new_rate, rate), np.where(better, new_mid, mid)
        rise, size, left = np.where(better[:, None], new[0], rise), np.where(better, new[1], size), np.where(better, new[2], left)
        damping = np.clip(np.where(better, damping / 5, damping * 4), 1e-9, 1e9)
    found[rising] = np.column_stack([size * scale[:, 0], rate, mid, np.sqrt(left / len(t)) * scale[:, 0]])
    return found


def growth_curves(series: DataFrame) -> DataFrame:
    """``State, Country, size, growth_rate, midpoint, rmse`` of the curve that fits each repaired series best.

    ``series`` holds one series a row: its keys, ``first_day`` and ``repaired``.
    ``size`` is the curve's plateau and ``midpoint`` the day of fastest growth.
    A series that never rises has NULLs.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["repaired"].map(len)):
                for at in range(0, len(same), AT_ONCE):
                    part = same[at : at + AT_ONCE]
                    size, rate, mid, rmse = fit_logistic(np.array(part["repaired"].tolist(), float)).T
                    days = [None if m != m else first + datetime.timedelta(round(m)) for first, m in zip(part["first_day"], mid)]
                    found = {"State": part["State"], "Country": part["Country"], "size": size, "growth_rate": rate, "midpoint": days, "rmse": rmse}
                    yield pd.DataFrame(found)

    return series.select(*KEYS, "first_day", "repaired").mapInPandas(
        fit, "State string, Country string, size double, growth_rate double, midpoint date, rmse double"
    )
