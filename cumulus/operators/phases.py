"""Split series into phases of steady growth or decline.

The weekly increase of a series is nearly a straight line on a logarithmic
scale while it grows or shrinks at one rate.  The split with the least squared
distances from such lines, plus a price for every phase, is found exactly.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.updates import KEYS


def best_phases(y: np.ndarray, least: int = 3, price: float = 2.0) -> list[tuple[int, int, float]]:
    """First and last place and slope of every phase of ``y``; none if ``y`` has fewer than ``least`` values."""
    x = np.arange(len(y), dtype=np.longdouble)
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x, y, x * y, y.astype(np.longdouble) ** 2)]

    def line(first, end: int):
        """Squared distances from, and slope of, the line through the places from ``first`` to before ``end``."""
        n = end - first
        sx, sxx, sy, sxy, syy = (s[end] - s[first] for s in sums)
        across, both = sxx - sx * sx / n, sxy - sx * sy / n
        return np.maximum(syy - sy * sy / n - both * both / across, 0), both / across

    best, begin = np.full(len(y) + 1, np.inf, np.longdouble), np.zeros(len(y) + 1, int)
    best[0] = 0
    for end in range(least, len(y) + 1):
        first = np.arange(end - least + 1)
        costs = best[first] + line(first, end)[0] + price
        begin[end], best[end] = np.argmin(costs), costs.min()
    phases, end = [], len(y) if len(y) >= least else 0
    while end:
        first = int(begin[end])
        phases.append((first, end - 1, float(line(first, end)[1])))
        end = first
    return phases[::-1]


def whole_weeks(first_day: datetime.date, increments: np.ndarray) -> tuple[datetime.date, np.ndarray]:
    """The first Monday from ``first_day`` on, and the sums of the Monday-to-Sunday weeks that are there in full."""
    skip = -first_day.weekday() % 7
    weeks = max(0, len(increments) - skip) // 7
    return first_day + datetime.timedelta(skip), increments[skip : skip + 7 * weeks].reshape(weeks, 7).sum(axis=1)


def growth_phases_of(arrays: DataFrame) -> DataFrame:
    """``State, Country, start_week, end_week, growth`` for every phase of at least three weeks.

    ``arrays`` holds one series a row: its keys, ``first_day`` and daily
    ``increments``.  Weeks are named by their Mondays; ``growth`` is the weekly
    change of ln(1 + the week's increase).  Each series is split in the task
    that holds it.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for state, country, first_day, increments in batch.itertuples(index=False):
                monday, sums = whole_weeks(first_day, np.asarray(increments, float))
                for first, last, growth in best_phases(np.log1p(np.maximum(sums, 0))):
                    found.append((state, country, monday + datetime.timedelta(7 * first), monday + datetime.timedelta(7 * last), growth))
            yield pd.DataFrame(found, columns=["State", "Country", "start_week", "end_week", "growth"])

    rows = arrays.select(*KEYS, "first_day", F.col("increments"))
    return rows.mapInPandas(split, "State string, Country string, start_week date, end_week date, growth double")
