"""Reproduction numbers from daily new cases, by the renewal equation.

Cases of one day infect others over the following weeks, by the weights of the
serial interval.  The cases of a week over those expected if everyone infected
one other give the number of people that one person infects.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def serial_weights(days: int = 28, power: float = 0.87, decay: float = 0.28) -> list[float]:
    """Share of infections that happen 1, 2, ... ``days`` days after one's own, a gamma curve cut off there."""
    curve = [s**power * math.exp(-decay * s) for s in range(1, days + 1)]
    return [c / math.fsum(curve) for c in curve]


def reproduction_numbers_of(daily: DataFrame, group: str = "Country", least: float = 10.0) -> DataFrame:
    """``group, day, cases, expected, r`` from one row per group and day with the day's ``increment``.

    ``cases`` and ``expected`` cover the seven days up to ``day``.  Days without
    a row count as days without cases.  Days with fewer than ``least`` expected
    cases say too little and give no row.
    """
    weights = serial_weights()
    # a day's cases count towards each of the next days' expectation, and seven of these are summed
    reach = len(weights) + WEEK - 1
    summed = [math.fsum(weights[s - 1] for s in range(max(1, ago - WEEK + 1), min(ago, len(weights)) + 1)) for ago in range(reach + 1)]
    by_day = Window.partitionBy(group).orderBy(F.unix_date("day"))
    recent = F.collect_list(F.struct("day", "increment")).over(by_day.rangeBetween(-reach, 0))
    weight = lambda past: F.get(F.array(*map(F.lit, summed)), F.datediff("day", past["day"]))
    rows = daily.select(group, "day", F.sum("increment").over(by_day.rangeBetween(1 - WEEK, 0)).alias("cases"), recent.alias("_recent"))
    rows = rows.withColumn("expected", F.aggregate("_recent", F.lit(0.0), lambda total, past: total + past["increment"] * weight(past)))
    return rows.where(F.col("expected") >= least).select(group, "day", "cases", "expected", (F.col("cases") / F.col("expected")).alias("r"))
