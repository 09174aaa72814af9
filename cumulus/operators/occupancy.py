"""Forecast of occupied beds per area: a damped growth rate, tuned on the areas' own past."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.updates import series_arrays_from_long

#: Days over which the growth rate is measured, and what is left of it after each day ahead.
SPANS = [7, 14, 21]
DAMPINGS = [0.0, 0.8, 0.85, 0.9, 0.925, 0.95, 0.975, 1.0]
#: Past weeks from which the forecasts are tried, counted back from an area's last full horizon.
TRIALS = 8


def _ahead(values: Column, at: Column, span: int, damping: float, days: Column) -> Column:
    """Forecast ``days`` after place ``at``; a history shorter than ``span`` gives its rate from what there is."""
    last, begin = F.get(values, at), F.greatest(at - span, F.lit(0))
    earlier = F.coalesce(F.get(values, begin), last)
    rate = F.try_divide(F.log1p(last) - F.log1p(earlier), at - begin)
    kept = days.cast("double") if damping == 1 else F.lit(damping) * (1 - F.pow(F.lit(damping), days)) / (1 - damping)
    return F.greatest(F.expm1(F.log1p(last) + F.coalesce(rate, F.lit(0.0)) * kept), F.lit(0.0))


def best_trend(series: DataFrame, days: int) -> tuple[int, float]:
    """The span and damping with the least absolute error over all areas' past forecasts of 1 to ``days`` days.

    One aggregation sums the errors of every choice side by side.  Without an
    area of more than ``days`` days the last value is carried on.
    """
    trials = F.transform(F.sequence(F.lit(0), F.lit(TRIALS - 1)), lambda week: F.size("series_values") - 1 - days - 7 * week)
    rows = series.select("series_values", F.explode(trials).alias("at")).where("at >= 0")
    rows = rows.select("series_values", "at", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    values, at, ahead = F.col("series_values"), F.col("at"), F.col("ahead")
    choices = [(span, damping) for span in SPANS for damping in DAMPINGS]
    errors = [F.sum(F.abs(_ahead(values, at, *choice, ahead) - F.get(values, at + ahead))) for choice in choices]
    found = rows.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first()
    if found[0] is None:
        return SPANS[0], 0.0
    return choices[min(range(len(choices)), key=lambda i: found[i])]


def forecast_occupancy(latest: DataFrame, occupied: str, first_day: datetime.date, days: int) -> DataFrame:
    """``stato, day, predicted`` for every area of ``latest`` and each of ``days`` days from ``first_day`` on.

    ``latest`` holds one bulletin per area and day, known before ``first_day``.
    Days without a figure take the one before; an area that never gave one is
    forecast at 0.
    """
    series = series_arrays_from_long(latest.select("stato", "day", F.col(occupied).cast("double").alias("value")), ["stato"])
    span, damping = best_trend(series, days)
    last = F.size("series_values") - 1
    coming = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + datetime.timedelta(days - 1)))).alias("day")
    rows = series.select("stato", "series_values", last.alias("at"), F.date_add("first_day", last).alias("last_day"), coming)
    ahead = F.greatest(F.datediff("day", "last_day"), F.lit(0))
    return rows.select("stato", "day", F.coalesce(_ahead(F.col("series_values"), F.col("at"), span, damping, ahead), F.lit(0.0)).alias("predicted"))
