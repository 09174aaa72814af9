"""Trend selection and group roll-ups of repaired series.

The group-trend job scores every series by the slope of its daily increase,
keeps the ``k`` fastest-growing ones (each input row competes on its own),
places them in groups through an exact lookup join, sums them per group and
day, differences the sums, and reports weekly statistics.

Scale notes: scoring is a projection; top-k plans as ``TakeOrderedAndProject``
(each task keeps ``k`` rows, so nothing large reaches one task); the lookup is
broadcast only after its size is checked; the group sums are hash
aggregations with partial aggregation, so a group holding a third of all
series is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import period_start
from cumulus.operators.series import KEYS, with_repaired, with_slope
from cumulus.sources.wide import series_to_long


def ranking_order(keys: Sequence[str] = ("Country", "State")):
    """Slope descending with NULL last, then the tie-break keys ascending with NULL first."""
    return [F.col("slope").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def scored_series(series: DataFrame) -> DataFrame:
    """Series frame with ``repaired`` and ``slope`` added."""
    return with_slope(with_repaired(series))


def top_k_by_trend(scored: DataFrame, k: int = 100, tie_keys: Sequence[str] = ("Country", "State")) -> DataFrame:
    """The ``k`` highest-slope rows with ``rank`` 1..k (fewer when fewer rows exist).

    The sort with a limit runs as a top-k in every task followed by one merge
    of at most ``k`` rows per task; the rank is numbered on those ``k`` rows.
    """
    top = scored.orderBy(*ranking_order(tie_keys)).limit(k)
    w = Window.orderBy(*ranking_order(tie_keys))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def join_lookup(chosen: DataFrame, lookup: DataFrame, country_col: str = "Country") -> DataFrame:
    """Attach each row to every lookup row whose country equals ``country_col`` exactly.

    ``lookup`` must already be restricted to usable rows (``country``,
    ``continent``).  Rows without a match are dropped; a country listed
    ``n`` times yields ``n`` rows.
    """
    lk = lookup.select(F.col("country").alias("_lk_country"), "continent")
    joined = chosen.join(lk, chosen[country_col] == lk["_lk_country"])
    return joined.drop("_lk_country")


def unmatched_lookup(chosen: DataFrame, lookup: DataFrame, country_col: str = "Country") -> DataFrame:
    """Rows whose country has no usable lookup row, with ``near_match`` for trim/case variants."""
    exact = lookup.select(F.col("country").alias("_c")).distinct()
    norm = lookup.select(F.lower(F.trim(F.col("country"))).alias("_n")).distinct()
    missing = chosen.join(exact, chosen[country_col] == exact["_c"], "left_anti")
    near = norm.withColumn("_hit", F.lit(True))
    flagged = missing.join(near, F.lower(F.trim(missing[country_col])) == near["_n"], "left")
    return flagged.withColumn("near_match", F.coalesce(F.col("_hit"), F.lit(False))).drop("_n", "_hit")


def group_daily_totals(
    placed: DataFrame,
    group_col: str = "continent",
    array_col: str = "repaired",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per group and day: ``total`` of the series values and ``series`` rows summed.

    The arrays are exploded where they are read and pre-summed per task.
    """
    long = series_to_long(placed, [group_col, *keys], array_col, "_value")
    return long.groupBy(group_col, "day").agg(
        F.sum("_value").alias("total"), F.count(F.lit(1)).alias("series")
    )


def with_daily_increment(totals: DataFrame, group_col: str, total_col: str = "total") -> DataFrame:
    """Add ``increment`` = total minus the previous day's total of the group (first day minus 0).

    The window holds one row per group and day, so a partition is bounded by
    the length of the history, not by the number of series.
    """
    w = Window.partitionBy(group_col).orderBy("day")
    return totals.withColumn("increment", F.col(total_col) - F.coalesce(F.lag(total_col).over(w), F.lit(0.0)))


def weekly_stats(
    daily: DataFrame, group_col: str, value_col: str = "increment", with_days: bool = False, period: int = 7, first_day=None
) -> DataFrame:
    """Per group and Monday-to-Sunday week: mean, sample stdev (0 for one day), max and min.

    With another ``period`` in days, ``week_start`` is the first day of the
    period, counted as :func:`cumulus.functions.dates.period_start` does.
    """
    aggs = [
        F.avg(value_col).alias("mean"),
        F.coalesce(F.stddev_samp(value_col), F.lit(0.0)).alias("stdev"),
        F.max(value_col).cast("double").alias("max"),
        F.min(value_col).cast("double").alias("min"),
    ]
    if with_days:
        aggs = [F.count(F.lit(1)).cast("int").alias("days")] + aggs
    return daily.groupBy(group_col, period_start("day", period, first_day).alias("week_start")).agg(*aggs)


def group_trend_stats(
    series: DataFrame,
    lookup: DataFrame,
    k: int = 100,
    keys: Sequence[str] = KEYS,
    country_col: str = "Country",
    tie_keys: Sequence[str] = ("Country", "State"),
    group_col: str = "continent",
    period: int = 7,
    first_day=None,
) -> DataFrame:
    """Weekly statistics of the daily increase per group over the ``k`` fastest-growing series.

    ``lookup`` holds usable ``country, continent`` rows.  The top-k cut comes
    before the join, so a series without a group uses up its place.
    """
    top = top_k_by_trend(scored_series(series), k, tie_keys)
    placed = join_lookup(top, lookup, country_col)
    if group_col != "continent":
        placed = placed.withColumnRenamed("continent", group_col)
    totals = group_daily_totals(placed, group_col)
    daily = with_daily_increment(totals, group_col)
    return weekly_stats(daily, group_col, period=period, first_day=first_day)
