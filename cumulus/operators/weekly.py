"""Weekly closes and weekly mean daily rates of cumulative counters.

The weekly-rates job keys every daily row by an anchored week, keeps the
latest row of each week (its *close*) and the number of rows, pairs each
close with the close of the week before, and divides the absolute change of
each counter by the row count.  The closes are an aggregation
on ``(keys, week)`` with partial aggregation, so the raw rows of an area that
dominates are pre-aggregated in every task; only one row per area and week
is shuffled and paired.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import anchored_week_index, following_day, previous_sunday

DEFAULT_ANCHOR = _dt.date(2020, 2, 24)

def close_key(day, counters: Sequence[str]):
    """A row as a value whose maximum is the latest row, ties to larger counters."""
    return F.struct(day, *[F.col(c).cast("long").alias(c) for c in counters])


def with_week(df: DataFrame, day_col: str = "day", anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Add ``week``: the 1-based anchored week of ``day_col``."""
    return df.withColumn("week", anchored_week_index(day_col, anchor))


def weekly_close(
    df: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    day_col: str = "day",
    anchor=DEFAULT_ANCHOR,
) -> DataFrame:
    """Per key and anchored week: the latest row's day and counters, and the row count.

    Rows tie on the day are decided by the larger first counter, then the
    larger second, and so on.  Counters are non-NULL whole numbers.  Output: ``keys, week, close_day, <counters>, n_rows``.
    """
    keyed = with_week(df, day_col, anchor)
    agg = keyed.groupBy(*keys, "week").agg(
        F.max(close_key(F.col(day_col).alias("close_day"), counters)).alias("_close"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(*keys, "week", "_close.*", "n_rows")


def previous_week_close(
    closes: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    anchor=DEFAULT_ANCHOR,
) -> DataFrame:
    """Pair each weekly close with the close of the week just before it.

    Week 1 is paired with a zero baseline dated the Sunday on or before the
    anchor.  A week whose previous week has no close is dropped (it still
    serves as the previous close of the week after).  Adds ``prev_day`` and
    ``prev_<counter>`` columns.

    The pairing is a ``lag`` over the closes (one row per key and week), so
    the raw rows are read and shuffled once; a window partition holds one
    key's weeks, which the calendar bounds.
    """
    anchor_d = F.lit(anchor if not isinstance(anchor, str) else _dt.date.fromisoformat(anchor))
    w = Window.partitionBy(*keys).orderBy("week")
    week1 = F.col("week") == 1
    adjacent = F.lag("week").over(w) == F.col("week") - 1
    paired = closes.select(
        *keys,
        "week",
        "close_day",
        *counters,
        "n_rows",
        F.when(week1, previous_sunday(anchor_d)).when(adjacent, F.lag("close_day").over(w)).alias("prev_day"),
        *[
            F.when(week1, F.lit(0).cast("long")).when(adjacent, F.lag(c).over(w)).alias(f"prev_{c}")
            for c in counters
        ],
    )
    return paired.where(F.col("prev_day").isNotNull())


def mean_daily_rate(counter: str, float32: bool = False):
    """``|counter - prev_counter| / n_rows``; in 32-bit floats when ``float32``."""
    diff = F.abs(F.col(counter) - F.col(f"prev_{counter}"))
    if float32:
        return (diff.cast("float") / F.col("n_rows").cast("float")).cast("float")
    return diff.cast("double") / F.col("n_rows").cast("double")


def weekly_rates(
    df: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    rate_names: Sequence[str],
    day_col: str = "day",
    anchor=DEFAULT_ANCHOR,
    float32: bool = False,
) -> DataFrame:
    """Weekly mean daily increase of each counter, per key and anchored week.

    Output: ``keys, week, start_day, <rate_names>`` where ``start_day`` is the
    day after the previous close and each rate is the absolute change since
    the previous close divided by the week's row count.
    """
    closes = weekly_close(df, keys, counters, day_col, anchor)
    paired = previous_week_close(closes, keys, counters, anchor)
    return paired.select(
        *keys,
        "week",
        following_day("prev_day").alias("start_day"),
        *[mean_daily_rate(c, float32).alias(n) for c, n in zip(counters, rate_names)],
    )
