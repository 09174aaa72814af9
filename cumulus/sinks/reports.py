"""CSV reports: one file per area or input file, and pivoted weekly statistics."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.sinks.tables import publish

# Order of the four weekly statistics in a wide report.
STATISTICS = ["mean", "stdev", "max", "min"]


def write_per_key_csv(df: DataFrame, out_dir: str, key: str, order: Sequence[str]) -> str:
    """Write one CSV report per value of ``key`` as the whole content of ``out_dir``.

    Each report sits in its own ``_report=<key value>`` folder, holds every
    column (the key included) under a header line, and is sorted by
    ``order``.  Rows of one key go to one task, which is bounded by the
    number of weeks per key.
    """
    cols = df.columns
    staged = (
        df.withColumn("_report", F.col(key))
        .repartition("_report")
        .sortWithinPartitions("_report", *order)
        .select(*cols, "_report")
    )
    return publish(
        staged, out_dir, fmt="csv", partition_by=["_report"], header="true", dateFormat="yyyy-MM-dd"
    )


def write_ordered_csv(df: DataFrame, out_dir: str, order: Sequence[str]) -> str:
    """Write ``df`` as CSV files with headers, sorted by ``order`` across the files, replacing the earlier report."""
    return publish(df.orderBy(*order), out_dir, fmt="csv", header="true", dateFormat="yyyy-MM-dd", escape='"')


def pivot_weekly_stats(stats: DataFrame, group_col: str, weeks: Sequence[_dt.date] | None = None) -> DataFrame:
    """One row per group and four columns per week, labelled ``sett <ISO week start> <statistic>``.

    With ``weeks`` the columns follow that fixed list (weeks without data are
    empty); without it they follow the weeks present in the data.  Values are
    always in the order mean, stdev, max, min.  The pivot width is the number
    of weeks, which is bounded by the calendar.
    """
    keyed = stats.withColumn("_w", F.date_format("week_start", "yyyy-MM-dd"))
    labels = [w.isoformat() for w in weeks] if weeks is not None else None
    g = keyed.groupBy(group_col)
    g = g.pivot("_w", labels) if labels is not None else g.pivot("_w")
    wide = g.agg(*[F.first(s).alias(s) for s in STATISTICS])
    renamed = [
        F.col(c).alias(f"sett {c.rsplit('_', 1)[0]} {c.rsplit('_', 1)[1]}") if c != group_col else F.col(c)
        for c in wide.columns
    ]
    return wide.select(*renamed).orderBy(group_col)


def write_wide_report(stats: DataFrame, out_dir: str, group_col: str, weeks: Sequence[_dt.date] | None = None) -> str:
    """Write the pivoted weekly statistics as one CSV (one line per group), replacing the earlier one."""
    wide = pivot_weekly_stats(stats, group_col, weeks)
    return publish(wide.coalesce(1), out_dir, fmt="csv", header="true")


def mondays_between(first_day: _dt.date, last_day: _dt.date) -> list[_dt.date]:
    """Every Monday that starts a week touching ``first_day`` .. ``last_day``."""
    start = first_day - _dt.timedelta(days=first_day.weekday())
    out = []
    while start <= last_day:
        out.append(start)
        start += _dt.timedelta(days=7)
    return out
