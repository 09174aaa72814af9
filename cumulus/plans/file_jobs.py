"""Whole jobs that start from CSV files given by path and end in a CSV report.

Every file's columns are found in its own header, so the order of columns,
additional columns and the spread of rows over files do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.config import materialize
from cumulus.operators import trends as T
from cumulus.operators import weekly as W
from cumulus.plans.bulletin_jobs import ANCHOR
from cumulus.sinks.reports import write_ordered_csv, write_wide_report
from cumulus.sources import files as FR
from cumulus.sources.lookup import usable_lookup


def weekly_rates_from_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Weekly mean daily increase of recoveries and tests per area, from a folder of bulletin files.

    The report in ``out_dir`` is ordered by area and week.
    """
    rows = FR.read_counters_by_header(spark, path, area="stato")
    rates = W.weekly_rates(rows, ["stato"], ["recovered", "tests"], ["rate_recovered", "rate_tests"], anchor=ANCHOR)
    rates = materialize(rates)
    write_ordered_csv(rates, out_dir, ["stato", "week"])
    return rates


def group_trend_stats_from_files(
    spark: SparkSession, series_path: str, lookup_path: str, out_dir: str, period: int = 7, k: int = 100
) -> DataFrame:
    """Statistics of the daily increase per continent and period over the ``k`` fastest-growing series.

    ``period`` is the length of a reporting period in days.  The report in
    ``out_dir`` has a line per continent and four columns per period.
    """
    headers = FR.read_headers(spark, series_path)
    series = FR.read_wide_series(spark, series_path, headers)
    lookup = usable_lookup(FR.read_lookup(spark, lookup_path))
    first_day = FR.first_series_day(headers)
    stats = materialize(T.group_trend_stats(series, lookup, k, period=period, first_day=first_day))
    write_wide_report(stats, out_dir, "continent")
    return stats.withColumnRenamed("week_start", "period_start")
