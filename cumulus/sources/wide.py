"""Readers for column-per-day series tables.

A wide table has key columns (a province or state, a country, maybe more)
followed by one numeric column per consecutive day.  The readers turn each
kept row into one ``ARRAY<DOUBLE>`` (``series_values``) plus the date of its
first value, which is the form the series operators work on: per-series work
then runs inside the task that read the row.

Rows whose first day value is NULL carry no series and are skipped; a NULL
later in a kept row is a data error and fails the job naming the column.
Column layout is resolved on the driver from the schema only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.config import spread
from cumulus.functions.dates import wide_name_to_date
from cumulus.functions.series import first_null_position

DEFAULT_FIRST_DAY = _dt.date(2020, 1, 22)


def _series_frame(
    df: DataFrame,
    key_cols: Sequence[tuple[str, str]],
    value_cols: Sequence[str],
    first_day: _dt.date,
) -> DataFrame:
    """Kept rows as ``<keys>, first_day, series_values``; keys given as (source, alias)."""
    if not value_cols:
        raise ValueError("the table has no day value columns")
    values = F.array(*[F.col(c).cast("double") for c in value_cols])
    names = F.array(*[F.lit(c) for c in value_cols])
    framed = spread(
        df.select(*[F.col(src).alias(dst) for src, dst in key_cols], values.alias("_v")).where(
            F.col("_v")[0].isNotNull()
        )
    )
    bad = first_null_position("_v")
    checked = F.when(
        F.col("_v")[0].isNotNull() & bad.isNotNull(),
        F.raise_error(F.concat(F.lit("NULL value in day column "), F.element_at(names, bad + 1))),
    ).otherwise(F.col("_v"))
    return framed.select(
        *[dst for _, dst in key_cols],
        F.lit(first_day).alias("first_day"),
        checked.alias("series_values"),
    )


def scan_wide_by_position(
    df: DataFrame,
    state_pos: int = 0,
    country_pos: int = 1,
    first_value_pos: int = 4,
    first_day: _dt.date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Series from a wide table whose layout is given by column positions.

    Every column from ``first_value_pos`` to the last is a day value, the
    first one for ``first_day``.  Column names are not consulted.
    """
    cols = df.columns
    return _series_frame(
        df,
        [(cols[state_pos], "State"), (cols[country_pos], "Country")],
        cols[first_value_pos:],
        first_day,
    )


def resolve_wide_header(columns: Sequence[str]) -> tuple[str, str, int, _dt.date]:
    """Find the State and Country columns and the first day column by name.

    Scanning left to right up to the first name that is a valid ``d_M_d_yy``
    date: State is the last name containing ``State``, Country the last
    containing ``Country``.  Raises ``ValueError`` naming a missing column.
    """
    state = country = None
    for pos, name in enumerate(columns):
        day = wide_name_to_date(name)
        if day is not None:
            if state is None:
                raise ValueError("wide table has no State column before its first date column")
            if country is None:
                raise ValueError("wide table has no Country column before its first date column")
            return state, country, pos, day
        if "State" in name:
            state = name
        if "Country" in name:
            country = name
    raise ValueError("wide table has no date column named like d_M_d_yy")


def scan_wide_by_header(df: DataFrame) -> DataFrame:
    """Series from a wide table, locating keys and the first day column by name."""
    state, country, pos, first_day = resolve_wide_header(df.columns)
    return _series_frame(
        df, [(state, "State"), (country, "Country")], df.columns[pos:], first_day
    )


def series_to_long(series: DataFrame, keys: Sequence[str], array_col: str, value_name: str) -> DataFrame:
    """Explode an array column into ``<keys>, day, pos, <value_name>`` rows."""
    return series.select(
        *keys,
        "first_day",
        F.posexplode(array_col).alias("pos", value_name),
    ).select(
        *keys,
        F.date_add("first_day", F.col("pos")).alias("day"),
        F.col("pos").cast("int").alias("pos"),
        value_name,
    )
