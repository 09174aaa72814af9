"""Readers for the country -> group (continent) lookup table.

Matching against the lookup is exact: case, blanks, accents and punctuation
all count, and nothing is trimmed.  Rows without a group either become the
``none`` placeholder (as the scan jobs report them) or are left out of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "none"


def _with_placeholder(df: DataFrame, country: str, group: str) -> DataFrame:
    missing = F.col(group).isNull() | (F.col(group) == "")
    return df.select(
        F.when(missing, F.lit(PLACEHOLDER)).otherwise(F.col(country)).alias("country"),
        F.when(missing, F.lit(PLACEHOLDER)).otherwise(F.col(group)).alias("continent"),
    )


def scan_lookup_by_position(df: DataFrame, country_pos: int = 0, group_pos: int = 1) -> DataFrame:
    """``country, continent`` from the given column positions; rows without a group become ``none``."""
    cols = df.columns
    return _with_placeholder(df, cols[country_pos], cols[group_pos])


def resolve_lookup_header(columns: Sequence[str]) -> tuple[str, str]:
    """The last column named exactly ``country`` and the last whose name contains ``continent``."""
    country = group = None
    for name in columns:
        if name == "country":
            country = name
        if "continent" in name:
            group = name
    if country is None:
        raise ValueError("lookup table has no column named country")
    if group is None:
        raise ValueError("lookup table has no column whose name contains continent")
    return country, group


def scan_lookup_by_header(df: DataFrame) -> DataFrame:
    """``country, continent`` from the columns found by name."""
    country, group = resolve_lookup_header(df.columns)
    return _with_placeholder(df, country, group)


def usable_lookup(df: DataFrame, country: str = "country", group: str = "continent") -> DataFrame:
    """Lookup rows that can place a series: a group that is neither NULL, empty nor ``none`` placeholder.

    Repeated rows are kept on purpose: a country listed twice places its
    series twice.
    """
    g = F.col(group)
    return df.where(g.isNotNull() & (g != "") & ~((g == PLACEHOLDER) & (F.col(country) == PLACEHOLDER))).select(
        F.col(country).alias("country"), g.alias("continent")
    )
