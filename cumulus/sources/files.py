"""Readers for folders of CSV files on shared storage, each file with its own header.

Spark's CSV reader splits the files into cells of text, so quoted commas,
quotes and line breaks stay in their cell.  Column places come from each
file's own header line and are joined to the file's rows, so files of one
folder can list their columns in different orders and are still read in one
distributed scan.  Cells are typed explicitly; nothing is inferred.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import run_dir
from cumulus.functions import csvtext as C
from cumulus.functions.dates import report_text_to_day, wide_name_to_day
from cumulus.sources import lookup as L

_CSV = {"header": "false", "mode": "PERMISSIVE", "escape": '"', "recursiveFileLookup": "true"}


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file, names``: the cells of every file's first line, saved so that later steps do not scan again."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    first = lines.where("at = 0").groupBy("file").agg(F.min_by("line", "line_no").alias("line"))
    out = run_dir(spark, "file_headers")
    first.select("file", F.transform(C.split_cells("line"), C.unquote).alias("names")).write.parquet(out)
    return spark.read.schema("file STRING, names ARRAY<STRING>").parquet(out)


def _read_cells(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``file, cells`` of every row, header lines included; a file is read by one task."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    rows = spark.read.options(multiLine="true", **_CSV).schema(schema).csv(path)
    return rows.select(F.col("_metadata.file_path").alias("file"), F.array(*rows.columns).alias("cells"))


def headed_rows(
    spark: SparkSession, path: str, places: dict[str, tuple[str, Column]], extra: dict[str, Column] | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """Rows of all files under ``path`` as ``file, names, cells`` with the places of the wanted columns.

    ``places`` maps an output name to what the column is called in messages and
    to an expression over ``names`` that finds its place; a file that lacks
    one raises ``ValueError``.  ``extra`` adds further values from ``names``.
    ``headers`` is the result of :func:`read_headers` if it is at hand.
    """
    headers = (headers or read_headers(spark, path)).select("*", *[place.alias(name) for name, (_, place) in places.items()])
    headers = headers.withColumns(extra or {})
    for name, (label, _) in places.items():
        lacking = headers.where(F.col(name).isNull()).select("file").first()
        if lacking:
            raise ValueError(f"header of {lacking.file} has no column {label}")
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    return _read_cells(spark, path, width).join(headers, "file")


def _last(test) -> Column:
    """Place of the last header cell that passes ``test``."""
    return F.array_max(F.transform("names", lambda name, i: F.when(test(name), i)))


def _counters(rows: DataFrame, keys: list[Column], day_text: Column, recovered: Column, tests: Column) -> DataFrame:
    data_line = C.is_decimal(recovered)
    day = report_text_to_day(day_text)
    bad_day = F.concat(F.lit("unreadable date in "), F.col("file"))
    bad_tests = F.concat(F.lit("unreadable tests value in "), F.col("file"))
    return rows.where(data_line).select(
        *keys,
        F.when(data_line & day.isNull(), F.raise_error(bad_day)).otherwise(day).alias("day"),
        C.whole_part(recovered).alias("recovered"),
        F.when(data_line & ~C.is_decimal(tests), F.raise_error(bad_tests)).otherwise(C.whole_part(tests)).alias("tests"),
    )


def read_counters_by_position(
    spark: SparkSession, path: str, date_pos: int = 0, rec_pos: int = 9, tests_pos: int = 12
) -> DataFrame:
    """``file, day, recovered, tests`` from bulletin CSV files, cells taken by position.

    Header lines, blank lines and rows whose recoveries cell is not a number
    are skipped; a data row with an unreadable date or tests cell fails.
    """
    rows = _read_cells(spark, path, max(date_pos, rec_pos, tests_pos) + 1)
    return _counters(rows, [F.col("file")], *(F.get("cells", F.lit(pos)) for pos in (date_pos, rec_pos, tests_pos)))


def read_counters_by_header(spark: SparkSession, path: str, area: str | None = None) -> DataFrame:
    """Like :func:`read_counters_by_position`, with the columns found in each file's header by name.

    The date column is the last containing ``data``, recoveries the last
    containing ``guariti``, tests the last containing ``tamponi``.  With
    ``area``, the column of exactly that name comes first in the result.
    """
    wanted = {"_day": "data", "_recovered": "guariti", "_tests": "tamponi"}
    places = {name: (f"containing '{text}'", _last(lambda c, t=text: c.contains(t))) for name, text in wanted.items()}
    keys = [F.col("file")]
    if area:
        places["_area"] = (area, _last(lambda c: c == area))
        keys.insert(0, F.get("cells", F.col("_area")).alias(area))
    rows = headed_rows(spark, path, places)
    return _counters(rows, keys, *(F.get("cells", F.col(name)) for name in wanted))


def _header_day(name: Column) -> Column:
    """The date that a ``M/d/yy`` column name stands for, NULL if it is none."""
    return wide_name_to_day(F.concat(F.lit("d_"), F.translate(name, "/", "_")))


def read_wide_series(spark: SparkSession, path: str, headers: DataFrame | None = None) -> DataFrame:
    """``State, Country, first_day, series_values`` from wide CSV files with ``M/d/yy`` day columns.

    In each file the first column named as a date and all after it are day
    values; before it, State is the last column containing ``State`` and
    Country the last containing ``Country``.  Rows without a first value are
    skipped, an unreadable later value fails, and an empty State is NULL.
    """
    first = F.array_min(F.transform("names", lambda name, i: F.when(_header_day(name).isNotNull(), i)))
    before = F.slice("names", 1, F.coalesce(first, F.lit(0)))
    key = lambda text: F.array_max(F.transform(before, lambda name, i: F.when(name.contains(text), i)))
    places = {"_first": ("named as a M/d/yy date", first), "_state": ("State before its dates", key("State")), "_country": ("Country before its dates", key("Country"))}
    rows = headed_rows(spark, path, places, {"first_day": _header_day(F.get("names", F.col("_first")))}, headers)
    lead = F.get("cells", F.col("_first"))
    texts = F.slice("cells", F.col("_first") + 1, F.size("names") - F.col("_first"))
    values = F.transform(texts, lambda text: F.trim(text).try_cast("double"))
    bad = F.array_position(F.transform("_values", lambda v: v.isNull()), True)
    where = F.concat(F.lit("no number in day column "), F.get("names", (F.col("_first") + bad - 1).cast("int")), F.lit(" of "), F.col("file"))
    kept = rows.where((F.trim(lead) != "") & (lead != F.get("names", F.col("_first")))).withColumn("_values", values)
    return kept.select(
        F.nullif(F.get("cells", F.col("_state")), F.lit("")).alias("State"),
        F.get("cells", F.col("_country")).alias("Country"),
        "first_day",
        F.when(bad > 0, F.raise_error(where)).otherwise(F.col("_values")).alias("series_values"),
    )


def first_series_day(headers: DataFrame) -> _dt.date | None:
    """The earliest day that the headers of wide CSV files have a column for."""
    days = F.transform("names", _header_day)
    return headers.agg(F.min(F.array_min(days))).first()[0]


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Country -> continent lookup from CSV files with headers; rows without a continent become ``none``.

    Country is the column named exactly ``country``, continent the last one containing ``continent``.
    """
    places = {"_country": ("country", _last(lambda c: c == "country")), "_group": ("containing 'continent'", _last(lambda c: c.contains("continent")))}
    rows = headed_rows(spark, path, places).where("cells != slice(names, 1, size(cells))")
    cells = rows.select(F.get("cells", F.col("_country")).alias("country"), F.get("cells", F.col("_group")).alias("continent"))
    return L.scan_lookup_by_header(cells)
