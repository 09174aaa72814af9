"""Jobs over bulletin CSV files delivered line by line (``bulletin_lines``).

The weekly-rates job runs per file, each file being one area's CSV series;
the ingestion job turns the files into typed bulletin rows and keeps every
other line in a quarantine table with the reason it was set aside.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import folder_tag, materialize, read_table, shared_dir
from cumulus.functions import csvtext as C
from cumulus.operators import weekly as W
from cumulus.sinks.reports import write_per_key_csv
from cumulus.sinks.tables import publish
from cumulus.sources import bulletin_lines as BL

ANCHOR = _dt.date(2020, 2, 24)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulletin_lines")


def filter_numeric_rows(spark: SparkSession, data_dir: str, probe: int = 9) -> DataFrame:
    """Bulletin lines whose recoveries cell holds a number."""
    return BL.filter_numeric_rows(_lines(spark, data_dir), probe)


def timestamp_to_day(spark: SparkSession, data_dir: str, probe: int = 9) -> DataFrame:
    """Report-time text of every data line cut to its calendar day; bad text fails naming the line."""
    from cumulus.functions.dates import report_text_to_day

    lines = BL.with_cells(_lines(spark, data_dir))
    data_line = C.is_decimal(C.cell("cells", probe))
    stamp = C.cell("cells", 0)
    day = report_text_to_day(stamp)
    bad = F.concat(F.lit("unreadable report time in "), F.col("file"), F.lit(" line "), F.col("line_no").cast("string"))
    return lines.where(data_line).select(
        "file",
        "line_no",
        stamp.alias("stamp"),
        F.when(data_line & day.isNull(), F.raise_error(bad)).otherwise(day).alias("day"),
    )


def scan_counters_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, recoveries and tests of every data line, cells 0, 9 and 12."""
    return BL.scan_counters_by_position(_lines(spark, data_dir))


def scan_counters_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, recoveries and tests of every data line, cells located from each file's header."""
    return BL.scan_counters_by_header(_lines(spark, data_dir))


def _rates_per_file(counters: DataFrame) -> DataFrame:
    return W.weekly_rates(
        counters, ["file"], ["recovered", "tests"], ["rate_recovered", "rate_tests"], anchor=ANCHOR
    )


def weekly_rates_from_csv_by_position(
    spark: SparkSession, data_dir: str, date_pos: int = 0, rec_pos: int = 9, tests_pos: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """Weekly rates per bulletin file with cells taken by position; writes one CSV report per file."""
    rates = materialize(
        _rates_per_file(BL.scan_counters_by_position(_lines(spark, data_dir), date_pos, rec_pos, tests_pos))
    )
    write_per_key_csv(rates, out_dir or f"{shared_dir(spark)}/reports/csv_rates_by_position/{folder_tag(data_dir)}", "file", ["week"])
    return rates


def weekly_rates_from_csv_by_header(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly rates per bulletin file with cells located from each header; writes one CSV per file."""
    rates = materialize(_rates_per_file(BL.scan_counters_by_header(_lines(spark, data_dir))))
    write_per_key_csv(rates, out_dir or f"{shared_dir(spark)}/reports/csv_rates_by_header/{folder_tag(data_dir)}", "file", ["week"])
    return rates


def ingest_bulletin_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed bulletin rows from the files; writes the good rows and the quarantine as tables.

    The parse is checkpointed once so both tables come from one pass over
    the lines; good rows plus quarantined lines plus one header per file
    account for every line.
    """
    parsed = materialize(BL.parse_bulletin_lines(_lines(spark, data_dir)))
    good = parsed.where(F.col("reason").isNull()).drop("line", "reason")
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    base = out_dir or f"{shared_dir(spark)}/tables/bulletin_ingest/{folder_tag(data_dir)}"
    publish(good, f"{base}/bulletins")
    publish(bad, f"{base}/quarantine")
    return good


def quarantine_bulletin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line other than a file's first that ingestion sets aside, with its reason."""
    parsed = BL.parse_bulletin_lines(_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


# Reference SQL (DuckDB dialect) over the tables registered as views.  Cells are
# extracted quote-aware (a cell is a quoted run or text up to the next comma)
# and unquoted.
_CELLS = """
WITH s AS (SELECT file, line_no, line,
                  list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                                THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
           FROM bulletin_lines)
"""
_DECIMAL = "regexp_full_match(trim(coalesce({c}, '')), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"

FILTER_NUMERIC_ROWS_SQL = _CELLS + f"SELECT file, line_no, line FROM s WHERE {_DECIMAL.format(c='cells[10]')}"

TIMESTAMP_TO_DAY_SQL = _CELLS + f"""
SELECT file, line_no, cells[1] AS stamp, CAST(strptime(cells[1], '%Y-%m-%dT%H:%M:%S') AS DATE) AS day
FROM s WHERE {_DECIMAL.format(c='cells[10]')}
"""

SCAN_COUNTERS_BY_POSITION_SQL = _CELLS + f"""
SELECT file, line_no, CAST(strptime(cells[1], '%Y-%m-%dT%H:%M:%S') AS DATE) AS day,
       CAST(CAST(trim(cells[10]) AS DOUBLE) AS BIGINT) AS recovered,
       CAST(CAST(trim(cells[13]) AS DOUBLE) AS BIGINT) AS tests
FROM s WHERE {_DECIMAL.format(c='cells[10]')}
"""
SCAN_COUNTERS_BY_HEADER_SQL = SCAN_COUNTERS_BY_POSITION_SQL

WEEKLY_RATES_FROM_CSV_BY_POSITION_SQL = _CELLS + f""",
k AS (SELECT file, CAST(strptime(cells[1], '%Y-%m-%dT%H:%M:%S') AS DATE) AS day,
             CAST(CAST(trim(cells[10]) AS DOUBLE) AS BIGINT) AS a, CAST(CAST(trim(cells[13]) AS DOUBLE) AS BIGINT) AS b
      FROM s WHERE {_DECIMAL.format(c='cells[10]')}),
kw AS (SELECT *, CAST(abs(day - DATE '2020-02-24') // 7 AS INTEGER) + 1 AS week FROM k),
c AS (SELECT file, week, day AS close_day, a, b, n FROM (
          SELECT *, count(*) OVER (PARTITION BY file, week) AS n,
                 row_number() OVER (PARTITION BY file, week ORDER BY day DESC, a DESC, b DESC) AS rn FROM kw)
      WHERE rn = 1)
SELECT c.file, c.week, CAST(CASE WHEN c.week = 1 THEN DATE '2020-02-23' ELSE q.close_day END + 1 AS DATE) AS start_day,
       abs(c.a - CASE WHEN c.week = 1 THEN 0 ELSE q.a END) / CAST(c.n AS DOUBLE) AS rate_recovered,
       abs(c.b - CASE WHEN c.week = 1 THEN 0 ELSE q.b END) / CAST(c.n AS DOUBLE) AS rate_tests
FROM c LEFT JOIN c AS q ON q.file = c.file AND q.week = c.week - 1
WHERE c.week = 1 OR q.week IS NOT NULL
"""
WEEKLY_RATES_FROM_CSV_BY_HEADER_SQL = WEEKLY_RATES_FROM_CSV_BY_POSITION_SQL

_CLASSIFIED = _CELLS + """,
h AS (SELECT file, line AS header, len(cells) AS width FROM s WHERE line_no = 1),
b AS (SELECT s.*, h.header, h.width FROM s JOIN h USING (file) WHERE s.line_no <> 1),
r AS (SELECT *,
        CASE WHEN trim(line) = '' THEN 'blank'
             WHEN line = header THEN 'header'
             WHEN len(cells) < width THEN 'short'
             WHEN try_strptime(cells[1], '%Y-%m-%dT%H:%M:%S') IS NULL
                  OR NOT regexp_full_match(cells[1], '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') THEN 'bad_date'
             WHEN len(list_filter(cells[3:14], lambda c: NOT (trim(c) = '' OR (regexp_full_match(trim(c), '[+-]?[0-9]+')
                                                       AND try_cast(trim(c) AS INTEGER) IS NOT NULL)))) > 0
                  THEN 'bad_number' END AS reason
      FROM b)
"""
QUARANTINE_BULLETIN_LINES_SQL = _CLASSIFIED + "SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL"
INGEST_BULLETIN_FILES_SQL = _CLASSIFIED + """
SELECT file, line_no, CAST(strptime(cells[1], '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS data,
       nullif(cells[2], '') AS stato,
       CAST(nullif(trim(cells[3]), '') AS INTEGER) AS ricoverati_con_sintomi,
       CAST(nullif(trim(cells[4]), '') AS INTEGER) AS terapia_intensiva,
       CAST(nullif(trim(cells[5]), '') AS INTEGER) AS totale_ospedalizzati,
       CAST(nullif(trim(cells[6]), '') AS INTEGER) AS isolamento_domiciliare,
       CAST(nullif(trim(cells[7]), '') AS INTEGER) AS totale_positivi,
       CAST(nullif(trim(cells[8]), '') AS INTEGER) AS variazione_totale_positivi,
       CAST(nullif(trim(cells[9]), '') AS INTEGER) AS nuovi_positivi,
       CAST(nullif(trim(cells[10]), '') AS INTEGER) AS dimessi_guariti,
       CAST(nullif(trim(cells[11]), '') AS INTEGER) AS deceduti,
       CAST(nullif(trim(cells[12]), '') AS INTEGER) AS totale_casi,
       CAST(nullif(trim(cells[13]), '') AS INTEGER) AS tamponi,
       CAST(nullif(trim(cells[14]), '') AS INTEGER) AS casi_testati,
       nullif(cells[15], '') AS note_it, nullif(cells[16], '') AS note_en
FROM r WHERE reason IS NULL
"""
