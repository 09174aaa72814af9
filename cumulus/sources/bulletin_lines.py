"""Reading bulletin CSV files delivered as lines of text (``file, line_no, line``).

Files are parsed where their lines are read: a line is split into cells,
tested and typed with column expressions.  Header-driven readers take each
file's line 1, resolve column positions from it, and attach them to the
file's lines with a join on ``file``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import spread
from cumulus.functions import csvtext as C
from cumulus.functions.dates import REPORT_TIME_FORMAT, report_text_to_day
from cumulus.operators.bulletins import BULLETIN_COLUMNS

# Integer counter columns of a bulletin file, in file order.
COUNTER_COLUMNS = [
    "ricoverati_con_sintomi",
    "terapia_intensiva",
    "totale_ospedalizzati",
    "isolamento_domiciliare",
    "totale_positivi",
    "variazione_totale_positivi",
    "nuovi_positivi",
    "dimessi_guariti",
    "deceduti",
    "totale_casi",
    "tamponi",
    "casi_testati",
]


def with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``: the raw CSV cells of each line (spread over the cores first)."""
    return spread(lines).withColumn("cells", C.split_cells("line"))


def filter_numeric_rows(lines: DataFrame, probe: int = 9) -> DataFrame:
    """Lines whose cell ``probe`` holds a decimal number; drops headers, blanks and unreadable rows."""
    cells = C.split_cells("line")
    return lines.where(C.is_decimal(C.cell(cells, probe))).select("file", "line_no", "line")


def _where_line(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.lit(" in "), F.col("file"), F.lit(" line "), F.col("line_no").cast("string"))


def _typed_counters(df: DataFrame, date_pos, rec_pos, tests_pos) -> DataFrame:
    """Day, recovered and tests of data lines, failing on an unreadable date or tests cell.

    Each failure test repeats the data-line test, so it holds whatever order
    the optimizer evaluates filters and projections in.
    """
    cells = F.col("cells")
    data_line = C.is_decimal(C.cell(cells, rec_pos))
    stamp = C.cell(cells, date_pos)
    day = report_text_to_day(stamp)
    tests_txt = C.cell(cells, tests_pos)
    day_checked = F.when(
        data_line & day.isNull(), F.raise_error(_where_line(f"unreadable date cell {_label(date_pos)}"))
    ).otherwise(day)
    tests_checked = F.when(
        data_line & ~C.is_decimal(tests_txt), F.raise_error(_where_line(f"unreadable tests cell {_label(tests_pos)}"))
    ).otherwise(C.whole_part(tests_txt))
    recovered = C.whole_part(C.cell(cells, rec_pos))
    return df.where(data_line).select(
        "file",
        "line_no",
        day_checked.alias("day"),
        recovered.alias("recovered"),
        tests_checked.alias("tests"),
    )


def _label(pos) -> str:
    return str(pos) if isinstance(pos, int) else "by header"


def scan_counters_by_position(lines: DataFrame, date_pos: int = 0, rec_pos: int = 9, tests_pos: int = 12) -> DataFrame:
    """``file, line_no, day, recovered, tests`` from data lines, with cells taken by position.

    A line is a data line when its recoveries cell is a number; a data line
    with an unreadable date or tests cell fails the job, naming the cell.
    """
    return _typed_counters(with_cells(lines), date_pos, rec_pos, tests_pos)


def header_positions(lines: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Per file, the position of the last header cell containing each wanted text.

    ``wanted`` maps an output name to the text searched for.  A file whose
    header lacks one of them fails the job, naming the missing column.
    """
    headers = with_cells(lines.where(F.col("line_no") == 1))
    cols = []
    for name, text in wanted.items():
        pos = C.last_position("cells", lambda c, t=text: c.contains(t))
        missing = F.concat(F.lit("header of "), F.col("file"), F.lit(f" has no column containing '{text}'"))
        cols.append(F.when(pos.isNull(), F.raise_error(missing)).otherwise(pos).alias(name))
    return headers.select("file", *cols)


def scan_counters_by_header(lines: DataFrame) -> DataFrame:
    """Like :func:`scan_counters_by_position`, with positions read from each file's header."""
    pos = header_positions(lines, {"_date_pos": "data", "_rec_pos": "guariti", "_tests_pos": "tamponi"})
    located = with_cells(lines).join(pos, "file")
    return _typed_counters(located, F.col("_date_pos"), F.col("_rec_pos"), F.col("_tests_pos"))


def parse_bulletin_lines(lines: DataFrame, columns: Sequence[str] = BULLETIN_COLUMNS) -> DataFrame:
    """Classify every line after line 1 of each file and type the good ones.

    Positions of ``columns`` come from each file's header (exact names; extra
    columns are ignored; a missing one fails the job).  Output keeps
    ``file, line_no, line`` plus ``reason`` (NULL for a good line, else the
    first of no_header, blank, header, short, bad_date, bad_number) and the typed
    bulletin columns.
    """
    headers = with_cells(lines.where(F.col("line_no") == 1)).select(
        "file",
        F.col("line").alias("_header"),
        F.size("cells").alias("_width"),
        *[
            F.when(
                F.array_position(F.transform("cells", C.unquote), c) > 0,
                (F.array_position(F.transform("cells", C.unquote), c) - 1).cast("int"),
            )
            .otherwise(F.raise_error(F.concat(F.lit("header of "), F.col("file"), F.lit(f" has no column {c}"))))
            .alias(f"_p_{c}")
            for c in columns
        ],
    )
    body = with_cells(lines.where(F.col("line_no") != 1))
    located = body.join(headers, "file", "left")
    cells = F.col("cells")

    def at(c):
        return C.cell(cells, F.col(f"_p_{c}"))

    headless = F.col("_width").isNull()
    blank = F.trim("line") == ""
    is_header = F.col("line") == F.col("_header")
    short = F.size(cells) < F.col("_width")
    stamp = at("data")
    bad_date = report_text_to_day(stamp).isNull()
    bad_number = F.lit(False)
    for c in COUNTER_COLUMNS:
        txt = F.trim(at(c))
        ok = (txt == "") | (C.is_whole(txt) & txt.try_cast("int").isNotNull())
        bad_number = bad_number | ~ok
    reason = (
        F.when(headless, "no_header")
        .when(blank, "blank")
        .when(is_header, "header")
        .when(short, "short")
        .when(bad_date, "bad_date")
        .when(bad_number, "bad_number")
    )
    typed = [
        F.when(reason.isNull(), F.to_timestamp_ntz(stamp, F.lit(REPORT_TIME_FORMAT))).alias("data"),
        F.when(reason.isNull(), F.nullif(at("stato"), F.lit(""))).alias("stato"),
        *[
            F.when(reason.isNull(), F.nullif(F.trim(at(c)), F.lit("")).cast("int")).alias(c)
            for c in COUNTER_COLUMNS
        ],
        F.when(reason.isNull(), F.nullif(at("note_it"), F.lit(""))).alias("note_it"),
        F.when(reason.isNull(), F.nullif(at("note_en"), F.lit(""))).alias("note_en"),
    ]
    return located.select("file", "line_no", "line", reason.alias("reason"), *typed)

