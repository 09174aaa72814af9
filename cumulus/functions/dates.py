"""Calendar helpers as Spark column expressions.

Every helper returns a ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and can be used in ``select``, ``filter``
or aggregation keys on any DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of bulletin report times, e.g. 2020-03-01T17:00:00.
REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Regular expression for the same layout; used to test text before parsing it.
REPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
# Wide-table day column names: d_<month>_<day>_<two-digit year>, e.g. d_1_22_20.
WIDE_DAY_NAME_PATTERN = r"^d_(\d{1,2})_(\d{1,2})_(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def timestamp_to_day(ts) -> Column:
    """Calendar day of a timestamp (or of ``yyyy-MM-dd'T'HH:mm:ss`` text); the time is dropped."""
    c = _col(ts)
    return F.to_date(c)


def report_text_to_day(text) -> Column:
    """Day of report-time text; NULL when the text does not match the layout exactly."""
    c = _col(text)
    return F.when(
        c.rlike(REPORT_TIME_PATTERN),
        F.to_date(F.try_to_timestamp(c, F.lit(REPORT_TIME_FORMAT))),
    )


def day_distance(a, b) -> Column:
    """Absolute number of calendar days between two dates, never negative."""
    return F.abs(F.datediff(_col(b), _col(a)))


def previous_sunday(day) -> Column:
    """The Sunday on or before ``day`` (a Sunday maps to itself)."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def following_day(day) -> Column:
    """The day after ``day``."""
    return F.date_add(_col(day), 1)


def anchored_week_index(day, anchor) -> Column:
    """1-based week counted from ``anchor`` with the distance taken as absolute.

    The anchor and the six days after it are week 1; days before the anchor
    mirror forward, so ``anchor - 3`` is also week 1.
    """
    return (F.floor(day_distance(_date_lit(anchor), _col(day)) / 7) + 1).cast("int")


def week_start(day) -> Column:
    """Monday of the Monday-to-Sunday week that contains ``day``."""
    return F.trunc(_col(day), "week")


def period_start(day, days: int = 7, first_day=None) -> Column:
    """First day of the reporting period of ``days`` days that contains ``day``.

    Periods are counted from the Monday after the Sunday on or before
    ``first_day``, the first day of the history, which may cut the first period
    short.  Periods of seven days are the Monday-to-Sunday weeks.
    """
    if days == 7:
        return week_start(day)
    origin = following_day(previous_sunday(_date_lit(first_day)))
    number = F.floor(F.datediff(_col(day), origin) / days).cast("int")
    return F.date_add(origin, number * days)


def wide_name_to_day(name) -> Column:
    """Date written in a ``d_M_d_yy`` column name, NULL if it is not a real date.

    Month and day take one or two digits, years ``yy`` mean ``20yy``;
    impossible dates such as ``d_2_30_20`` give NULL.
    """
    c = _col(name)
    m = F.regexp_extract(c, WIDE_DAY_NAME_PATTERN, 1)
    d = F.regexp_extract(c, WIDE_DAY_NAME_PATTERN, 2)
    y = F.regexp_extract(c, WIDE_DAY_NAME_PATTERN, 3)
    text = F.concat(F.lit("20"), y, F.lit("-"), m, F.lit("-"), d)
    return F.when(c.rlike(WIDE_DAY_NAME_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def wide_name_to_date(name: str) -> _dt.date | None:
    """Driver-side twin of :func:`wide_name_to_day` for resolving a schema's column names."""
    import re

    m = re.match(WIDE_DAY_NAME_PATTERN, name)
    if not m:
        return None
    month, day, yy = (int(g) for g in m.groups())
    try:
        return _dt.date(2000 + yy, month, day)
    except ValueError:
        return None
