"""Operators on typed daily bulletins of reporting areas.

A bulletin is one row per area (``stato``) and report time (``data``) with
current and cumulative counters and a ``published_at`` receipt time.  Rows can
be redelivered, corrected later, missing, or out of order; these operators
merge corrections, find gaps and flag falling cumulative counters.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import timestamp_to_day

BULLETIN_COLUMNS = [
    "data",
    "stato",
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
    "note_it",
    "note_en",
]
# The four cumulative counters of a bulletin, in report order.
CUMULATIVE_COUNTERS = ["dimessi_guariti", "deceduti", "totale_casi", "tamponi"]


def with_day(df: DataFrame, ts_col: str = "data", day_col: str = "day") -> DataFrame:
    """Add the calendar day of the report time."""
    return df.withColumn(day_col, timestamp_to_day(ts_col))


def latest_bulletins(bulletins: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One bulletin per area and report day: the most recently published one.

    Ties on ``published_at`` go to the larger ``tamponi``, then the larger
    ``dimessi_guariti`` (NULL lowest), then the later ``data``; the remaining
    columns only order rows that agree on all of these, so the pick is
    independent of row order and of how often a row was delivered, and
    rerunning it on its own output is a no-op.  ``row_number() = 1`` over the
    (area, day) window lets Spark pre-limit each task's rows before the
    shuffle; a window partition holds one area's bulletins of one day.  Columns
    ``within`` keep several selections apart and come first in the result.
    """
    rest = [c for c in BULLETIN_COLUMNS if c not in ("data", "stato", "tamponi", "dimessi_guariti")]
    order = [
        F.col("published_at").desc(),
        F.col("tamponi").desc_nulls_last(),
        F.col("dimessi_guariti").desc_nulls_last(),
        F.col("data").desc(),
        *[F.col(c).desc_nulls_last() for c in rest],
    ]
    w = Window.partitionBy(*within, "stato", "day").orderBy(*order)
    picked = with_day(bulletins).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return picked.select(
        *within,
        "stato",
        "day",
        *[c for c in BULLETIN_COLUMNS if c != "stato"],
        "published_at",
    )


def bulletin_versions(bulletins: DataFrame) -> DataFrame:
    """Every version of an area's bulletin of a day, with the time span in which it was the valid one.

    A version holds from its own publication (``valid_from``) to that of the
    next one (``valid_to``, NULL for the last).  Of bulletins published at the
    same moment only the one that ``latest_bulletins`` picks counts, and one
    that repeats all figures and notes of the version before it is none of its
    own; a return to earlier figures is.  ``bulletins_known_at`` reads the
    result.
    """
    facts = [c for c in BULLETIN_COLUMNS if c != "stato"]
    rows = latest_bulletins(bulletins.withColumn("valid_from", F.col("published_at")), within=["valid_from"])
    w = Window.partitionBy("stato", "day").orderBy("valid_from")
    same = F.lag(F.struct(*facts)).over(w).eqNullSafe(F.struct(*facts))
    versions = rows.withColumn("_same", same).where(~F.col("_same"))
    return versions.select(
        "stato", "day", F.row_number().over(w).alias("version"), "valid_from", F.lead("valid_from").over(w).alias("valid_to"), *facts
    )


def bulletins_known_at(versions: DataFrame, moment: str | datetime.datetime) -> DataFrame:
    """The bulletins that were valid at ``moment``, one per area and day, to rerun a report as of then."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumn("published_at", F.col("valid_from")).drop("version", "valid_from", "valid_to")


def balance_errors(latest: DataFrame) -> DataFrame:
    """Figures that contradict others of their bulletin or of the day before: ``stato, day, rule, reported, expected``.

    ``latest`` holds one bulletin per area and day.  Rules that look at the day
    before are not tested without a bulletin of that very day, and no rule is
    tested when one of its figures is NULL.
    """
    w = Window.partitionBy("stato").orderBy("day")
    follows = F.lag("day").over(w) == F.date_sub("day", 1)
    figure = lambda c: F.col(c).cast("long")
    change = lambda c: figure(c) - F.when(follows, F.lag(figure(c)).over(w))
    rules = {
        "hospital": ("totale_ospedalizzati", figure("ricoverati_con_sintomi") + figure("terapia_intensiva")),
        "positives": ("totale_positivi", figure("totale_ospedalizzati") + figure("isolamento_domiciliare")),
        "cases": ("totale_casi", figure("totale_positivi") + figure("dimessi_guariti") + figure("deceduti")),
        "positives_change": ("variazione_totale_positivi", change("totale_positivi")),
        "new_cases": ("nuovi_positivi", change("totale_casi")),
    }
    tests = [F.struct(F.lit(rule).alias("rule"), figure(c).alias("reported"), e.alias("expected")) for rule, (c, e) in rules.items()]
    return latest.select("stato", "day", F.array(*tests).alias("tests")).select("stato", "day", F.inline("tests")).where("reported <> expected")


def bulletin_gaps(bulletins: DataFrame) -> DataFrame:
    """Report days without a bulletin between an area's first and last bulletin.

    Gaps are found from consecutive distinct report days (``lead`` over the
    area's days), then each gap is expanded with ``sequence``; only missing
    days are materialised, never the full calendar.  ``run_length`` is the
    length of the gap the day belongs to.
    """
    days = with_day(bulletins).select("stato", "day").distinct()
    w = Window.partitionBy("stato").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("_next", "day") > 1).select(
        "stato",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("missing_day"),
        (F.datediff("_next", "day") - 1).cast("int").alias("run_length"),
    )
    return gaps


def counter_long(latest: DataFrame, counters: Sequence[str] = CUMULATIVE_COUNTERS) -> DataFrame:
    """Unpivot counters to ``stato, day, counter, value`` and drop NULL values."""
    stacked = latest.select(
        "stato",
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).cast("long").alias("value")) for c in counters])
        ).alias("_c"),
    ).select("stato", "day", "_c.counter", "_c.value")
    return stacked.where(F.col("value").isNotNull())


def counter_falls(latest: DataFrame, counters: Sequence[str] = CUMULATIVE_COUNTERS) -> DataFrame:
    """Days on which a cumulative counter is below its previous reported value.

    Per area and counter, NULL values are skipped and each value is compared
    with the value of the previous day that has one.  Equal values are not
    falls.
    """
    long = counter_long(latest, counters)
    w = Window.partitionBy("stato", "counter").orderBy("day")
    prev = long.select(
        "stato",
        "counter",
        "day",
        F.lag("day").over(w).alias("previous_day"),
        F.lag("value").over(w).alias("previous_value"),
        "value",
    )
    return prev.where(F.col("value") < F.col("previous_value"))


def national_totals(latest: DataFrame, counters: Sequence[str]) -> DataFrame:
    """``day`` and the sum of every cumulative counter over all areas, for each day of the calendar.

    An area keeps its latest value while it reports none.  So the total moves
    by each area's change since its previous value: the changes are summed per
    day and then over time, and no grid of areas and days is built.
    """
    earlier = Window.partitionBy("stato").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def change(counter: str):
        value = F.col(counter).cast("long")
        before = F.coalesce(F.last(value, ignorenulls=True).over(earlier), F.lit(0))
        return F.coalesce(value - before, F.lit(0)).alias(counter)

    changes = latest.select("day", *map(change, counters)).groupBy("day").agg(*[F.sum(c).alias(c) for c in counters])
    span = latest.agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = span.where("_a IS NOT NULL").select(F.explode(F.sequence("_a", "_b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counters])


def first_last_bulletin(bulletins: DataFrame) -> DataFrame:
    """Per area, its first and last bulletin by report day.

    Rows with NULL ``dimessi_guariti`` are skipped.  Among rows sharing the
    first or last day, the larger ``dimessi_guariti``, then ``tamponi``, wins
    at both ends.
    """
    counters = ["dimessi_guariti", "tamponi"]
    rows = with_day(bulletins).where(F.col("dimessi_guariti").isNotNull())
    values = [F.col(c).cast("long") for c in counters]
    # the largest negated day is the first one
    agg = rows.groupBy("stato").agg(
        F.max(F.struct((-F.unix_date("day")).alias("d"), *[v.alias(f"v{i}") for i, v in enumerate(values)])).alias("f"),
        F.max(F.struct(F.col("day").alias("d"), *[v.alias(f"v{i}") for i, v in enumerate(values)])).alias("l"),
    )
    return agg.select(
        "stato",
        F.date_from_unix_date(-F.col("f.d")).alias("first_day"),
        F.col("f.v0").alias("first_recovered"),
        F.col("f.v1").alias("first_tests"),
        F.col("l.d").alias("last_day"),
        F.col("l.v0").alias("last_recovered"),
        F.col("l.v1").alias("last_tests"),
    )
