"""Series-level operators: repair, increments, scores and per-series summaries.

Input is a *series frame*: key columns, ``first_day`` and ``series_values``
(``ARRAY<DOUBLE>``, one element per consecutive day), as produced by the
readers in :mod:`cumulus.sources.wide` or by :func:`long_to_series`.  Every
operator here is a narrow projection: it runs where the row was read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import ensure_checkpoint_dir
from cumulus.functions import series as S
from cumulus.functions.series import let
from cumulus.sources.wide import series_to_long

KEYS = ["State", "Country"]


def with_repaired(series: DataFrame, src: str = "series_values", dst: str = "repaired") -> DataFrame:
    """Add the repaired copy of a series array."""
    return series.withColumn(dst, S.repair_dips(src))


def with_increments(series: DataFrame, src: str = "repaired", dst: str = "increments") -> DataFrame:
    """Add the daily increments of an array, the first day measured from zero."""
    return series.withColumn(dst, S.increments(src))


def with_slope(series: DataFrame, src: str = "repaired", plain_x: bool = False) -> DataFrame:
    """Add ``slope``: the trend of the daily increase of the repaired series."""
    f = S.trend_slope_plain_x if plain_x else S.trend_slope
    return series.withColumn("slope", f(src))


def repaired_long(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``keys, day, raw_value, repaired``: one row per series row and day."""
    zipped = with_repaired(series).select(
        *keys, "first_day", F.arrays_zip(F.col("series_values").alias("raw_value"), "repaired").alias("_z")
    )
    return series_to_long(zipped, keys, "_z", "_p").select(
        *keys, "day", F.col("_p.raw_value").alias("raw_value"), F.col("_p.repaired").alias("repaired")
    )


def increments_long(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``keys, day, increment`` of the repaired series."""
    inc = with_increments(with_repaired(series))
    return series_to_long(inc, keys, "increments", "increment").select(*keys, "day", "increment")


def repair_summary(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """How much the repair changed each series.

    ``falls`` counts raw falls, ``changed_days`` the days whose repaired value
    differs from the raw one, ``max_fall`` the largest raw fall (0 if none)
    and ``total_adjustment`` the sum of absolute changes.
    """
    r = with_repaired(series)

    def summarise(b):
        v = b["v"]
        falls = F.filter(F.transform(v, lambda x, i: F.coalesce(F.get(v, i - 1) - x, F.lit(0.0))), lambda d: d > 0)
        pairs = F.arrays_zip(v.alias("v"), b["r"].alias("r"))
        return F.struct(
            F.size(falls).cast("int").alias("falls"),
            F.size(F.filter(pairs, lambda p: p["v"] != p["r"])).cast("int").alias("changed_days"),
            F.coalesce(F.array_max(falls), F.lit(0.0)).alias("max_fall"),
            F.aggregate(pairs, F.lit(0.0), lambda a, p: a + F.abs(p["r"] - p["v"])).alias("total_adjustment"),
        )

    both = F.struct(F.col("series_values").alias("v"), F.col("repaired").alias("r"))
    return r.select(*keys, let(both, summarise).alias("_s")).select(*keys, "_s.*")


def ending_in_dip(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Series whose last fall never recovers, with the value carried flat to the end.

    The flat tail starts at the first day ``i`` with ``v[i] < r[i-1]`` after
    which no raw value reaches ``r[i-1]``; it is the longest suffix of days in
    which the raw value is below the repaired value carried into it.
    """
    r = with_repaired(series).select(*keys, "first_day", F.col("series_values").alias("_v"), F.col("repaired").alias("_r"))

    def tail_of(b):
        v, rep = b["v"], b["r"]
        n = F.size(v)
        # Day i >= 1 is in the unrecovered tail when every v[j], j >= i, is below
        # r[i-1]; such days form a suffix.  Scan from the last day backwards with
        # the running maximum of v, moving the tail start while the test holds.
        init = F.struct((n - 1).alias("i"), F.lit(None).cast("double").alias("m"), n.alias("t"), F.lit(True).alias("on"))

        def step(a, x):
            m = F.greatest(a["m"], x)
            holds = a["on"] & (a["i"] >= 1) & (m < F.get(rep, a["i"] - 1))
            return F.struct(
                (a["i"] - 1).alias("i"),
                m.alias("m"),
                F.when(holds, a["i"]).otherwise(a["t"]).alias("t"),
                holds.alias("on"),
            )

        return F.aggregate(F.reverse(v), init, step)["t"].cast("int")

    both = F.struct(F.col("_v").alias("v"), F.col("_r").alias("r"))
    out = r.select(*keys, "first_day", "_v", "_r", let(both, tail_of).alias("_t"), F.size("_v").alias("_n"))
    out = out.where(F.col("_t") < F.col("_n"))
    return out.select(
        *keys,
        F.date_add("first_day", F.col("_t")).alias("tail_start"),
        F.get(F.col("_r"), F.col("_t") - 1).alias("carried"),
        F.element_at("_v", -1).alias("last_raw"),
        (F.col("_n") - F.col("_t")).cast("int").alias("tail_days"),
    )


def weekly_reporting(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Series that move on at most one day per Monday-to-Sunday week.

    Such series report weekly totals on one day, so their daily increase is
    zero on the other days; daily statistics over them mislead.  A series is
    listed when it moves on at least two days and never twice in one week.
    ``moving_days`` counts days with a positive repaired increase,
    ``active_weeks`` the weeks holding them.
    """
    inc = with_increments(with_repaired(series))
    # Day i lies in week floor((i + offset) / 7), offset = weekday of the first day (Monday 0).
    offset = F.pmod(F.dayofweek("first_day") + 5, F.lit(7))
    weeks = F.transform(
        F.filter(F.transform("increments", lambda x, i: F.struct(x.alias("x"), i.alias("i"))), lambda e: e["x"] > 0),
        lambda e: F.floor((e["i"] + offset) / 7),
    )
    out = inc.select(
        *keys,
        F.size(weeks).cast("int").alias("moving_days"),
        F.size(F.array_distinct(weeks)).cast("int").alias("active_weeks"),
    )
    return out.where((F.col("moving_days") >= 2) & (F.col("moving_days") == F.col("active_weeks")))


def doubling_time(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days the repaired count took to double up to the last day.

    ``half_day`` is the latest day whose repaired value is at most half the
    last value; NULL (and NULL ``doubling_days``) when the last value is 0 or
    no such day exists.
    """
    r = with_repaired(series)

    def half_of(rep):
        last = F.element_at(rep, -1)
        half = F.array_max(F.transform(rep, lambda x, i: F.when(x <= last / 2, i)))
        return F.struct(last.alias("last"), F.when(last != 0, half).alias("_h"), F.size(rep).alias("_n"))

    out = r.select(*keys, "first_day", let(F.col("repaired"), half_of).alias("_d")).select(
        *keys, "first_day", "_d.*"
    )
    return out.select(
        *keys,
        "last",
        F.date_add("first_day", F.col("_h")).alias("half_day"),
        (F.col("_n") - 1 - F.col("_h")).cast("int").alias("doubling_days"),
    )


def rolling_mean(values: Column, window: int) -> Column:
    """Trailing sum (``s``) and count (``days``) over the last ``window`` elements of an array."""
    return let(values, lambda v: _rolling_bound(v, window))


def _rolling_bound(values: Column, window: int) -> Column:
    return F.transform(
        values,
        lambda x, i: F.struct(
            F.aggregate(
                F.slice(values, F.greatest(i - (window - 1), F.lit(0)) + 1, F.least(i + 1, F.lit(window))),
                F.lit(0.0),
                lambda a, y: a + y,
            ).alias("s"),
            F.least(i + 1, F.lit(window)).cast("int").alias("days"),
        ),
    )


def rolling_increments(series: DataFrame, window: int = 7, keys: Sequence[str] = KEYS) -> DataFrame:
    """Trailing ``window``-day mean of the repaired daily increase, per series and day."""
    inc = with_increments(with_repaired(series)).withColumn("_roll", rolling_mean(F.col("increments"), window))
    return series_to_long(inc, keys, "_roll", "_m").select(
        *keys,
        "day",
        (F.col("_m.s") / F.col("_m.days")).alias("mean7"),
        F.col("_m.days").alias("days"),
    )


def increment_anomalies(
    series: DataFrame, lookback: int = 28, min_days: int = 14, sigmas: float = 3.0, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Days whose daily increase is far above the series' own recent level.

    For each day with at least ``min_days`` of the previous ``lookback`` days
    present, ``m`` and ``s`` are the mean and sample deviation of those
    increments; the day is flagged when its increment exceeds ``m + sigmas*s``
    and is positive.

    The deviation is summed from the mean of each day's own window, so one huge
    increase leaves no rounding error in later windows.
    """
    inc = with_increments(with_repaired(series))

    def scan(v):
        def level(x, i):
            start, days = F.greatest(i - lookback, F.lit(0)), F.least(i, F.lit(lookback))
            window = F.slice(v, start + 1, days)

            def test(w):
                return let(F.aggregate(w, F.lit(0.0), lambda total, y: total + y) / days, lambda mean: spread_of(w, mean))

            def spread_of(w, mean):
                squares = F.aggregate(w, F.lit(0.0), lambda total, y: total + (y - mean) * (y - mean))
                return F.struct(i.alias("i"), x.alias("inc"), mean.alias("m"), F.sqrt(squares / (days - 1)).alias("s"))

            return F.when((i >= min_days) & (x > 0), let(window, test))

        return F.filter(F.transform(v, level), lambda d: d.isNotNull() & (d["inc"] > d["m"] + sigmas * d["s"]))

    # The expression is exploded itself: for a column, Spark adds a filter on the array's size, which scans every series again.
    return inc.select(*keys, "first_day", F.explode(let(F.col("increments"), scan)).alias("_x")).select(
        *keys,
        F.date_add("first_day", F.col("_x.i")).alias("day"),
        F.col("_x.inc").alias("increment"),
        F.col("_x.m").alias("baseline_mean"),
        F.col("_x.s").alias("baseline_stdev"),
    )


def iterative_repair(
    series: DataFrame, max_passes: int = 64, keys: Sequence[str] = KEYS, passes_per_round: int = 4
) -> DataFrame:
    """Apply the repair repeatedly until a pass changes nothing, at most ``max_passes`` times.

    Whole-number series are fixed points after one pass; fractional series
    can need more.  Passes run in rounds of ``passes_per_round`` array
    expressions.  After each round the state is checkpointed to the shared
    folder (cutting the lineage), rows that became stable are set aside, and
    only the rows still changing go into the next round.  ``passes`` counts
    the passes that changed a row.
    """
    ensure_checkpoint_dir(series.sparkSession)
    cur = series.select(
        *keys, "first_day", F.col("series_values").alias("_cur"), F.lit(0).alias("passes"),
        F.lit(False).alias("_stable"),
    )
    finished = []
    done = 0
    while True:
        for _ in range(min(passes_per_round, max_passes - done)):
            nxt = F.when(F.col("_stable"), F.col("_cur")).otherwise(S.repair_dips("_cur"))
            cur = cur.withColumn("_next", nxt)
            changed = ~F.col("_stable") & (F.col("_next") != F.col("_cur"))
            cur = cur.select(
                *keys,
                "first_day",
                F.col("_next").alias("_cur"),
                (F.col("passes") + F.when(changed, 1).otherwise(0)).alias("passes"),
                (F.col("_stable") | ~changed).alias("_stable"),
            )
            done += 1
        if done >= max_passes:
            finished.append(cur)
            break
        cur = cur.checkpoint(eager=True)
        finished.append(cur.where(F.col("_stable")))
        cur = cur.where(~F.col("_stable"))
        if cur.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return series_to_long(out, [*keys, "passes"], "_cur", "repaired").select(
        *keys, "day", "repaired", F.col("passes").cast("int").alias("passes")
    )


def long_to_series(long: DataFrame, keys: Sequence[str], day_col: str, value_col: str) -> DataFrame:
    """Gather long rows into a series frame, one array per key in day order.

    Days must be consecutive per key (fill gaps first).  Per key the group is
    bounded by the number of days in the history.
    """
    grouped = long.groupBy(*keys).agg(
        F.min(day_col).alias("first_day"),
        F.array_sort(F.collect_list(F.struct(F.col(day_col).alias("d"), F.col(value_col).alias("v")))).alias("_s"),
    )
    return grouped.select(*keys, "first_day", F.transform("_s", lambda s: s["v"]).alias("series_values"))


def silent_gaps(series: DataFrame, min_days: int = 7, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days on which a series repeats its previous value for ``min_days`` or more days in a row.

    A NULL day takes the previous day's value.  A series that has always been 0
    has not begun, so its days do not count.  Output: ``keys, day, value,
    gap_start, gap_days``, a row per day of each gap.
    """
    run_type = "array<struct<start:int,days:int,value:double>>"
    start = F.struct(
        F.lit(0).alias("i"), F.lit(None).cast("double").alias("last"), F.lit(False).alias("begun"), F.lit(0).alias("days"), F.array().cast(run_type).alias("runs")
    )

    def closed(a):
        run = F.struct((a["i"] - a["days"]).alias("start"), a["days"].alias("days"), a["last"].alias("value"))
        return F.when(a["days"] >= min_days, F.concat(a["runs"], F.array(run))).otherwise(a["runs"])

    def step(a, x):
        value = F.coalesce(x, a["last"])
        silent = a["begun"] & (value == a["last"])
        return F.struct(
            (a["i"] + 1).alias("i"),
            value.alias("last"),
            (a["begun"] | (value != 0)).alias("begun"),
            F.when(silent, a["days"] + 1).otherwise(0).alias("days"),
            F.when(silent, a["runs"]).otherwise(closed(a)).alias("runs"),
        )

    runs = series.select(*keys, "first_day", F.explode(F.aggregate("series_values", start, step, closed)).alias("_g"))
    days = runs.select("*", F.explode(F.sequence(F.lit(0), F.col("_g.days") - 1)).alias("_d"))
    gap_start = F.date_add("first_day", F.col("_g.start"))
    return days.select(
        *keys, F.date_add(gap_start, F.col("_d")).alias("day"), F.col("_g.value").alias("value"), gap_start.alias("gap_start"), F.col("_g.days").alias("gap_days")
    )
