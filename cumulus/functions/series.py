"""Per-series computations on ``ARRAY<DOUBLE>`` columns.

A cumulative series is held as one array per row, one element per day in day
order.  All functions here are built-in higher-order functions, evaluated in
the JVM next to the data: a whole series is repaired, differenced or scored
inside the task that read its row, with no shuffle and no Python.

Repair rule (``repair_dips``), with raw values ``v`` and repaired ``r``::

    r[0] = v[0]
    r[i] = v[i]                              if v[i] >= r[i-1]
         = floor((r[i-1] + v[j]) / 2)        else, j = first later index with v[j] >= r[i-1]
         = r[i-1]                            if there is no such j

The rule is sequential, so a dip climbs back by repeated halving
(10,4,5,6,21 -> 10,15,18,19,21), spikes are trusted (1,100,2,3 -> 1,100,100,100)
and fractional series follow the same steps (1.5,1.2,1.3,1.7 -> 1.5,1.0,1.3,1.7).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    The optimizer may inline a column's defining expression into a later
    lambda; a lambda evaluated per array element would then recompute it for
    every element.  Binding the value first keeps the cost at one evaluation.
    """
    return F.transform(F.array(value), body).getItem(0)


_CHANGE = "array<struct<i:int,r:double>>"


def repair_dips(values) -> Column:
    """Repaired copy of a cumulative series held in an array.

    One left-to-right ``aggregate`` carries the previous repaired value.  The
    look-ahead for a dip is searched once and cached while the threshold only
    rises, which is always the case for whole numbers, so a series costs
    O(length) plus one scan per dip.  A dip that never recovers turns into a
    flat tail that is not searched again.  Only changed positions are
    accumulated; the final ``transform`` writes them over the raw values.
    """
    return let(_col(values), _repair_or_keep)


def _repair_or_keep(v: Column) -> Column:
    # A series that never falls is its own repair; sort_array runs natively.
    return F.when(F.sort_array(v) == v, v).otherwise(_repair_bound(v))


def _repair_bound(v: Column) -> Column:
    n = F.size(v)
    init = F.struct(
        F.lit(0).alias("i"),
        F.lit(None).cast("double").alias("r"),
        F.lit(None).cast("int").alias("tail"),
        F.lit(None).cast("double").alias("la"),
        F.lit(-1).alias("la_i"),
        F.lit(None).cast("double").alias("th"),
        F.array().cast(_CHANGE).alias("chg"),
    )

    def step(acc, x):
        i, prev = acc["i"], acc["r"]
        kept = (i == 0) | (x >= prev)
        in_tail = acc["tail"].isNotNull()
        dip = ~kept & ~in_tail
        cache_ok = (acc["la_i"] > i) & (prev >= acc["th"]) & (acc["la"] >= prev)
        search = F.aggregate(
            F.slice(v, i + 2, n),
            F.struct(F.lit(None).cast("double").alias("v"), i.alias("k")),
            lambda a, y: F.when(
                a["v"].isNull(),
                F.struct(F.when(y >= prev, y).alias("v"), (a["k"] + 1).alias("k")),
            ).otherwise(a),
        )
        found = (
            F.when(dip & ~cache_ok, search)
            .when(dip, F.struct(acc["la"].alias("v"), acc["la_i"].alias("k")))
            .otherwise(F.struct(F.lit(None).cast("double").alias("v"), F.lit(-1).alias("k")))
        )

        def advance(f):
            halved = F.floor((prev + f["v"]) / 2).cast("double")
            r_new = F.when(kept, x).when(dip & f["v"].isNotNull(), halved).otherwise(prev)
            return F.struct(
                (i + 1).alias("i"),
                r_new.alias("r"),
                F.when(in_tail, acc["tail"]).when(dip & f["v"].isNull(), i).alias("tail"),
                F.when(dip, f["v"]).otherwise(acc["la"]).alias("la"),
                F.when(dip, f["k"]).otherwise(acc["la_i"]).alias("la_i"),
                F.when(dip & ~cache_ok, prev).otherwise(acc["th"]).alias("th"),
                F.when(
                    dip & f["v"].isNotNull(),
                    F.concat(acc["chg"], F.array(F.struct(i.alias("i"), halved.alias("r")))),
                )
                .otherwise(acc["chg"])
                .alias("chg"),
            )

        simple = F.struct(
            (i + 1).alias("i"),
            x.alias("r"),
            acc["tail"].alias("tail"),
            acc["la"].alias("la"),
            acc["la_i"].alias("la_i"),
            acc["th"].alias("th"),
            acc["chg"].alias("chg"),
        )
        return F.when(kept, simple).otherwise(let(found, advance))

    def finish(res):
        def pick(x, i):
            changed = F.aggregate(
                res["chg"],
                F.lit(None).cast("double"),
                lambda a, c: F.when(c["i"] == i, c["r"]).otherwise(a),
            )
            return F.when(res["tail"].isNotNull() & (i >= res["tail"]), res["r"]).otherwise(
                F.coalesce(changed, x)
            )

        return F.transform(v, pick)

    return F.aggregate(v, init, step, finish)


def increments(values) -> Column:
    """Daily increase of a cumulative array; the first day is measured from zero."""
    return let(
        _col(values), lambda v: F.transform(v, lambda x, i: x - F.coalesce(F.get(v, i - 1), F.lit(0.0)))
    )


def _slope(n: Column, sx: Column, sxx: Column, sy: Column, sxy: Column) -> Column:
    n = n.cast("double")
    den = n * sxx - sx * sx
    return F.when(den != 0, (n * sxy - sx * sy) / den)


def trend_slope(repaired) -> Column:
    """Least-squares slope, with intercept, of a series' daily increase over time.

    The points are ``(0, r[0])`` and ``(i, r[i+1] - r[i])``, so x runs
    0, 0, 1, 2, ...  The sums are reduced to closed forms of the array
    length, the last value and one sum over the array
    (``sum xy = (n-2) r[n-1] - sum r[1..n-2]``), so for whole-number series
    every sum is an exact integer and the only rounding is the final division.
    NULL when x has no spread (one or two days).
    """
    return let(_col(repaired), _slope_bound)


def _slope_bound(r: Column) -> Column:
    n = F.size(r).cast("double")
    last = F.element_at(r, -1)
    m = n - 2  # x takes the values 0..m
    sx = m * (m + 1) / 2
    sxx = m * (m + 1) * (2 * m + 1) / 6
    middle = F.aggregate(
        F.slice(r, 2, F.greatest(F.size(r) - 2, F.lit(0))), F.lit(0.0), lambda a, x: a + x
    )
    sxy = m * last - middle
    return F.when(F.size(r) >= 3, _slope(n, sx, sxx, last, sxy))


def trend_slope_plain_x(repaired) -> Column:
    """Slope of the daily increase with the day index 0, 1, 2, ... as x; NULL below two days."""
    return let(_col(repaired), _plain_slope_bound)


def _plain_slope_bound(r: Column) -> Column:
    n = F.size(r).cast("double")
    last = F.element_at(r, -1)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    head = F.aggregate(
        F.slice(r, 1, F.greatest(F.size(r) - 1, F.lit(0))), F.lit(0.0), lambda a, x: a + x
    )
    sxy = (n - 1) * last - head
    return F.when(F.size(r) >= 2, _slope(n, sx, sxx, last, sxy))


def first_null_position(values) -> Column:
    """0-based position of the first NULL element, or NULL when there is none."""
    v = _col(values)
    p = F.array_position(F.transform(v, lambda x: x.isNull()), True)
    return F.when(p > 0, (p - 1).cast("int"))
