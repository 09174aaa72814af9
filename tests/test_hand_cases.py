"""Hand-worked cases and properties of the core operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus.functions.series import increments, repair_dips, trend_slope
from cumulus.operators.trends import group_trend_stats, join_lookup, top_k_by_trend, scored_series
from cumulus.operators.weekly import weekly_rates


def brute_repair(v):
    """The repair rule written out step by step."""
    r = [v[0]]
    for i in range(1, len(v)):
        p = r[-1]
        if v[i] >= p:
            r.append(v[i])
            continue
        j = next((v[k] for k in range(i + 1, len(v)) if v[k] >= p), None)
        r.append(p if j is None else float(math.floor((p + j) / 2)))
    return r


def _repair(spark, rows):
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "id INT, v ARRAY<DOUBLE>")
    out = df.select("id", repair_dips("v").alias("r"), repair_dips(repair_dips("v")).alias("rr"),
                    increments(repair_dips("v")).alias("inc")).orderBy("id").collect()
    return out


@pytest.mark.parametrize(
    "raw,expected",
    [
        ([10, 4, 20], [10, 15, 20]),
        ([10, 4, 5, 6, 21], [10, 15, 18, 19, 21]),
        ([10, 4, 10], [10, 10, 10]),
        ([1, 100, 2, 3], [1, 100, 100, 100]),
        ([5, 3, 9, 2, 1], [5, 7, 9, 9, 9]),
        ([1.5, 1.2, 1.3, 1.7], [1.5, 1.0, 1.3, 1.7]),
    ],
)
def test_repair_examples(spark, raw, expected):
    assert list(_repair(spark, [raw])[0].r) == [float(x) for x in expected]


def test_dip_longer_than_64_days_keeps_halving_exactly(spark):
    raw = [1000.0] + [1.0] * 80 + [5000.0]
    assert list(_repair(spark, [raw])[0].r) == brute_repair(raw)


whole = st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=30)
fractional = st.lists(st.floats(min_value=0, max_value=50, allow_nan=False).map(lambda x: round(x, 1)), min_size=1, max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(whole, min_size=1, max_size=20))
def test_repair_laws_on_whole_numbers(spark, rows):
    for v, out in zip(rows, _repair(spark, rows)):
        r = list(out.r)
        assert r == brute_repair([float(x) for x in v])
        assert all(b >= a for a, b in zip(r, r[1:])), "repaired never falls"
        assert list(out.rr) == r, "repairing twice changes nothing"
        assert sum(out.inc) == r[-1], "increments sum to the last value"
        assert all(x >= 0 for x in out.inc)


@settings(max_examples=15, deadline=None)
@given(st.lists(fractional, min_size=1, max_size=10))
def test_repair_matches_the_rule_on_fractional_values(spark, rows):
    for v, out in zip(rows, _repair(spark, rows)):
        assert list(out.r) == brute_repair([float(x) for x in v])


def test_slope_uses_x_0_0_1_2_and_is_null_for_two_days(spark):
    df = spark.createDataFrame([([1.0, 3.0, 6.0, 10.0],), ([5.0, 7.0],)], "v ARRAY<DOUBLE>")
    got = [r.s for r in df.select(trend_slope("v").alias("s")).collect()]
    assert got[0] == pytest.approx(14 / 11)
    assert got[1] is None


def _days(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), a, b) for d, a, b in rows], "day DATE, a BIGINT, b BIGINT"
    )


def test_weekly_rates_hand_case(spark):
    # Made-up daily counters around an anchor of Monday 2024-01-01.
    rows = [
        ("2024-01-01", 2, 10), ("2024-01-07", 8, 40),
        ("2024-01-08", 9, 50), ("2024-01-10", 11, 60), ("2024-01-12", 5, 100),
        ("2024-01-15", 12, 130),
        ("2024-01-29", 20, 200),
        ("2024-02-05", 26, 260),
    ]
    got = weekly_rates(_days(spark, rows), [], ["a", "b"], ["ra", "rb"], anchor=dt.date(2024, 1, 1))
    assert sorted((r.week, str(r.start_day), r.ra, r.rb) for r in got.collect()) == [
        (1, "2024-01-01", 4.0, 20.0),
        (2, "2024-01-08", 1.0, 20.0),
        (3, "2024-01-13", 7.0, 30.0),
        (6, "2024-01-30", 6.0, 60.0),
    ]


def test_weekly_rates_mirror_days_before_anchor_and_tie_on_close_day(spark):
    rows = [("2023-12-29", 1, 1), ("2024-01-03", 6, 6), ("2024-01-03", 4, 9)]
    got = weekly_rates(_days(spark, rows), [], ["a", "b"], ["ra", "rb"], anchor=dt.date(2024, 1, 1)).collect()
    # All three rows are week 1; the close is the 01-03 row with the larger a.
    assert [(r.week, str(r.start_day), r.ra, r.rb) for r in got] == [(1, "2024-01-01", 2.0, 2.0)]


def test_data_starting_in_week_two_loses_that_week(spark):
    rows = [("2024-01-09", 5, 5), ("2024-01-16", 9, 9)]
    got = weekly_rates(_days(spark, rows), [], ["a", "b"], ["ra", "rb"], anchor=dt.date(2024, 1, 1)).collect()
    assert [(r.week, r.ra) for r in got] == [(3, 4.0)]


def _series(spark, rows, first=dt.date(2024, 1, 3)):
    return spark.createDataFrame(
        [(s, c, first, [float(x) for x in v]) for s, c, v in rows],
        "State STRING, Country STRING, first_day DATE, series_values ARRAY<DOUBLE>",
    )


def test_group_trend_stats_hand_case(spark):
    # Made-up series and lookup; C takes a place in the top 3 and is then dropped.
    series = _series(
        spark,
        [
            ("East", "A", [1, 3, 6, 10, 15, 21]),
            ("", "B, Republic", [2, 4, 1, 8, 12, 20]),
            ("", "C", [0, 0, 10, 30, 60, 100]),
            ("", "D", [50, 55, 58, 60, 61, 61]),
        ],
    )
    lookup = spark.createDataFrame([("A", "North"), ("B, Republic", "North"), ("D", "South")], "country STRING, continent STRING")
    got = sorted(tuple(r) for r in group_trend_stats(series, lookup, k=3).collect())
    assert [(g, str(w)) for g, w, *_ in got] == [("North", "2024-01-01"), ("North", "2024-01-08")]
    assert got[0][2:] == pytest.approx((5.4, 2.302173, 9.0, 3.0), abs=1e-6)
    assert got[1][2:] == pytest.approx((14.0, 0.0, 14.0, 14.0))


def test_top_k_ties_break_on_country_then_state_with_null_first(spark):
    series = _series(
        spark,
        [("b", "X", [1, 2, 3]), (None, "X", [1, 2, 3]), ("a", "W", [1, 2, 3]), ("z", "Y", [1, 5, 9])],
    )
    top = top_k_by_trend(scored_series(series), 3).orderBy("rank").collect()
    assert [(r.rank, r.State, r.Country) for r in top] == [(1, "z", "Y"), (2, "a", "W"), (3, None, "X")]


def test_lookup_join_is_exact_and_counts_repeated_rows(spark):
    chosen = spark.createDataFrame([("s", "Pelgalia"), ("t", "pelgalia")], "State STRING, Country STRING")
    lookup = spark.createDataFrame(
        [("Pelgalia", "Arvena"), ("Pelgalia", "Arvena"), (" Pelgalia", "Arvena")], "country STRING, continent STRING"
    )
    got = join_lookup(chosen, lookup).collect()
    assert sorted((r.State, r.continent) for r in got) == [("s", "Arvena"), ("s", "Arvena")]


def test_repaired_array_sums_to_group_daily_totals(spark):
    from cumulus.operators.trends import group_daily_totals

    placed = _series(spark, [("a", "X", [1, 2, 3]), ("b", "X", [5, 4, 6])]).withColumn("continent", F.lit("G"))
    placed = placed.withColumn("repaired", repair_dips("series_values"))
    got = sorted((str(r.day), r.total, r.series) for r in group_daily_totals(placed, "continent").collect())
    assert got == [("2024-01-03", 6.0, 2), ("2024-01-04", 7.0, 2), ("2024-01-05", 9.0, 2)]
