"""The merged series kept from a stream of updates."""

from __future__ import annotations

import datetime as dt

from cumulus.operators.updates import merge_series, merged_long

DAY = dt.date(2020, 1, 22)


def test_each_series_is_merged_once(spark):
    # Made-up rows: A comes twice, B has two different rows, C has no first value; their updates are a NULL and two values.
    schema = "State string, Country string, Lat double, Long double, d_1_22_20 double, d_1_23_20 double"
    rows = [(None, "A", 0.0, 0.0, 1.0, None), (None, "A", 0.0, 0.0, 1.0, None), ("s", "B", 0.0, 0.0, 5.0, 6.0), ("s", "B", 0.0, 0.0, 5.0, 7.0), ("s", "C", 0.0, 0.0, None, 2.0)]
    wide = spark.createDataFrame(rows, schema)
    schema = "update_id long, State string, Country string, day date, value double, received_at timestamp_ntz"
    at = dt.datetime(2020, 2, 1)
    feed = spark.createDataFrame([(1, None, "A", DAY, None, at), (2, "s", "B", DAY, 8.0, at), (3, "s", "C", DAY, 9.0, at)], schema)
    long = merged_long(merge_series(wide, wide.columns[4:], DAY, feed))
    assert sorted(map(tuple, long.collect()), key=repr) == [("s", "C", DAY, 9.0, "update"), (None, "A", DAY, 1.0, "wide")]
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "transform(" in line]
