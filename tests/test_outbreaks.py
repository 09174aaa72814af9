"""Outbreaks against chains followed place by place, on made-up places and on the tables."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cumulus.operators.outbreaks import outbreaks_of, positioned, rising
from cumulus.plans import update_jobs as J

WEEK = datetime.date(2020, 3, 2)


def apart(a, b) -> float:
    """Kilometres along the great circle between two (latitude, longitude) pairs."""
    (p, q), (r, s) = np.radians(a), np.radians(b)
    h = np.sin((r - p) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((s - q) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(h))


def chains(points: list, limit: float = 250) -> list[int]:
    """The smallest number of a point that each point reaches."""
    names = list(range(len(points)))
    near = [(i, j) for i in range(len(points)) for j in range(i) if apart(points[i], points[j]) <= limit]
    for _ in points:
        for i, j in near:
            names[i] = names[j] = min(names[i], names[j])
    return names


def same_groups(found: list, expected: list) -> bool:
    pairs = set(zip(found, expected))
    return len(pairs) == len(set(found)) == len(set(expected))


@pytest.mark.parametrize("spread", [0.02, 4.0, 40.0])
def test_outbreaks_are_all_that_chains_reach(spark, spread):
    rng = np.random.RandomState(int(spread))
    centres = np.array([[0.0, 0.0], [1.0, 2.0], [0.0, -2.25], [89.9, 10.0], [-40.0, 179.9], [-40.0, -179.0]])
    points = (centres[rng.randint(0, 6, 120)] + rng.normal(0, spread, (120, 2))).clip([-90, -180], [90, 180])
    points = [tuple(map(float, p)) for p in points] + [(5.0, 5.0)] * 3
    rows = [(WEEK, i, 1.0 + i, *p) for i, p in enumerate(points)] + [(WEEK, -1, 5.0, None, 3.0), (WEEK, -2, 5.0, float("nan"), 3.0)]
    places = spark.createDataFrame(rows, "week_start date, id int, increase double, lat double, lon double")
    found = sorted(outbreaks_of(positioned(places, "lat", "lon", 250), 250).collect(), key=lambda r: r.id)
    expected = chains(points)
    assert [r.id for r in found] == list(range(len(points)))
    assert same_groups([r.outbreak for r in found], expected)
    for r in found:
        own = [i for i, name in enumerate(expected) if name == expected[r.id]]
        assert r.places == len(own) and r.outbreak_increase == pytest.approx(sum(1.0 + i for i in own))


def test_rising_compares_with_the_week_before_only(spark):
    monday = lambda n: datetime.date(2020, 1, 20) + datetime.timedelta(7 * n)
    rows = [("a", monday(0), 500.0), ("a", monday(1), 60.0), ("a", monday(2), 90.0), ("a", monday(3), 134.0), ("b", monday(1), 49.0), ("b", monday(2), 50.0)]
    rows += [("b", monday(4), 50.0), ("c", monday(0), 900.0)]
    found = rising(spark.createDataFrame(rows, "key string, day date, increment double"), ["key"], monday(1)).collect()
    assert {(r.key, r.week_start) for r in found} == {("a", monday(2)), ("b", monday(4))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outbreak_clusters_of_the_tables(spark, data_root, folder):
    found = J.outbreak_clusters(spark, f"{data_root}/{folder}").toPandas()
    assert len(found) == len(found.drop_duplicates(["week_start", "State", "Country"]))
    wide = spark.read.parquet(f"{data_root}/{folder}/series_wide.parquet").select("State", "Country", "Lat", "Long", "d_1_22_20")
    at = {(r.State, r.Country): (r.Lat, r.Long) for r in wide.collect() if r.d_1_22_20 is not None}
    for _, week in found.groupby("week_start"):
        points = [at[s if s == s else None, c] for s, c in zip(week["State"], week["Country"])]
        assert same_groups(week["outbreak"].tolist(), chains(points))
        whole = week.groupby("outbreak")["increase"]
        assert (whole.transform("size") == week["places"]).all()
        assert whole.transform("sum").to_numpy() == pytest.approx(week["outbreak_increase"].to_numpy())
