"""Clusters of one number per row against the best ones that rows allow."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.operators.clusters import best_cuts, cluster_values
from cumulus.plans import update_jobs as J


def least_spread(values: np.ndarray, k: int) -> float:
    return best_cuts(np.ones(len(values)), np.sort(values), k)[1]


def by_trying(values: np.ndarray, k: int) -> float:
    """The least squared distances over every way to cut the sorted values."""
    from itertools import combinations

    values = np.sort(values)
    ways = ([0, *cuts, len(values)] for cuts in combinations(range(1, len(values)), min(k, len(values)) - 1))
    return min(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(way, way[1:])) for way in ways)


def test_best_cuts_of_few_values():
    rng = np.random.RandomState(1)
    for _ in range(20):
        values = rng.standard_cauchy(rng.randint(1, 12))
        assert least_spread(values, 3) == pytest.approx(by_trying(values, 3), abs=1e-9)


def test_clusters_are_near_the_best(spark):
    rng = np.random.RandomState(2)
    groups = {
        "wide": rng.standard_cauchy(3000),
        "far": np.concatenate([rng.normal(0, 1, 2000), [1e6, 1e6 + 1, -1e7]]),
        "same": np.full(500, 0.1),
        "few": np.repeat([1.0, 1.0 + 1e-15, 5.0], 40),
        "even": rng.uniform(0, 1, 2500),
    }
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    clusters = cluster_values(rows, "g", "v")
    placed = rows.join(clusters, "g").where("v BETWEEN low AND high")
    assert placed.count() == rows.count()
    spread = {r.g: (r.s, r.k) for r in placed.groupBy("g").agg(F.sum(F.pow(F.col("v") - F.col("centre"), 2)).alias("s"), F.count_distinct("cluster").alias("k")).collect()}
    for g, values in groups.items():
        assert spread[g][1] == min(4, len(set(values)))
        assert spread[g][0] <= 1.1 * least_spread(values, 4) + 1e-20
    assert cluster_values(rows.limit(0), "g", "v").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_monthly_trend_clusters(spark, data_root, folder):
    rows = J.monthly_trend_clusters(spark, f"{data_root}/{folder}").na.fill("none", "State").toPandas()
    table = J.repaired_series_table(spark, f"{data_root}/{folder}").na.fill("none", "State").toPandas()
    assert not rows.duplicated(["month", "State", "Country"]).any()
    expected = {}
    for (state, country, month), days in table.assign(month=[d.replace(day=1) for d in table["day"]]).groupby(["State", "Country", "month"], dropna=False):
        if len(days) > 1 and days["increment"].sum() > 0:
            slope = np.polyfit([d.day for d in days["day"]], days["increment"], 1)[0]
            expected[state, country, month] = slope / days["increment"].mean()
    found = {(r.State, r.Country, r.month): r.trend for r in rows.itertuples()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], rel=1e-6, abs=1e-9) for key in expected)
    for _, month in rows.groupby("month"):
        spread = ((month["trend"] - month["centre"]) ** 2).sum()
        assert spread <= 1.1 * least_spread(month["trend"].to_numpy(), 4) + 1e-12
        limits = month.groupby("cluster")["trend"].agg(["min", "max"])
        assert list(limits.index) == list(range(1, len(limits) + 1)) and (limits["min"].to_numpy()[1:] > limits["max"].to_numpy()[:-1]).all()
        assert np.allclose(month.groupby("cluster")["trend"].mean(), month.groupby("cluster")["centre"].first())
