"""Queries without an exact answer: sampling, approximate quantiles, iterated repair."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cumulus.functions.series import repair_dips
from cumulus.plans import series_jobs as J
from tests.compare import duck


def test_sample_size_is_binomial_and_repeatable(spark, data_root):
    d = f"{data_root}/sf0.1"
    n = J.kept_series(spark, d).count()
    first = sorted(map(repr, J.sample_series_for_review(spark, d).collect()))
    again = sorted(map(repr, J.sample_series_for_review(spark, d).collect()))
    f = 0.01
    assert abs(len(first) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert first == again


def test_approx_quantiles_are_members_within_rank_tolerance(spark, sf001):
    got = {(r.continent, r.week_start): r for r in J.approx_increment_quantiles(spark, sf001).collect()}
    sql = J._SERIES_BASE + """
    SELECT grp.continent, CAST(date_trunc('week', inc.day) AS DATE) AS week_start, inc.increment
    FROM inc JOIN grp ON grp.country = inc.Country
    """
    values = defaultdict(list)
    for c, w, x in duck(sql, sf001)[1]:
        values[(c, w)].append(x)
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert hi > 0 and v in xs
            # Some position of v in the sorted values lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (key, q, v, lo, hi, n)


def test_iterated_repair_reaches_a_fixed_point(spark, sf001):
    from cumulus.operators.series import iterative_repair

    # Keys repeat across rows, so each row gets its own id for this check.
    series = J.kept_series(spark, sf001).withColumn("sid", F.monotonically_increasing_id())
    out = iterative_repair(series, keys=["sid"])
    per_series = out.groupBy("sid", "passes").agg(
        F.array_sort(F.collect_list(F.struct("day", "repaired"))).alias("s")
    ).withColumn("r", F.transform("s", lambda e: e["repaired"]))
    rows = per_series.select("passes", "r", repair_dips("r").alias("again")).collect()
    assert rows
    for r in rows:
        assert r.passes <= 64
        if r.passes < 64:
            assert list(r.again) == list(r.r)
        if all(float(x).is_integer() for x in r.r):
            assert r.passes <= 1


def test_sample_does_not_depend_on_the_split_of_the_input(spark, data_root):
    d = f"{data_root}/sf0.01"
    draw = lambda: sorted(map(repr, J.sample_series_for_review(spark, d, fraction=0.2).collect()))
    first = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert draw() == first and first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sample_sends_the_drawn_rows_and_not_the_series(spark, tmp_path):
    days = [F.lit(1.0).alias(f"d_1_{d}_20") for d in range(22, 32)]
    wide = spark.range(20000).select(F.lit("P").alias("State"), F.col("id").cast("string").alias("Country"), F.lit(0.0).alias("Lat"), F.lit(0.0).alias("Long"), *days)
    wide.write.parquet(f"{tmp_path}/series_wide.parquet")
    drawn = J.sample_series_for_review(spark, str(tmp_path))
    assert drawn.collect()
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan.split("Initial Plan")[0]
