"""Update-feed jobs against their reference SQL, plus approximate and upsert properties."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cumulus.plans import update_jobs as J
from tests.compare import assert_same

NAMES = [
    "dedupe_update_deliveries",
    "late_updates_report",
    "calendar_week_bucket",
    "approx_heavy_countries",
    "merge_series_updates",
    "restatement_diff",
    "repaired_series_table",
    "country_daily_totals",
    "reproduction_numbers",
    "group_trend_stats_extended",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(getattr(J, name)(spark, data_dir), sql, data_dir)


def test_approx_distinct_series_within_five_percent(spark, sf001):
    got = {r.Country: r.approx_series for r in J.approx_distinct_series_per_country(spark, sf001).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT Country, count(DISTINCT coalesce(State, chr(0) || 'null')) "
            f"FROM '{sf001}/series_updates.parquet' GROUP BY Country"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_dedupe_is_idempotent(spark, sf001):
    from cumulus.operators.updates import dedupe_deliveries

    once = J.dedupe_update_deliveries(spark, sf001)
    twice = dedupe_deliveries(once)
    assert once.count() == twice.count() == once.select("update_id").distinct().count()


def test_merge_rerun_leaves_table_unchanged(spark, sf001, tmp_path):
    table = str(tmp_path / "merged")
    first = sorted((tuple(r) for r in J.merge_series_updates(spark, sf001, table).collect()), key=repr)
    second = sorted((tuple(r) for r in J.merge_series_updates(spark, sf001, table).collect()), key=repr)
    assert first == second


def test_delays_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(J.late_updates_report(spark, sf001), J.LATE_UPDATES_REPORT_SQL, sf001)
        assert_same(J.restatement_diff(spark, sf001), J.RESTATEMENT_DIFF_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_continent_weekly_rates_add_up_to_the_last_values(spark, data_root):
    d = f"{data_root}/sf0.01"
    rates = J.continent_weekly_rates_from_updates(spark, d).collect()
    totals = {}
    for r in rates:
        assert r.week_start.weekday() == 0 and 1 <= r.days <= 7
        totals[r.continent] = totals.get(r.continent, 0) + r.mean_increase * r.days
    groups = [r for r in spark.read.parquet(f"{d}/country_groups.parquet").collect() if r.continent]
    expected = {}
    for series in J.repaired_arrays(spark, d).select("Country", "repaired").collect():
        for g in groups:
            if g.country == series.Country:
                expected[g.continent] = expected.get(g.continent, 0) + series.repaired[-1]
    assert totals == pytest.approx(expected)


def test_a_merged_series_is_one_row_until_it_is_repaired(spark, sf001):
    plan = J.repaired_arrays(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # a row per series and day would fill the tasks' memory
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_large_country_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "TASK_DAYS", 50)
    days = [float(d) for d in range(30)]
    names = ["State", "Country", "Lat", "Long", *(f"d_{i}" for i in range(30))]
    wide = spark.createDataFrame([(f"Place {i}", "Aland", 0.0, 0.0, *days) for i in range(40)], names)
    wide.write.parquet(f"{tmp_path}/series_wide.parquet")
    feed = "update_id long, State string, Country string, day date, value double, received_at timestamp_ntz"
    spark.createDataFrame([], feed).write.parquet(f"{tmp_path}/series_updates.parquet")
    table = J.repaired_series_table(spark, str(tmp_path), f"{tmp_path}/out")
    files = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 40 * 30
    assert max(files) <= 100
