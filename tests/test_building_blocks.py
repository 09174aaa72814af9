"""Building blocks: ranking, CSV cells, closes, anomalies, published output and input spreading."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cumulus.config import spread
from cumulus.functions.csvtext import split_cells
from cumulus.operators.ranking import global_rank, top_k_per_group
from cumulus.operators.series import increment_anomalies, silent_gaps
from cumulus.operators.weekly import weekly_rates
from cumulus.plans.update_jobs import upsert_merged
from cumulus.sinks.tables import publish, read_current
from cumulus.sources.bulletin_lines import parse_bulletin_lines


def test_global_rank_numbers_every_row_across_partitions(spark):
    # Made-up scores with many ties, spread over many partitions.
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("score"), F.col("id").alias("key")
    )
    ranked, total = global_rank(df, [F.col("score").desc(), F.col("key").asc()])
    rows = ranked.orderBy("rank").collect()
    assert total == 5000
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    expected = sorted(((r.score, r.key) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.score, r.key) for r in rows] == expected


def test_top_k_per_group_keeps_k_rows_per_group(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    got = top_k_per_group(df, "g", [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.rank, r.v) for r in got) == [(0, 1, 999), (0, 2, 996), (1, 1, 997), (1, 2, 994), (2, 1, 998), (2, 2, 995)]


def test_split_cells_is_linear_and_keeps_quoted_commas(spark):
    # Made-up CSV lines; the last one holds 100,000 doubled quotes.
    lines = ['a,"b,c",d', '"x ""y"", z",,', "", "plain,line", 'k,"' + '""' * 100_000 + '",m']
    cells = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_cells("line")).collect()]
    assert cells[:4] == [["a", '"b,c"', "d"], ['"x ""y"", z"', "", ""], [""], ["plain", "line"]]
    assert [len(c) for c in cells[4]] == [1, 200_002, 1]


def test_weekly_rates_of_large_counters(spark):
    start = 6 * 10**17
    rows = [("a", dt.date(2020, 2, 24 + i), start + 7 * i, i) for i in range(3)] + [("a", dt.date(2020, 3, 2), start + 21, 3)]
    rates = weekly_rates(spark.createDataFrame(rows, "k string, day date, x long, y long"), ["k"], ["x", "y"], ["rx", "ry"])
    assert [(r.week, r.rx, r.ry) for r in rates.orderBy("week").collect()] == [(1, (start + 14) / 3, 2 / 3), (2, 7.0, 1.0)]


def test_anomalies_after_a_huge_spike(spark):
    # Made-up increases: steady noise, one spike of 5 billion, then the noise again.
    increases = [5e9 if i == 40 else 10.0 + i % 7 for i in range(120)]
    values = [sum(increases[: i + 1]) for i in range(120)]
    series = spark.createDataFrame([("s", "c", dt.date(2020, 1, 1), values)], "State string, Country string, first_day date, series_values array<double>")
    expected = []
    for i in range(14, 120):
        window = increases[max(0, i - 28) : i]
        if increases[i] > statistics.mean(window) + 3 * statistics.stdev(window):
            expected.append(dt.date(2020, 1, 1) + dt.timedelta(days=i))
    assert [r.day for r in increment_anomalies(series).orderBy("day").collect()] == expected == [dt.date(2020, 2, 10)]


def test_anomalies_scan_each_series_once(spark):
    # Made-up series: one jump after a steady rise, on two equal rows without a State; the others are flat, short or empty.
    jump = [float(i) for i in range(30)] + [100.0]
    rows = [(None, "c", jump), (None, "c", jump), ("flat", None, [5.0] * 40), ("short", "c", [0.0, 9.0]), ("empty", "c", [])]
    series = spark.createDataFrame([(s, c, dt.date(2020, 1, 1), v) for s, c, v in rows], "State string, Country string, first_day date, series_values array<double>")
    found = increment_anomalies(series)
    assert [(r.State, r.Country, r.day, r.increment) for r in found.collect()] == [(None, "c", dt.date(2020, 1, 31), 71.0)] * 2
    assert "Filter" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_published_output_replaces_the_earlier_one(spark, tmp_path):
    out = str(tmp_path / "report")
    for n in (5, 3):
        publish(spark.range(n), out, fmt="csv")
        assert spark.read.csv(out).count() == n
    with pytest.raises(Exception):
        publish(spark.range(4).select(F.raise_error(F.lit("made up for the test")).alias("x")), out, fmt="csv")
    assert spark.read.csv(out).count() == 3


def test_spread_only_splits_coarse_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    coarse = spark.range(0, 100, numPartitions=1)
    fine = spark.range(0, 100, numPartitions=parallelism * 2)
    assert spread(coarse).rdd.getNumPartitions() == parallelism
    assert spread(fine).rdd.getNumPartitions() == parallelism * 2
    assert sorted(r.id for r in spread(coarse).collect()) == list(range(100))


def test_versioned_table_reads_newest_complete_version(spark, tmp_path):
    from cumulus.sinks.tables import current_version, write_version

    table = str(tmp_path / "t")
    assert read_current(spark, table) is None
    write_version(spark.range(3), table)
    second = write_version(spark.range(5), table)
    # A version whose write did not finish (no _SUCCESS marker) is ignored.
    (tmp_path / "t" / "v00000003").mkdir()
    assert current_version(spark, table).endswith(second.rsplit("/", 1)[1])
    assert read_current(spark, table).count() == 5


def test_silent_gaps_need_a_whole_week_after_the_start(spark):
    # Made-up series: zeros before the start, a gap of 7 silent days with a missing day, one of 6, one to the end.
    values = [0.0] * 9 + [5.0] * 4 + [None] + [5.0] * 3 + [6.0] * 7 + [7.0] * 9
    series = spark.createDataFrame([("s", "c", dt.date(2020, 1, 1), values)], "State string, Country string, first_day date, series_values array<double>")
    rows = silent_gaps(series).orderBy("day").collect()
    assert [(r.day.toordinal() - dt.date(2020, 1, 1).toordinal(), r.value, r.gap_days) for r in rows] == (
        [(i, 5.0, 7) for i in range(10, 17)] + [(i, 7.0, 8) for i in range(25, 33)]
    )
    assert {r.gap_start for r in rows} == {dt.date(2020, 1, 11), dt.date(2020, 1, 26)}


def test_lines_of_a_file_without_a_header_are_set_aside(spark):
    # Made-up lines of a file whose first line never arrived.
    lines = spark.createDataFrame([("f.csv", 2, "2020-03-01T17:00:00,A"), ("f.csv", 3, "")], "file string, line_no int, line string")
    assert [(r.line_no, r.reason) for r in parse_bulletin_lines(lines).orderBy("line_no").collect()] == [(2, "no_header"), (3, "no_header")]


def test_a_key_that_becomes_conflicting_leaves_the_stored_table(spark, tmp_path):
    day = dt.date(2021, 1, 1)
    schema = "State string, Country string, day date, value double, source string"
    table = str(tmp_path / "series")
    upsert_merged(spark.createDataFrame([("a", "x", day, 1.0, "wide"), (None, "y", day, 2.0, "wide")], schema), table)
    conflicts = spark.createDataFrame([(None, "y")], "State string, Country string")
    upsert_merged(spark.createDataFrame([("b", "x", day, 3.0, "wide")], schema), table, conflicts)
    assert sorted(r.value for r in read_current(spark, table).collect()) == [1.0, 3.0]
