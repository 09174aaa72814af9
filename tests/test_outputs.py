"""Written outputs: CSV reports, wide reports and ingestion tables."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from cumulus.plans import bulletin_jobs as BJ
from cumulus.plans import lines_jobs as LJ
from cumulus.plans import series_jobs as SJ


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_weekly_rates_report_writes_one_ordered_csv_per_area(spark, sf001):
    BJ.weekly_rates_report(spark, sf001)
    rows = BJ.weekly_rates_report(spark, sf001).collect()
    assert [(r.stato, r.week) for r in rows] == sorted((r.stato, r.week) for r in rows)
    from cumulus.config import folder_tag, shared_dir

    base = f"{shared_dir(spark)}/reports/weekly_rates/{folder_tag(sf001)}"
    version = _local(base)
    assert spark.read.option("header", "true").csv(base).count() == len(rows)
    folders = sorted(glob.glob(f"{version}/_report=*"))
    assert len(folders) == len({r.stato for r in rows})
    for folder in folders:
        files = [f for f in glob.glob(f"{folder}/*.csv")]
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == "stato,week,start_day,rate_recovered,rate_tests"
        weeks = [int(x.split(",")[1]) for x in lines[1:]]
        assert weeks == sorted(weeks)
        assert all(len(x.split(",")[2]) == 10 for x in lines[1:])


def test_fixed_label_report_has_four_columns_per_week(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    stats = SJ.group_trend_stats_by_position(spark, sf001, out_dir=out).collect()
    version = out
    files = glob.glob(f"{version}/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    header = lines[0].split(",")
    assert header[0] == "continent"
    assert header[1:5] == [f"sett 2020-01-20 {s}" for s in ("mean", "stdev", "max", "min")]
    assert (len(header) - 1) % 4 == 0
    continents = [x.split(",")[0] for x in lines[1:]]
    assert continents == sorted({r.continent for r in stats})


@pytest.mark.parametrize("fixed", [False, True])
def test_every_value_of_the_wide_report_is_the_labelled_statistic(spark, sf001, tmp_path, fixed):
    out = str(tmp_path / "report")
    job = SJ.group_trend_stats_by_position if fixed else SJ.group_trend_stats_by_header
    stats = {}
    for r in job(spark, sf001, out_dir=out).collect():
        stats |= {(r.continent, f"sett {r.week_start} {name}"): r[name] for name in ("mean", "stdev", "max", "min")}
    with open(glob.glob(f"{out}/*.csv")[0], newline="") as lines:
        rows = list(csv.DictReader(lines))
    written = {(row["continent"], label): float(value) for row in rows for label, value in row.items() if label != "continent" and value != ""}
    assert written == stats and len(rows) == len({continent for continent, _ in stats})


def test_ingestion_accounts_for_every_line(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    good = LJ.ingest_bulletin_files(spark, sf001, out_dir=out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(f"{sf001}/bulletin_lines.parquet")
    headers = lines.where("line_no = 1").count()
    assert good + quarantined.count() + headers == lines.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "blank", "header", "short", "bad_date", "bad_number"
    }
    assert os.path.isdir(f"{out}/bulletins")
