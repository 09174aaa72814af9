"""The forecast of intensive-care patients: its error against carrying values on, and what it may know."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cumulus.operators.bulletins import latest_bulletins
from cumulus.operators.occupancy import forecast_occupancy
from cumulus.plans import bulletin_jobs as J

FIRST = datetime.date(2020, 12, 14)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_carrying_the_last_value_on(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    bulletins = spark.read.parquet(f"{data_dir}/bulletins.parquet")
    known = latest_bulletins(bulletins.where(F.col("published_at") < F.lit(FIRST).cast("timestamp_ntz")))
    last = {r.stato: r.last for r in known.groupBy("stato").agg(F.max_by("terapia_intensiva", "day").alias("last")).collect()}
    actual = {(r.stato, r.day): r.terapia_intensiva for r in latest_bulletins(bulletins).where(F.col("day") >= F.lit(FIRST)).collect()}
    found = {(r.stato, r.day): r.predicted for r in J.intensive_care_forecast(spark, data_dir).collect()}
    assert found.keys() == {(s, FIRST + datetime.timedelta(n)) for s in last for n in range(14)} and min(found.values()) >= 0
    scored = [key for key in found if key in actual]
    error = sum(abs(found[k] - actual[k]) for k in scored)
    assert error <= 0.8 * sum(abs(last[k[0]] - actual[k]) for k in scored)


def test_later_bulletins_change_no_forecast(spark, data_root, tmp_path):
    bulletins = spark.read.parquet(f"{data_root}/sf0.001/bulletins.parquet")
    early = bulletins.where(F.col("published_at") < F.lit(FIRST).cast("timestamp_ntz"))
    early.write.parquet(f"{tmp_path}/bulletins.parquet")
    rows = lambda d: {(r.stato, r.day): r.predicted for r in J.intensive_care_forecast(spark, str(d)).collect()}
    assert rows(tmp_path) == pytest.approx(rows(f"{data_root}/sf0.001"))


def test_short_and_empty_histories_are_forecast_too(spark):
    day = lambda n: FIRST - datetime.timedelta(n)
    rows = [("one", day(1), 7), ("none", day(1), None), ("gap", day(9), 4), ("gap", day(2), 4), ("late", day(3), None), ("late", day(2), 3)]
    rows += [("long", day(n), 100 - n) for n in range(1, 60)]
    known = spark.createDataFrame(rows, "stato string, day date, beds int")
    found = {(r.stato, r.day): r.predicted for r in forecast_occupancy(known, "beds", FIRST, 3).collect()}
    for n in range(3):
        values = [found[s, FIRST + datetime.timedelta(n)] for s in ("one", "none", "gap", "late")]
        assert values == pytest.approx([7, 0, 4, 3])
        assert found["long", FIRST + datetime.timedelta(n)] == pytest.approx(100 + n, abs=1)
    assert forecast_occupancy(known.limit(0), "beds", FIRST, 3).count() == 0
