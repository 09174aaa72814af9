"""Bulletin jobs against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cumulus.operators.bulletins import balance_errors, bulletin_versions, bulletins_known_at, latest_bulletins
from cumulus.operators.delays import best_delay
from cumulus.plans import bulletin_jobs as J
from tests.compare import assert_same, duck

CASES = [
    (J.weekly_rates, J.WEEKLY_RATES_SQL),
    (J.weekly_rates_latest, J.WEEKLY_RATES_LATEST_SQL),
    (J.weekly_rates_float32, J.WEEKLY_RATES_FLOAT32_SQL),
    (J.weekly_close, J.WEEKLY_CLOSE_SQL),
    (J.previous_week_close, J.PREVIOUS_WEEK_CLOSE_SQL),
    (J.weekly_rates_all_counters, J.WEEKLY_RATES_ALL_COUNTERS_SQL),
    (J.anchored_week_index, J.ANCHORED_WEEK_INDEX_SQL),
    (J.previous_sunday, J.PREVIOUS_SUNDAY_SQL),
    (J.publication_delay_days, J.PUBLICATION_DELAY_DAYS_SQL),
    (J.earlier_later_bulletin, J.EARLIER_LATER_BULLETIN_SQL),
    (J.bulletin_gaps, J.BULLETIN_GAPS_SQL),
    (J.bulletin_counter_falls, J.BULLETIN_COUNTER_FALLS_SQL),
    (J.latest_bulletins, J.LATEST_BULLETINS_SQL),
    (J.national_weekly_rates, J.NATIONAL_WEEKLY_RATES_SQL),
    (J.bulletin_history, J.BULLETIN_HISTORY_SQL),
    (J.bulletin_balance_errors, J.BULLETIN_BALANCE_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_latest_bulletins_upsert_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "latest")
    first = sorted((tuple(r) for r in J.latest_bulletins(spark, sf001, table).collect()), key=repr)
    second = sorted((tuple(r) for r in J.latest_bulletins(spark, sf001, table).collect()), key=repr)
    assert first == second
    assert len(first) == len({(r[0], r[1]) for r in first})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_rates_are_those_of_the_bulletins_published_by_then(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    found = {(r.stato, r.week): r for r in J.weekly_rates_revisions(spark, data_dir).collect()}
    current = {(r.stato, r.week): (r.rate_recovered, r.rate_tests) for r in J.weekly_rates_latest(spark, data_dir).collect()}
    assert {k: (r.rate_recovered, r.rate_tests) for k, r in found.items() if r.rate_tests is not None} == current
    for week in (1, 2, 17):
        end = f"DATE '2020-02-24' + {7 * week}"
        cut = J.WEEKLY_RATES_LATEST_SQL.replace("FROM bulletins)", f"FROM bulletins WHERE published_at < {end})")
        known = {row[0]: row[3:] for row in duck(cut, data_dir)[1] if row[1] == week}
        assert {s: (r.first_recovered, r.first_tests) for (s, w), r in found.items() if w == week and r.first_tests is not None} == known
    assert len(found) > len(current) or any(r.first_tests != r.rate_tests for r in found.values())


@pytest.mark.parametrize("moment", ["2020-02-25 00:00:00", "2020-06-30 12:00:00", "2021-06-01 00:00:00"])
def test_history_gives_the_bulletins_known_at_a_moment(spark, sf001, moment):
    bulletins = spark.read.parquet(f"{sf001}/bulletins.parquet")
    known = bulletins_known_at(bulletin_versions(bulletins.unionByName(bulletins)), moment).drop("published_at")
    expected = latest_bulletins(bulletins.where(f"published_at <= TIMESTAMP_NTZ '{moment}'")).drop("published_at")
    rows = lambda df: sorted(map(tuple, df.select(*expected.columns).collect()), key=repr)
    assert rows(known) == rows(expected)


def _bulletins(spark, rows):
    """Bulletins that are made up for the test: area, report day, hour of publication and the figures given by name."""
    schema = spark.createDataFrame([], "data timestamp_ntz, stato string, ricoverati_con_sintomi int, terapia_intensiva int, "
        "totale_ospedalizzati int, isolamento_domiciliare int, totale_positivi int, variazione_totale_positivi int, nuovi_positivi int, "
        "dimessi_guariti int, deceduti int, totale_casi int, tamponi int, casi_testati int, note_it string, note_en string, published_at timestamp_ntz").schema
    at = lambda day, hour: datetime.datetime(2020, 3, 1) + datetime.timedelta(day, hours=hour)
    return spark.createDataFrame([tuple({"data": at(day, 17), "stato": area, "published_at": at(day, hour), **figures}.get(c) for c in schema.names) for area, day, hour, figures in rows], schema)


def test_versions_return_to_earlier_figures_and_skip_repeats(spark):
    rows = [("A", 0, hour, {"tamponi": tests}) for hour, tests in [(18, 5), (19, 5), (20, 7), (20, 6), (21, 5), (21, 5), (22, None), (23, None)]]
    found = bulletin_versions(_bulletins(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.tamponi) for r in found] == [(1, 18, 20, 5), (2, 20, 21, 7), (3, 21, 22, 5), (4, 22, None, None)]


def test_balance_rules_need_all_figures_and_the_day_before(spark):
    most = 2**31 - 1
    rows = [
        ("A", 0, 18, {"totale_positivi": 10, "totale_casi": 10}),
        ("A", 1, 18, {"totale_positivi": 12, "variazione_totale_positivi": 3, "totale_casi": 12, "nuovi_positivi": 2}),
        ("A", 3, 18, {"totale_positivi": 12, "variazione_totale_positivi": 9, "totale_casi": 20, "nuovi_positivi": 1}),
        ("B", 1, 18, {"ricoverati_con_sintomi": most, "terapia_intensiva": most, "totale_ospedalizzati": 1}),
    ]
    found = {tuple(r) for r in balance_errors(latest_bulletins(_bulletins(spark, rows))).collect()}
    day = datetime.date(2020, 3, 2)
    assert found == {("A", day, "positives_change", 3, 2), ("B", day, "hospital", 1, 2 * most)}


def test_best_delay_finds_a_known_delay():
    daily = np.random.RandomState(3).poisson(200 + 150 * np.sin(np.arange(200) / 9))
    cases = np.cumsum(daily).astype(float)
    late = np.concatenate([np.zeros(12), np.cumsum(daily)[:-12] * 0.25])
    assert best_delay(cases, late) == pytest.approx((12, 1.0, 0.25))
    assert best_delay(cases, np.zeros(200)) is None and best_delay(cases[:50], late[:50]) is None
    assert best_delay(np.arange(200.0), late) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcome_delays_against_plain_loops(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    columns, latest = duck(J.LATEST_BULLETINS_SQL, data_dir)
    areas: dict = {}
    for row in latest:
        bulletin = dict(zip(columns, row))
        areas.setdefault(bulletin["stato"], {})[bulletin["day"]] = bulletin

    def series(days, counter):
        value, filled = 0, []
        for n in range((max(days) - min(days)).days + 1):
            value = next((v for v in [days.get(min(days) + datetime.timedelta(n), {}).get(counter)] if v is not None), value)
            filled.append(value)
        fixed = filled[:1]
        for i in range(1, len(filled)):
            later = next((v for v in filled[i:] if v >= fixed[-1]), None)
            fixed.append(filled[i] if filled[i] >= fixed[-1] else fixed[-1] if later is None else (fixed[-1] + later) // 2)
        return fixed

    expected = {}
    for area, days in areas.items():
        cases = series(days, "totale_casi")
        for outcome, counter in (("recovered", "dimessi_guariti"), ("died", "deceduti")):
            ended, tried = series(days, counter), []
            for delay in range(43):
                y = [ended[t] - ended[t - 7] for t in range(49, len(ended))]
                x = [cases[t - delay] - cases[t - delay - 7] for t in range(49, len(ended))]
                if len(set(x)) > 1 and len(set(y)) > 1:
                    tried.append((np.corrcoef(x, y)[0, 1], delay, sum(y) / sum(x)))
            if tried:
                best = max(tried)[0]
                expected[area, outcome] = next((d, c, s) for c, d, s in tried if c >= best - 1e-9)
    found = {(r.stato, r.outcome): (r.delay_days, r.correlation, r.share) for r in J.outcome_delays(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
