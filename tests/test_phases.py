"""Phases of growth against every possible split, and reproduction numbers of simple courses."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cumulus.operators.phases import best_phases, whole_weeks
from cumulus.operators.reproduction import reproduction_numbers_of
from cumulus.plans import update_jobs as J


def cost(y, phases) -> float:
    """Squared distances from each phase's own line, plus 2 a phase."""
    total = 0.0
    for first, last in phases:
        x = np.arange(first, last + 1)
        total += 2 + ((y[first : last + 1] - np.polyval(np.polyfit(x, y[first : last + 1], 1), x)) ** 2).sum()
    return total


def splits(begin: int, end: int):
    """Every way to cut the places from ``begin`` to before ``end`` into runs of three or more."""
    if begin == end:
        yield []
    for cut in range(begin + 3, end + 1):
        yield from ([(begin, cut - 1), *rest] for rest in splits(cut, end))


def test_phases_cost_no_more_than_any_split():
    rng = np.random.RandomState(5)
    for n in [0, 1, 2, 3, 5, 6, 9, 13, 14]:
        y = np.cumsum(rng.normal(0, 2, n)) + 8
        phases = best_phases(y)
        assert bool(phases) == (n >= 3)
        if phases:
            assert cost(y, [p[:2] for p in phases]) == pytest.approx(min(cost(y, s) for s in splits(0, n)))
            assert all(growth == pytest.approx(np.polyfit(range(a, b + 1), y[a : b + 1], 1)[0]) for a, b, growth in phases)


def test_phases_turn_where_growth_turns():
    y = np.concatenate([np.arange(10) * 1.0, 9 - np.arange(1, 11) * 0.8])
    (_, first_end, up), (_, last, down) = best_phases(y)
    assert first_end in (8, 9) and last == 19 and up == pytest.approx(1) and down == pytest.approx(-0.8, abs=0.01)


def test_whole_weeks_run_from_monday_to_sunday():
    for late in range(7):
        first = datetime.date(2020, 1, 20) + datetime.timedelta(late)
        monday, sums = whole_weeks(first, np.ones(20))
        assert monday.weekday() == 0 and 0 <= (monday - first).days < 7
        assert sums.tolist() == [7.0] * ((20 - (monday - first).days) // 7)
    assert len(whole_weeks(datetime.date(2020, 1, 21), np.ones(3))[1]) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_growth_phases_cover_every_whole_week_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    table = J.repaired_series_table(spark, data_dir).toPandas()
    table["week"] = [d - datetime.timedelta(d.weekday()) for d in table["day"]]
    table["State"] = table["State"].map(lambda s: (s is not None and s == s, s if s == s else None))
    weeks = table.groupby(["State", "Country", "week"])["increment"].agg(["size", "sum"]).query("size == 7")["sum"]
    found: dict = {}
    for r in J.growth_phases(spark, data_dir).collect():
        found.setdefault(((r.State is not None, r.State), r.Country), []).append((r.start_week, r.end_week))
    expected = {key: own.droplevel([0, 1]).sort_index() for key, own in weeks.groupby(level=[0, 1]) if len(own) >= 3}
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        place = {week: i for i, week in enumerate(own.index)}
        phases = sorted((place[a], place[b]) for a, b in found[key])
        assert [i for a, b in phases for i in range(a, b + 1)] == list(range(len(own))) and all(b - a >= 2 for a, b in phases)


def test_equal_days_give_a_reproduction_number_of_one(spark):
    day = lambda n: datetime.date(2020, 3, 1) + datetime.timedelta(n)
    rows = [("A", day(n), 50.0) for n in range(60)] + [("B", day(n), 1.0) for n in range(60)] + [("C", day(0), 1000.0), ("C", day(9), 0.0)]
    found = {(r.Country, r.day): r for r in reproduction_numbers_of(spark.createDataFrame(rows, "Country string, day date, increment double")).collect()}
    assert all(found["A", day(n)].r == pytest.approx(1) for n in range(34, 60))
    assert found["A", day(10)].r > 1 and not any(c == "B" for c, _ in found)
    # one day of 1,000 cases: what they cause within the week from the third to the ninth day after
    curve = [s**0.87 * np.exp(-0.28 * s) for s in range(1, 29)]
    assert found["C", day(9)].expected == pytest.approx(1000 * sum(curve[2:9]) / sum(curve)) and found["C", day(9)].cases == 0
