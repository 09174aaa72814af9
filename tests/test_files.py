"""CSV file readers: round trips through files written in a fresh folder."""

from __future__ import annotations

import datetime as dt

import pytest

from cumulus.sources import files as FR

HEADER = (
    "data,stato,ricoverati_con_sintomi,terapia_intensiva,totale_ospedalizzati,isolamento_domiciliare,"
    "totale_positivi,variazione_totale_positivi,nuovi_positivi,dimessi_guariti,deceduti,totale_casi,"
    "tamponi,casi_testati,note_it,note_en"
)


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text)
    return str(p)


def test_bulletin_files_by_position_and_header_agree(spark, tmp_path):
    # Made-up bulletin file: a quoted note with a comma, a blank line, a repeated header, an unreadable cell.
    body = "\n".join(
        [
            HEADER,
            '2020-02-24T18:00:00,ITA,0,0,0,0,0,0,0,1,0,0,100,,"a, b",x',
            "",
            HEADER,
            "2020-02-25T18:00:00,ITA,0,0,0,0,0,0,0,n.d.,0,0,150,,,",
            "2020-02-26T18:00:00,ITA,0,0,0,0,0,0,0,3,0,0,180,,,",
            "",
        ]
    )
    path = _write(tmp_path, "b.csv", body)
    by_pos = sorted((str(r.day), r.recovered, r.tests) for r in FR.read_counters_by_position(spark, path).collect())
    by_head = sorted((str(r.day), r.recovered, r.tests) for r in FR.read_counters_by_header(spark, path).collect())
    assert by_pos == by_head == [("2020-02-24", 1, 100), ("2020-02-26", 3, 180)]


def test_missing_header_column_is_named(spark, tmp_path):
    path = _write(tmp_path, "b.csv", HEADER.replace("tamponi", "swabs") + "\n")
    with pytest.raises(ValueError, match="tamponi"):
        FR.read_counters_by_header(spark, path)


def test_wide_series_and_lookup_files(spark, tmp_path):
    wide = _write(
        tmp_path,
        "w.csv",
        'Province/State,Country/Region,Lat,Long,2/3/20,2/4/20,2/5/20\n"North, Upper",A,1,2,5,3,9\n,B,1,2,1,2,3\n,C,1,2,,1,1\n',
    )
    series = FR.read_wide_series(spark, wide).collect()
    assert sorted(((r.State, r.Country, r.first_day, list(r.series_values)) for r in series), key=repr) == [
        ("North, Upper", "A", dt.date(2020, 2, 3), [5.0, 3.0, 9.0]),
        (None, "B", dt.date(2020, 2, 3), [1.0, 2.0, 3.0]),
    ]
    lookup = _write(tmp_path, "l.csv", 'country,continent\n"Korea, South",Asia\nNowhere,\n')
    assert sorted(tuple(r) for r in FR.read_lookup(spark, lookup).collect()) == [
        ("Korea, South", "Asia"),
        ("none", "none"),
    ]


def test_each_bulletin_file_has_its_own_column_order(spark, tmp_path):
    # made-up bulletins: a counter above 2**53, and a note with a comma, quotes and a line break
    (tmp_path / "more").mkdir()
    _write(tmp_path, "a.csv", 'data,stato,dimessi_guariti,tamponi,note_it\n2020-02-24T18:00:00,ITA,9007199254740993,7,"a, ""b""\nc"\n')
    _write(tmp_path / "more", "b.csv", "extra,tamponi,stato,dimessi_guariti,data\nx,8,ITA,5,2020-02-25T18:00:00\n\n,9,FRA,2,2020-02-24T18:00:00\n")
    rows = FR.read_counters_by_header(spark, str(tmp_path), area="stato").drop("file").collect()
    assert sorted(map(tuple, rows)) == [
        ("FRA", dt.date(2020, 2, 24), 2, 9),
        ("ITA", dt.date(2020, 2, 24), 9007199254740993, 7),
        ("ITA", dt.date(2020, 2, 25), 5, 8),
    ]
    _write(tmp_path, "c.csv", "data,stato,dimessi_guariti,swabs\n")
    with pytest.raises(ValueError, match="c.csv.*tamponi"):
        FR.read_counters_by_header(spark, str(tmp_path))


def test_wide_files_with_other_orders_and_first_days(spark, tmp_path):
    _write(tmp_path, "a.csv", "Long,Country/Region,Province/State,2/3/20,2/4/20\n1,A,,5,3\n")
    _write(tmp_path, "b.csv", "Province/State,Country/Region,2/4/20,2/5/20,2/6/20\nN,B,1,2,3\n")
    rows = FR.read_wide_series(spark, str(tmp_path)).collect()
    assert sorted((r.Country, r.State, r.first_day.day, r.series_values) for r in rows) == [("A", None, 3, [5.0, 3.0]), ("B", "N", 4, [1.0, 2.0, 3.0])]
    assert FR.first_series_day(FR.read_headers(spark, str(tmp_path))) == dt.date(2020, 2, 3)
    _write(tmp_path, "c.csv", "Province/State,Country/Region,2/4/20,2/5/20\nN,C,1,none\n")
    with pytest.raises(Exception, match="2/5/20"):
        FR.read_wide_series(spark, str(tmp_path)).collect()


def test_periods_start_where_the_first_week_does(spark):
    from cumulus.functions.dates import period_start

    for first in (dt.date(2020, 1, 22), dt.date(2020, 1, 19), dt.date(2020, 1, 20)):
        days = spark.createDataFrame([(first + dt.timedelta(i), i) for i in range(40)], "day date, pos int")
        offset = (first.weekday() + 1) % 7
        for length in (7, 10, 1):
            rows = days.select("day", "pos", period_start("day", length, first).alias("start")).collect()
            origin = first + dt.timedelta(1 - offset)
            assert all(r.start == origin + dt.timedelta((r.pos + offset - 1) // length * length) for r in rows)


def test_ordered_report_replaces_the_earlier_one(spark, tmp_path):
    from cumulus.plans.file_jobs import weekly_rates_from_files

    _write(tmp_path, "a.csv", "data,stato,dimessi_guariti,tamponi\n" + "".join(f"2020-03-{d:02}T18:00:00,{a},{d},{2 * d}\n" for d in range(1, 20) for a in "YXZ"))
    for _ in range(2):
        rates = weekly_rates_from_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "report"))
    lines = [line for part in sorted((tmp_path / "report").glob("part-*.csv")) for line in part.read_text().splitlines()[1:]]
    assert lines == [f"{r.stato},{r.week},{r.start_day},{r.rate_recovered},{r.rate_tests}" for r in sorted(rates.collect())]
    assert len(lines) == 12
