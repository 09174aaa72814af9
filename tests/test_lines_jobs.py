"""Jobs over bulletin CSV lines against their reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest

from cumulus.plans import lines_jobs as J
from cumulus.sources import bulletin_lines as BL
from tests.compare import assert_same

NAMES = [
    "filter_numeric_rows",
    "timestamp_to_day",
    "scan_counters_by_position",
    "scan_counters_by_header",
    "weekly_rates_from_csv_by_position",
    "weekly_rates_from_csv_by_header",
    "quarantine_bulletin_lines",
    "ingest_bulletin_files",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(getattr(J, name)(spark, data_dir), sql, data_dir)


HEADER = "data,stato,a,b,c,d,e,f,g,dimessi_guariti,deceduti,totale_casi,tamponi,casi_testati,note_it,note_en"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file STRING, line_no INT, line STRING")


def test_quoted_commas_blank_short_and_repeated_header(spark):
    rows = [
        ("f", 1, HEADER),
        ("f", 2, '2020-03-01T17:00:00,X,1,2,3,4,5,6,7,8,9,10,11,,"a, b","c"'),
        ("f", 3, ""),
        ("f", 4, HEADER),
        ("f", 5, "2020-03-02T17:00:00,X,1,2,3,4"),
        ("f", 6, "2020-03-03T17:00:00,X,1,2,3,4,5,6,7,n.d.,9,10,11,,,"),
    ]
    kept = BL.filter_numeric_rows(_lines(spark, rows)).collect()
    assert [r.line_no for r in kept] == [2]
    got = BL.scan_counters_by_position(_lines(spark, rows)).collect()
    assert [(r.line_no, str(r.day), r.recovered, r.tests) for r in got] == [(2, "2020-03-01", 8, 11)]


def test_bad_tests_cell_fails_naming_the_cell(spark):
    rows = [("f", 1, HEADER), ("f", 2, "2020-03-01T17:00:00,X,1,2,3,4,5,6,7,8,9,10,oops,,,")]
    with pytest.raises(Exception, match="tests cell 12"):
        BL.scan_counters_by_position(_lines(spark, rows)).collect()


def test_header_without_tests_column_fails_naming_it(spark):
    rows = [("f", 1, HEADER.replace("tamponi", "swabs")), ("f", 2, "2020-03-01T17:00:00,X,1,2,3,4,5,6,7,8,9,10,11,,,")]
    with pytest.raises(Exception, match="tamponi"):
        BL.scan_counters_by_header(_lines(spark, rows)).collect()


def test_header_scan_follows_reordered_columns(spark):
    header = "stato,tamponi,dimessi_guariti,data"
    rows = [("f", 1, header), ("f", 2, "X,40,7,2020-03-01T17:00:00")]
    got = BL.scan_counters_by_header(_lines(spark, rows)).collect()
    assert [(r.recovered, r.tests, str(r.day)) for r in got] == [(7, 40, "2020-03-01")]
