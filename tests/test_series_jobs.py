"""Series jobs against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from cumulus.plans import series_jobs as J
from tests.compare import assert_same

NAMES = [
    "scan_wide_by_position",
    "scan_wide_by_header",
    "wide_to_series",
    "repair_dips",
    "daily_increments",
    "trend_slope",
    "trend_slope_plain_x",
    "top_k_by_trend",
    "join_group_lookup",
    "unmatched_top_series",
    "group_series_sum",
    "group_trend_stats",
    "group_trend_stats_by_position",
    "group_trend_stats_by_header",
    "series_repair_summary",
    "series_ending_in_dip",
    "doubling_time",
    "weekly_reporting_series",
    "rolling_7day_increments",
    "increment_anomalies",
    "weekly_stats_by_country",
    "week_over_week_growth",
    "continent_daily_totals",
    "top_k_per_continent",
    "rank_all_series_by_trend",
    "duplicate_series_keys",
    "scan_lookup_by_position",
    "scan_lookup_by_header",
    "valid_date_flag",
    "lookup_conflicts",
]


# Jobs that read whole rows or only the schema, and so never meet a series' values.
ROW_LEVEL = {
    "duplicate_series_keys",
    "scan_lookup_by_position",
    "scan_lookup_by_header",
    "valid_date_flag",
    "lookup_conflicts",
}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(getattr(J, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_row_level_jobs_on_odd_tables(spark, odd_dir, name):
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(getattr(J, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", sorted(set(NAMES) - ROW_LEVEL))
def test_null_inside_a_kept_series_fails_naming_the_column(spark, odd_dir, name):
    # The odd tables hold kept rows with a NULL after the first day.
    with pytest.raises(Exception, match=r"NULL value in day column d_\d+_\d+_\d+"):
        getattr(J, name)(spark, odd_dir).collect()
