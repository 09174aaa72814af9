"""Jobs over the wide cumulative series table and the country -> continent lookup.

Every job starts from the *kept* rows of ``series_wide`` (rows whose first
day value is present), one series per row, repeated rows included, read as
one array per row.  Repair, increments and scores are computed where a row
is read; only group roll-ups, rankings and validations shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import folder_tag, materialize, read_table, shared_dir
from cumulus.functions.dates import wide_name_to_day
from cumulus.operators import series as S
from cumulus.operators import trends as T
from cumulus.operators.ranking import global_rank, top_k_per_group
from cumulus.sinks.reports import mondays_between, pivot_weekly_stats, write_wide_report
from cumulus.sources import lookup as L
from cumulus.sources import wide as Wd

TOP_K = 100
FIRST_DAY = _dt.date(2020, 1, 22)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_wide")


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_groups")


def kept_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of ``series_wide`` as a series frame (layout by position)."""
    return Wd.scan_wide_by_position(_wide(spark, data_dir), first_day=FIRST_DAY)


def usable_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows with a non-empty continent, repeats kept."""
    return L.usable_lookup(_groups(spark, data_dir))


# --- scans -----------------------------------------------------------------


def scan_wide_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows ``State, Country, day, pos, value`` from the wide table by column position."""
    return Wd.series_to_long(kept_series(spark, data_dir), S.KEYS, "series_values", "value")


def scan_wide_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows from the wide table, with keys and the first day column found by name."""
    series = Wd.scan_wide_by_header(_wide(spark, data_dir))
    return Wd.series_to_long(series, S.KEYS, "series_values", "value")


def wide_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered array of day values per kept row, with its keys and first day."""
    return kept_series(spark, data_dir)


def valid_date_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column name of the wide table tested for being a ``d_M_d_yy`` date."""
    names = _wide(spark, data_dir).columns
    df = spark.createDataFrame(list(enumerate(names)), "position INT, name STRING")
    day = wide_name_to_day("name")
    return df.select("position", "name", day.isNotNull().alias("is_date"), day.alias("day"))


def scan_lookup_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ``country, continent`` by column position, rows without a continent as ``none``."""
    return L.scan_lookup_by_position(_groups(spark, data_dir))


def scan_lookup_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ``country, continent`` with the columns found by name."""
    return L.scan_lookup_by_header(_groups(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries listed more than once, with conflicting or missing continents, or in trim/case variants."""
    from pyspark.sql import Window

    g = _groups(spark, data_dir)
    cont = F.col("continent")
    usable = F.when(cont.isNotNull() & (cont != ""), cont)
    per = g.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(usable).alias("continents"),
        F.max(usable.isNull()).alias("no_continent"),
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy(F.lower(F.trim("country"))))
    flagged = per.select(
        "country",
        "rows",
        "continents",
        (F.col("rows") > 1).alias("repeated"),
        (F.col("continents") > 1).alias("conflicting"),
        "no_continent",
        (variants > 1).alias("variant"),
    )
    return flagged.where(F.col("repeated") | F.col("conflicting") | F.col("no_continent") | F.col("variant"))


# --- per-series results ----------------------------------------------------


def repair_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and repaired value of every kept series on every day."""
    return S.repaired_long(kept_series(spark, data_dir))


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increase of every repaired series, the first day measured from zero."""
    return S.increments_long(kept_series(spark, data_dir))


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each repaired series' daily increase (x = 0, 0, 1, 2, ...)."""
    return T.scored_series(kept_series(spark, data_dir)).select(*S.KEYS, "slope")


def trend_slope_plain_x(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of each repaired series' daily increase with the day index as x."""
    s = S.with_slope(S.with_repaired(kept_series(spark, data_dir)), plain_x=True)
    return s.select(*S.KEYS, "slope")


def series_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: raw falls, changed days, largest fall and total adjustment of the repair."""
    return S.repair_summary(kept_series(spark, data_dir))


def series_ending_in_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose count falls near the end and never recovers."""
    return S.ending_in_dip(kept_series(spark, data_dir))


def weekly_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that move on at most one day a week, i.e. report weekly totals."""
    return S.weekly_reporting(kept_series(spark, data_dir))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each repaired series took to double up to its last day."""
    return S.doubling_time(kept_series(spark, data_dir))


def rolling_7day_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of every repaired series' daily increase."""
    return S.rolling_increments(kept_series(spark, data_dir), 7)


def increment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose daily increase is far above the series' previous 28 days."""
    return S.increment_anomalies(kept_series(spark, data_dir))


def iterative_monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repair applied until it stops changing a series (at most 64 passes)."""
    return S.iterative_repair(kept_series(spark, data_dir))


def sample_series_for_review(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20200122
) -> DataFrame:
    """A Bernoulli sample (each kept row independently) of the series with their repair counts.

    A hash of the seed, the row and, among equal rows, its number decides, so
    the sample does not depend on how the table is laid out.
    """
    series = kept_series(spark, data_dir)
    keyed = series.withColumn("_row", F.xxhash64(*series.columns))
    drawn = F.filter(F.sequence(F.lit(1), F.col("count").cast("int")), lambda i: F.pmod(F.xxhash64(F.lit(seed), "_row", i), F.lit(10**9)) < int(fraction * 10**9))
    chosen = keyed.groupBy("_row").count().select("_row", drawn.alias("_drawn")).where(F.size("_drawn") > 0)
    # Spark takes a series for a single value when it compares the sides, so it could send the whole table instead.
    rows = keyed.join(F.broadcast(chosen), "_row").dropDuplicates(["_row"])
    sampled = rows.withColumn("_drawn", F.explode("_drawn")).select(*series.columns)
    return S.repair_summary(sampled).select(*S.KEYS, "changed_days")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a series has repeated its value for a week or longer, as if it had stopped reporting."""
    wide = _wide(spark, data_dir)
    values = wide.columns[4:]
    series = wide.where(F.col(values[0]).isNotNull()).select(
        *S.KEYS, F.lit(FIRST_DAY).alias("first_day"), F.array(*[F.col(c).cast("double") for c in values]).alias("series_values")
    )
    return S.silent_gaps(series)


def duplicate_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys ``(State, Country)`` on more than one row, telling exact repeats from conflicts."""
    wide = _wide(spark, data_dir)
    per_row = wide.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_row.groupBy("State", "Country").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return keyed.where(F.col("rows") > 1).select(
        "State", "Country", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


# --- rankings and group roll-ups --------------------------------------------


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scored_series(kept_series(spark, data_dir))


def top_k_by_trend(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` series whose daily increase grows fastest."""
    return T.top_k_by_trend(_scored(spark, data_dir), k).select("rank", *S.KEYS, "slope")


def rank_all_series_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept series ranked by trend slope, with its percentile."""
    scored = _scored(spark, data_dir).select(*S.KEYS, "slope")
    ranked, total = global_rank(scored, T.ranking_order())
    return ranked.select("rank", *S.KEYS, "slope", (F.col("rank") / F.lit(max(total, 1))).alias("percentile"))


def join_group_lookup(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each chosen top series attached to every exactly matching lookup row."""
    top = T.top_k_by_trend(_scored(spark, data_dir), k)
    return T.join_lookup(top, usable_groups(spark, data_dir)).select("continent", "rank", *S.KEYS)


def unmatched_top_series(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Chosen top series that no usable lookup row places, with a near-match hint."""
    top = T.top_k_by_trend(_scored(spark, data_dir), k).select("rank", *S.KEYS, "slope")
    return T.unmatched_lookup(top, usable_groups(spark, data_dir)).select(
        "rank", *S.KEYS, "slope", "near_match"
    )


def group_series_sum(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Day-by-day sum of the repaired chosen series of each continent."""
    top = T.top_k_by_trend(_scored(spark, data_dir), k)
    placed = T.join_lookup(top, usable_groups(spark, data_dir))
    return T.group_daily_totals(placed, "continent").select("continent", "day", "total")


def group_trend_stats(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Weekly statistics of daily increase per continent over the top ``k`` series."""
    return T.group_trend_stats(kept_series(spark, data_dir), usable_groups(spark, data_dir), k)


def group_trend_stats_by_position(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    state_pos: int = 0,
    country_pos: int = 1,
    first_value_pos: int = 4,
    first_day: _dt.date = FIRST_DAY,
    lookup_country_pos: int = 0,
    lookup_group_pos: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole group-trend job with columns taken by position; writes the fixed-label report."""
    wide = _wide(spark, data_dir)
    series = Wd.scan_wide_by_position(wide, state_pos, country_pos, first_value_pos, first_day)
    lookup = L.usable_lookup(L.scan_lookup_by_position(_groups(spark, data_dir), lookup_country_pos, lookup_group_pos))
    stats = materialize(T.group_trend_stats(series, lookup, k))
    n_days = len(wide.columns) - first_value_pos
    weeks = mondays_between(first_day, first_day + _dt.timedelta(days=n_days - 1))
    write_wide_report(stats, out_dir or f"{shared_dir(spark)}/reports/group_trend_stats_by_position/{folder_tag(data_dir)}", "continent", weeks)
    return stats


def group_trend_stats_by_header(
    spark: SparkSession, data_dir: str, k: int = TOP_K, out_dir: str | None = None
) -> DataFrame:
    """Whole group-trend job with columns found by name; writes the report with weeks from the data."""
    series = Wd.scan_wide_by_header(_wide(spark, data_dir))
    lookup = L.usable_lookup(L.scan_lookup_by_header(_groups(spark, data_dir)))
    stats = materialize(T.group_trend_stats(series, lookup, k))
    write_wide_report(stats, out_dir or f"{shared_dir(spark)}/reports/group_trend_stats_by_header/{folder_tag(data_dir)}", "continent")
    return stats


def sink_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly group statistics pivoted to one line per continent, weeks taken from the data."""
    stats = materialize(group_trend_stats(spark, data_dir))
    write_wide_report(stats, f"{shared_dir(spark)}/reports/wide_report/{folder_tag(data_dir)}", "continent")
    return pivot_weekly_stats(stats, "continent")


def sink_wide_report_fixed(spark: SparkSession, data_dir: str, weeks: list[_dt.date] | None = None) -> DataFrame:
    """The same report under a fixed list of week labels (by default every week of 2020's series)."""
    stats = materialize(group_trend_stats(spark, data_dir))
    weeks = weeks or mondays_between(FIRST_DAY, _dt.date(2020, 12, 31))
    write_wide_report(stats, f"{shared_dir(spark)}/reports/wide_report_fixed/{folder_tag(data_dir)}", "continent", weeks)
    return pivot_weekly_stats(stats, "continent", weeks)


def top_k_per_continent(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Within each continent, the ``k`` fastest-growing series."""
    placed = T.join_lookup(_scored(spark, data_dir), usable_groups(spark, data_dir))
    top = top_k_per_group(placed, "continent", T.ranking_order(), k)
    return top.select("continent", "rank", *S.KEYS, "slope")


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total, increase and series count of every continent over all series."""
    placed = T.join_lookup(S.with_repaired(kept_series(spark, data_dir)), usable_groups(spark, data_dir))
    totals = T.group_daily_totals(placed, "continent")
    return T.with_daily_increment(totals, "continent").select("continent", "day", "total", "increment", "series")


def _country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = T.group_daily_totals(S.with_repaired(kept_series(spark, data_dir)), "Country")
    return T.with_daily_increment(totals, "Country")


def weekly_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of every country's daily increase over all of its series."""
    stats = T.weekly_stats(_country_daily(spark, data_dir), "Country", with_days=True)
    return stats.select("Country", "week_start", "days", "mean", "stdev", "max", "min")


def week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly increase per country and its growth over the week before."""
    from pyspark.sql import Window

    from cumulus.functions.dates import week_start

    daily = _country_daily(spark, data_dir)
    weekly = daily.groupBy("Country", week_start("day").alias("week_start")).agg(
        F.sum("increment").alias("weekly_increase")
    )
    w = Window.partitionBy("Country").orderBy("week_start")
    prev = F.lag("weekly_increase").over(w)
    return weekly.select(
        "Country",
        "week_start",
        "weekly_increase",
        F.when(prev != 0, F.col("weekly_increase") / prev - 1).alias("growth"),
    )


def approx_increment_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of series' daily increase per continent and week.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries, so a continent with most of the series costs no more memory
    than any other; its answers are values of the input within ``1/accuracy``
    of the requested rank.
    """
    from cumulus.functions.dates import week_start

    series = S.with_increments(S.with_repaired(kept_series(spark, data_dir)))
    placed = T.join_lookup(series, usable_groups(spark, data_dir))
    long = Wd.series_to_long(placed, ["continent"], "increments", "increment")
    q = F.percentile_approx("increment", [0.5, 0.9], accuracy)
    agg = long.groupBy("continent", week_start("day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("continent", "week_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered as views.
# The shared prefix numbers the kept wide rows (sid), unpivots them to days and
# applies the repair rule step by step with a recursive query; ``inc`` adds daily
# increments, ``sc`` the trend slope, ``top`` the 100 chosen series, ``grp`` the
# usable lookup rows.
_SERIES_BASE = """
WITH RECURSIVE w AS MATERIALIZED (
    SELECT row_number() OVER () AS sid, * FROM series_wide WHERE d_1_22_20 IS NOT NULL),
p AS MATERIALIZED (
    SELECT sid, State, Country, day, CAST(day - DATE '2020-01-22' AS INTEGER) AS pos, v FROM (
        SELECT sid, State, Country, CAST(strptime(substr(name, 3), '%m_%d_%y') AS DATE) AS day, v
        FROM (UNPIVOT (SELECT * EXCLUDE (Lat, Long) FROM w) ON COLUMNS('^d_') INTO NAME name VALUE v))),
rec(sid, pos, r) AS (
    SELECT sid, pos, v FROM p WHERE pos = 0
    UNION ALL
    SELECT p.sid, p.pos,
           CASE WHEN p.v >= rec.r THEN p.v
                ELSE coalesce(floor((rec.r + (SELECT q.v FROM p AS q WHERE q.sid = p.sid AND q.pos > p.pos
                                                AND q.v >= rec.r ORDER BY q.pos LIMIT 1)) / 2), rec.r) END
    FROM rec JOIN p ON p.sid = rec.sid AND p.pos = rec.pos + 1),
rp AS MATERIALIZED (SELECT p.sid, p.State, p.Country, p.day, p.pos, p.v, rec.r FROM p JOIN rec USING (sid, pos)),
inc AS MATERIALIZED (
    SELECT *, r - coalesce(lag(r) OVER (PARTITION BY sid ORDER BY pos), 0) AS increment FROM rp),
pts AS (SELECT sid, State, Country, CAST(greatest(pos - 1, 0) AS DOUBLE) AS x, increment AS y,
               CAST(pos AS DOUBLE) AS px FROM inc),
sc AS MATERIALIZED (
    SELECT sid, any_value(State) AS State, any_value(Country) AS Country,
           CASE WHEN count(*) * sum(x * x) - sum(x) * sum(x) <> 0
                THEN (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS slope,
           CASE WHEN count(*) * sum(px * px) - sum(px) * sum(px) <> 0
                THEN (count(*) * sum(px * y) - sum(px) * sum(y)) / (count(*) * sum(px * px) - sum(px) * sum(px)) END
                AS plain_slope
    FROM pts GROUP BY sid),
top AS MATERIALIZED (
    SELECT CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, Country ASC NULLS FIRST, State ASC NULLS FIRST)
                AS INTEGER) AS rank, sid, State, Country, slope
    FROM sc ORDER BY slope DESC NULLS LAST, Country ASC NULLS FIRST, State ASC NULLS FIRST LIMIT 100),
grp AS (SELECT country, continent FROM country_groups WHERE continent IS NOT NULL AND continent <> '')
"""

SCAN_WIDE_BY_POSITION_SQL = _SERIES_BASE + "SELECT State, Country, day, pos, v AS value FROM p"
SCAN_WIDE_BY_HEADER_SQL = SCAN_WIDE_BY_POSITION_SQL
WIDE_TO_SERIES_SQL = _SERIES_BASE + """
SELECT any_value(State) AS State, any_value(Country) AS Country, DATE '2020-01-22' AS first_day,
       list(v ORDER BY pos) AS series_values
FROM p GROUP BY sid
"""
REPAIR_DIPS_SQL = _SERIES_BASE + "SELECT State, Country, day, v AS raw_value, r AS repaired FROM rp"
DAILY_INCREMENTS_SQL = _SERIES_BASE + "SELECT State, Country, day, increment FROM inc"
TREND_SLOPE_SQL = _SERIES_BASE + "SELECT State, Country, slope FROM sc"
TREND_SLOPE_PLAIN_X_SQL = _SERIES_BASE + "SELECT State, Country, plain_slope AS slope FROM sc"
TOP_K_BY_TREND_SQL = _SERIES_BASE + "SELECT rank, State, Country, slope FROM top"
JOIN_GROUP_LOOKUP_SQL = _SERIES_BASE + """
SELECT grp.continent, top.rank, top.State, top.Country FROM top JOIN grp ON grp.country = top.Country
"""
UNMATCHED_TOP_SERIES_SQL = _SERIES_BASE + """
SELECT rank, State, Country, slope,
       EXISTS (SELECT 1 FROM grp WHERE lower(trim(grp.country)) = lower(trim(top.Country))) AS near_match
FROM top WHERE NOT EXISTS (SELECT 1 FROM grp WHERE grp.country = top.Country)
"""
GROUP_SERIES_SUM_SQL = _SERIES_BASE + """
SELECT grp.continent, rp.day, sum(rp.r) AS total
FROM top JOIN grp ON grp.country = top.Country JOIN rp ON rp.sid = top.sid
GROUP BY grp.continent, rp.day
"""
GROUP_TREND_STATS_SQL = _SERIES_BASE + """,
tot AS (SELECT grp.continent, rp.day, sum(rp.r) AS total
        FROM top JOIN grp ON grp.country = top.Country JOIN rp ON rp.sid = top.sid
        GROUP BY grp.continent, rp.day),
d AS (SELECT continent, day,
             total - coalesce(lag(total) OVER (PARTITION BY continent ORDER BY day), 0) AS increment FROM tot)
SELECT continent, CAST(date_trunc('week', day) AS DATE) AS week_start, avg(increment) AS mean,
       coalesce(stddev_samp(increment), 0) AS stdev, max(increment) AS max, min(increment) AS min
FROM d GROUP BY ALL
"""
GROUP_TREND_STATS_BY_POSITION_SQL = GROUP_TREND_STATS_SQL
GROUP_TREND_STATS_BY_HEADER_SQL = GROUP_TREND_STATS_SQL
SERIES_REPAIR_SUMMARY_SQL = _SERIES_BASE + """,
f AS (SELECT *, lag(v) OVER (PARTITION BY sid ORDER BY pos) - v AS drop FROM rp)
SELECT any_value(State) AS State, any_value(Country) AS Country,
       CAST(count(*) FILTER (WHERE drop > 0) AS INTEGER) AS falls,
       CAST(count(*) FILTER (WHERE r <> v) AS INTEGER) AS changed_days,
       coalesce(max(drop) FILTER (WHERE drop > 0), 0) AS max_fall,
       sum(abs(r - v)) AS total_adjustment
FROM f GROUP BY sid
"""
SERIES_ENDING_IN_DIP_SQL = _SERIES_BASE + """,
m AS (SELECT *, max(v) OVER (PARTITION BY sid ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS rest_max,
             lag(r) OVER (PARTITION BY sid ORDER BY pos) AS prev_r,
             max(pos) OVER (PARTITION BY sid) AS last_pos FROM rp),
t AS (SELECT sid, min(pos) AS tail_pos FROM (
          SELECT *, bool_and(pos > 0 AND rest_max < prev_r) OVER (PARTITION BY sid ORDER BY pos DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_tail FROM m) WHERE all_tail GROUP BY sid)
SELECT m.State, m.Country, m.day AS tail_start, m.prev_r AS carried,
       (SELECT v FROM rp WHERE rp.sid = m.sid AND rp.pos = m.last_pos) AS last_raw,
       CAST(m.last_pos - m.pos + 1 AS INTEGER) AS tail_days
FROM m JOIN t ON t.sid = m.sid AND t.tail_pos = m.pos
"""
DOUBLING_TIME_SQL = _SERIES_BASE + """,
l AS (SELECT sid, any_value(State) AS State, any_value(Country) AS Country, arg_max(r, pos) AS last,
             max(pos) AS last_pos FROM rp GROUP BY sid),
h AS (SELECT l.sid, max(rp.pos) AS half_pos FROM l JOIN rp ON rp.sid = l.sid AND rp.r <= l.last / 2
      WHERE l.last <> 0 GROUP BY l.sid)
SELECT State, Country, last, CAST(DATE '2020-01-22' + half_pos AS DATE) AS half_day,
       CAST(last_pos - half_pos AS INTEGER) AS doubling_days
FROM l LEFT JOIN h USING (sid)
"""
WEEKLY_REPORTING_SERIES_SQL = _SERIES_BASE + """
SELECT State, Country, moving_days, active_weeks FROM (
    SELECT any_value(State) AS State, any_value(Country) AS Country,
           CAST(count(*) FILTER (WHERE increment > 0) AS INTEGER) AS moving_days,
           CAST(count(DISTINCT date_trunc('week', day)) FILTER (WHERE increment > 0) AS INTEGER) AS active_weeks
    FROM inc GROUP BY sid)
WHERE moving_days >= 2 AND moving_days = active_weeks
"""
ROLLING_7DAY_INCREMENTS_SQL = _SERIES_BASE + """
SELECT State, Country, day,
       avg(increment) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean7,
       CAST(count(*) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS days
FROM inc
"""
INCREMENT_ANOMALIES_SQL = _SERIES_BASE + """,
b AS (SELECT *,
        count(*) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS n,
        avg(increment) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
        stddev_samp(increment) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS s
      FROM inc)
SELECT State, Country, day, increment, m AS baseline_mean, s AS baseline_stdev
FROM b WHERE n >= 14 AND increment > 0 AND increment > m + 3 * s
"""
_COUNTRY_DAILY = """,
ct AS (SELECT Country, day, sum(r) AS total FROM rp GROUP BY Country, day),
cd AS (SELECT Country, day, total,
              total - coalesce(lag(total) OVER (PARTITION BY Country ORDER BY day), 0) AS increment FROM ct)
"""
WEEKLY_STATS_BY_COUNTRY_SQL = _SERIES_BASE + _COUNTRY_DAILY + """
SELECT Country, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days,
       avg(increment) AS mean, coalesce(stddev_samp(increment), 0) AS stdev, max(increment) AS max,
       min(increment) AS min
FROM cd GROUP BY ALL
"""
WEEK_OVER_WEEK_GROWTH_SQL = _SERIES_BASE + _COUNTRY_DAILY + """,
wk AS (SELECT Country, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(increment) AS weekly_increase
       FROM cd GROUP BY ALL)
SELECT Country, week_start, weekly_increase,
       CASE WHEN lag(weekly_increase) OVER (PARTITION BY Country ORDER BY week_start) <> 0
            THEN weekly_increase / lag(weekly_increase) OVER (PARTITION BY Country ORDER BY week_start) - 1 END
            AS growth
FROM wk
"""
CONTINENT_DAILY_TOTALS_SQL = _SERIES_BASE + """,
t AS (SELECT grp.continent, rp.day, sum(rp.r) AS total, count(*) AS series
      FROM rp JOIN grp ON grp.country = rp.Country GROUP BY grp.continent, rp.day)
SELECT continent, day, total,
       total - coalesce(lag(total) OVER (PARTITION BY continent ORDER BY day), 0) AS increment, series
FROM t
"""
TOP_K_PER_CONTINENT_SQL = _SERIES_BASE + """
SELECT continent, rank, State, Country, slope FROM (
    SELECT grp.continent, sc.State, sc.Country, sc.slope,
           CAST(row_number() OVER (PARTITION BY grp.continent ORDER BY sc.slope DESC NULLS LAST,
                                   sc.Country ASC NULLS FIRST, sc.State ASC NULLS FIRST) AS INTEGER) AS rank
    FROM sc JOIN grp ON grp.country = sc.Country) WHERE rank <= 10
"""
RANK_ALL_SERIES_BY_TREND_SQL = _SERIES_BASE + """
SELECT rank, State, Country, slope, rank / count(*) OVER () AS percentile FROM (
    SELECT row_number() OVER (ORDER BY slope DESC NULLS LAST, Country ASC NULLS FIRST, State ASC NULLS FIRST)
           AS rank, State, Country, slope FROM sc)
"""
DUPLICATE_SERIES_KEYS_SQL = """
WITH r AS (SELECT State, Country, count(*) AS rows FROM series_wide GROUP BY State, Country),
d AS (SELECT State, Country, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM series_wide)
      GROUP BY State, Country)
SELECT r.State, r.Country, rows, distinct_rows, distinct_rows > 1 AS conflicting
FROM r JOIN d ON r.State IS NOT DISTINCT FROM d.State AND r.Country = d.Country
WHERE rows > 1
"""
SCAN_LOOKUP_BY_POSITION_SQL = """
SELECT CASE WHEN continent IS NULL OR continent = '' THEN 'none' ELSE country END AS country,
       CASE WHEN continent IS NULL OR continent = '' THEN 'none' ELSE continent END AS continent
FROM country_groups
"""
SCAN_LOOKUP_BY_HEADER_SQL = SCAN_LOOKUP_BY_POSITION_SQL
LOOKUP_CONFLICTS_SQL = """
WITH per AS (
    SELECT country, count(*) AS rows,
           count(DISTINCT CASE WHEN continent IS NOT NULL AND continent <> '' THEN continent END) AS continents,
           bool_or(continent IS NULL OR continent = '') AS no_continent
    FROM country_groups GROUP BY country),
f AS (SELECT country, rows, continents, rows > 1 AS repeated, continents > 1 AS conflicting, no_continent,
             count(*) OVER (PARTITION BY lower(trim(country))) > 1 AS variant FROM per)
SELECT * FROM f WHERE repeated OR conflicting OR no_continent OR variant
"""
VALID_DATE_FLAG_SQL = """
SELECT CAST(column_index - 1 AS INTEGER) AS position, column_name AS name,
       try_strptime(regexp_extract(column_name, '^d_(\\d{1,2}_\\d{1,2}_\\d{2})$', 1), '%m_%d_%y') IS NOT NULL AS is_date,
       CAST(try_strptime(regexp_extract(column_name, '^d_(\\d{1,2}_\\d{1,2}_\\d{2})$', 1), '%m_%d_%y') AS DATE) AS day
FROM duckdb_columns() WHERE table_name = 'series_wide'
"""
