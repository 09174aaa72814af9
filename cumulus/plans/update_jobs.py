"""Jobs over the update feed (``series_updates``) and its merge with the wide series.

The merged history (wide values upserted with the feed's current values) is
the long series table later jobs read; it is published as a versioned table
partitioned by country.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.config import folder_tag, materialize, read_table, shared_dir
from cumulus.functions.dates import week_start
from cumulus.operators import trends as T
from cumulus.operators import updates as U
from cumulus.operators.clusters import cluster_values
from cumulus.operators.outbreaks import outbreaks_of, positioned, rising
from cumulus.operators.phases import growth_phases_of
from cumulus.operators.reproduction import reproduction_numbers_of
from cumulus.operators.series import with_slope
from cumulus.sinks.tables import publish, read_current, write_version
from cumulus.sources import lookup as L

FIRST_DAY = _dt.date(2020, 1, 22)
KEYS = U.KEYS


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_updates")


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_wide")


def _value_cols(wide: DataFrame) -> list[str]:
    return wide.columns[4:]


def dedupe_update_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with redelivered copies removed: one row per ``update_id``."""
    return U.dedupe_deliveries(_feed(spark, data_dir))


def late_updates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value day: deliveries, late ones, series, restated series and the largest delay in hours."""
    return U.late_deliveries_by_day(_feed(spark, data_dir))


def calendar_week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value day of the feed with its Monday week start and the week's day count."""
    days = _feed(spark, data_dir).select("day").distinct().withColumn("week_start", week_start("day"))
    w = Window.partitionBy("week_start")
    return days.select("day", "week_start", F.count(F.lit(1)).over(w).cast("int").alias("week_days"))


def approx_distinct_series_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct series (State values, NULL counted) per country, by HyperLogLog++."""
    feed = _feed(spark, data_dir)
    return feed.groupBy("Country").agg(
        F.approx_count_distinct(F.struct("State"), rsd).cast("double").alias("approx_series")
    )


def approx_heavy_countries(spark: SparkSession, data_dir: str, threshold: float = 0.03) -> DataFrame:
    """Countries carrying at least ``threshold`` of the feed's rows, with their share.

    One pass over the feed: per-country counts are pre-aggregated in every
    task, and the total is summed over the (small) per-country result.
    """
    counts = _feed(spark, data_dir).groupBy("Country").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy())
    return counts.select("Country", share.alias("share")).where(F.col("share") >= threshold)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = _wide(spark, data_dir)
    return U.merge_series(wide, _value_cols(wide), FIRST_DAY, _feed(spark, data_dir))


def merged_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The merged long series (``State, Country, day, value, source``) and the conflicting keys."""
    wide = _wide(spark, data_dir)
    return U.merged_long(_merged(spark, data_dir)), U.wide_kept_unique(wide, _value_cols(wide))[1]


def upsert_merged(merged: DataFrame, table_dir: str, conflicts: DataFrame | None = None) -> str:
    """Upsert merged rows into the long table at ``table_dir``, keyed by State, Country, day.

    Rows of the new merge replace the stored rows with the same key; stored
    keys the merge does not touch stay, except series listed in ``conflicts``.  Merging the same result again
    writes an equal table.
    """
    spark = merged.sparkSession
    current = read_current(spark, table_dir)
    if current is None:
        out = merged
    else:
        keys = [*KEYS, "day"]
        kept = current.join(merged, U.null_safe_on(current, merged, keys), "left_anti")
        if conflicts is not None:
            kept = kept.join(conflicts, U.null_safe_on(kept, conflicts, KEYS), "left_anti")
        out = kept.select(*merged.columns).unionByName(merged)
    return write_version(out, table_dir)


def merge_series_updates(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the wide series; publishes the table and the conflicting keys.

    Without ``table_dir`` each input folder has a lasting table of its own.
    """
    merged, conflicts = merged_series(spark, data_dir)
    base = table_dir or f"{shared_dir(spark)}/tables/merged_series/{folder_tag(data_dir)}"
    upsert_merged(merged, f"{base}/series", conflicts)
    write_version(conflicts, f"{base}/conflicting_keys")
    return read_current(spark, f"{base}/series")


def repaired_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged history per key as filled, repaired arrays with increments."""
    return U.repaired_arrays(U.merged_arrays(_merged(spark, data_dir)))


#: Days that one task sorts by country while it writes them, about 0.1 GB of memory.
TASK_DAYS = 1_000_000


def in_country_order(arrays: DataFrame) -> DataFrame:
    """Series in ranges of (Country, State), each with about ``TASK_DAYS`` days at most.

    A small country's series stay in one task and a large one's are split over
    several, so each task writes few country folders.  Series are moved as
    arrays and become a row per day only where they are written; more series
    make more tasks, not larger ones.
    """
    days = arrays.agg(F.sum(F.size("series_values"))).first()[0] or 0
    tasks = max(arrays.sparkSession.sparkContext.defaultParallelism, -(-days // TASK_DAYS))
    return arrays.repartitionByRange(tasks, "Country", "State")


_TABLE_SCHEMA = "State STRING, day DATE, value DOUBLE, repaired DOUBLE, increment DOUBLE, Country STRING"


def repaired_series_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged history, filled and repaired with daily increments, written partitioned by country."""
    # The compact per-series arrays are checkpointed once, so counting and
    # sampling them reads the result instead of recomputing the merge.
    ranged = U.repaired_long_table(in_country_order(materialize(repaired_arrays(spark, data_dir))))
    out = out_dir or f"{shared_dir(spark)}/tables/repaired_series/{folder_tag(data_dir)}"
    table = spark.read.schema(_TABLE_SCHEMA).parquet(publish(ranged, out, partition_by=["Country"]))
    return table.select("State", "Country", "day", "value", "repaired", "increment")


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day over the merged history: repaired total, increase and series count."""
    long = U.repaired_long_table(repaired_arrays(spark, data_dir))
    return long.groupBy("Country", "day").agg(
        F.sum("repaired").alias("total"), F.sum("increment").alias("increment"), F.count(F.lit(1)).alias("series")
    )


def reproduction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day over the merged history, how many people one infected person goes on to infect."""
    return reproduction_numbers_of(country_daily_totals(spark, data_dir))


def growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' merged history split into phases of steady growth or decline."""
    return growth_phases_of(repaired_arrays(spark, data_dir))


def outbreak_clusters(spark: SparkSession, data_dir: str, limit_km: float = 250.0) -> DataFrame:
    """For every week, the places whose counts rise fast, joined into outbreaks across all borders."""
    wide = _wide(spark, data_dir)
    unique, _ = U.wide_kept_unique(wide, _value_cols(wide))
    second_week = FIRST_DAY + _dt.timedelta(7)  # the first one has none before it
    active = rising(U.repaired_long_table(repaired_arrays(spark, data_dir)), KEYS, second_week)
    where = unique.select(*KEYS, "Lat", "Long")
    placed = active.join(where, U.null_safe_on(active, where, KEYS)).select("week_start", active["State"], active["Country"], "increase", "Lat", "Long")
    found = outbreaks_of(materialize(positioned(placed, "Lat", "Long", limit_km)), limit_km)
    return found.select("week_start", *KEYS, "increase", "outbreak", "places", "outbreak_increase")


def continent_weekly_rates_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean daily increase per continent over the merged history of all series."""
    long = U.repaired_long_table(repaired_arrays(spark, data_dir))
    placed = T.join_lookup(long, L.usable_lookup(read_table(spark, data_dir, "country_groups")))
    daily = placed.groupBy("continent", "day").agg(F.sum("increment").alias("increase"))
    weekly = daily.groupBy("continent", week_start("day").alias("week_start"))
    return weekly.agg(F.count(F.lit(1)).cast("int").alias("days"), (F.sum("increase") / F.count(F.lit(1))).alias("mean_increase"))


def monthly_trends(long: DataFrame) -> DataFrame:
    """``month, State, Country, trend``: how fast a series' daily increase grew within a month, relative to its mean.

    The trend is the least-squares slope over the day of the month.  Months
    with one day or without an increase have none.
    """
    x, y = F.dayofmonth("day"), F.col("increment")
    sums = long.groupBy(F.trunc("day", "month").alias("month"), *KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(y).alias("y"), F.sum(x * y).alias("xy")
    )
    slope = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / (F.col("n") * F.col("xx") - F.col("x") * F.col("x"))
    return sums.where("n > 1 AND y > 0").select("month", *KEYS, (slope / (F.col("y") / F.col("n"))).alias("trend"))


def monthly_trend_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """For every month, the series in ``k`` clusters of similar trend over the merged history."""
    trends = materialize(monthly_trends(U.repaired_long_table(repaired_arrays(spark, data_dir))))
    clusters = F.broadcast(cluster_values(trends, "month", "trend", k))  # k rows a month
    placed = trends.join(clusters, "month").where("trend BETWEEN low AND high")
    return placed.select("month", *KEYS, "trend", "cluster", "centre")


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the feed's current value differs from the wide table's, and by how much."""
    wide = _wide(spark, data_dir)
    values = U.wide_long(U.wide_kept_unique(wide, _value_cols(wide))[0], _value_cols(wide), FIRST_DAY)
    return U.restatements(values, _feed(spark, data_dir)).select(
        *KEYS, "day", "wide_value", "update_value", "change"
    )


def group_trend_stats_extended(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Group trend statistics over the merged history of series that cover all of it."""
    arrays = materialize(
        repaired_arrays(spark, data_dir).withColumn("_last", F.date_add("first_day", F.size("series_values") - 1))
    )
    last_day = arrays.agg(F.max("_last")).first()[0]
    full = arrays.where((F.col("first_day") == F.lit(FIRST_DAY)) & (F.col("_last") == F.lit(last_day)))
    groups = L.usable_lookup(read_table(spark, data_dir, "country_groups"))
    scored = with_slope(full.drop("increments", "_last"))
    top = T.top_k_by_trend(scored, k)
    placed = T.join_lookup(top, groups)
    daily = T.with_daily_increment(T.group_daily_totals(placed, "continent"), "continent")
    return T.weekly_stats(daily, "continent")


# Reference SQL (DuckDB dialect) over the tables registered as views.
DEDUPE_UPDATE_DELIVERIES_SQL = "SELECT DISTINCT * FROM series_updates"

LATE_UPDATES_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM series_updates),
k AS (SELECT day, State, Country, count(*) AS n,
             count(*) FILTER (WHERE received_at >= CAST(day AS TIMESTAMP) + INTERVAL 48 HOUR) AS late,
             max(epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) AS delay
      FROM d GROUP BY day, State, Country)
SELECT day, CAST(sum(n) AS BIGINT) AS deliveries, CAST(sum(late) AS BIGINT) AS late, count(*) AS series,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS restated,
       CAST(floor(max(delay) / 3600000000) AS BIGINT) AS max_delay_hours
FROM k GROUP BY day
"""

CALENDAR_WEEK_BUCKET_SQL = """
WITH d AS (SELECT DISTINCT day FROM series_updates)
SELECT day, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(count(*) OVER (PARTITION BY date_trunc('week', day)) AS INTEGER) AS week_days
FROM d
"""

APPROX_HEAVY_COUNTRIES_SQL = """
SELECT Country, share FROM (
    SELECT Country, count(*) / sum(count(*)) OVER () AS share FROM series_updates GROUP BY Country)
WHERE share >= 0.03
"""

_MERGE_BASE = """
WITH w AS (SELECT * FROM series_wide WHERE d_1_22_20 IS NOT NULL),
wd AS (SELECT DISTINCT * FROM w),
conf AS (SELECT State, Country FROM wd GROUP BY State, Country HAVING count(*) > 1),
wu AS (SELECT wd.* FROM wd ANTI JOIN conf ON wd.State IS NOT DISTINCT FROM conf.State
                                         AND wd.Country = conf.Country),
wl AS (SELECT State, Country, CAST(strptime(substr(name, 3), '%m_%d_%y') AS DATE) AS day, v AS value
       FROM (UNPIVOT (SELECT * EXCLUDE (Lat, Long) FROM wu) ON COLUMNS('^d_') INTO NAME name VALUE v)),
cur AS (SELECT State, Country, day, arg_max(value, (received_at, update_id)) AS value
        FROM series_updates WHERE value IS NOT NULL GROUP BY State, Country, day),
cu AS (SELECT cur.* FROM cur ANTI JOIN conf ON cur.State IS NOT DISTINCT FROM conf.State
                                           AND cur.Country = conf.Country),
merged AS (
    SELECT coalesce(cu.State, wl.State) AS State, coalesce(cu.Country, wl.Country) AS Country,
           coalesce(cu.day, wl.day) AS day,
           CASE WHEN cu.day IS NOT NULL THEN cu.value ELSE wl.value END AS value,
           CASE WHEN cu.day IS NOT NULL THEN 'update' ELSE 'wide' END AS source
    FROM wl FULL OUTER JOIN cu ON wl.State IS NOT DISTINCT FROM cu.State AND wl.Country = cu.Country
                               AND wl.day = cu.day)
"""
MERGE_SERIES_UPDATES_SQL = _MERGE_BASE + "SELECT State, Country, day, value, source FROM merged"

RESTATEMENT_DIFF_SQL = _MERGE_BASE + """
SELECT wl.State, wl.Country, wl.day, wl.value AS wide_value, cur.value AS update_value,
       cur.value - wl.value AS change
FROM wl JOIN cur ON wl.State IS NOT DISTINCT FROM cur.State AND wl.Country = cur.Country AND wl.day = cur.day
WHERE wl.value IS DISTINCT FROM cur.value
"""

# The merged history per key, gaps and NULLs filled forward, repaired recursively.
_REPAIRED_BASE = _MERGE_BASE.replace("WITH w AS", "WITH RECURSIVE w AS", 1) + """,
ks AS (SELECT State, Country, row_number() OVER () AS sid, min(day) AS first_day, max(day) AS last_day
       FROM merged GROUP BY State, Country),
grid AS (SELECT ks.sid, ks.State, ks.Country, ks.first_day, CAST(t.g AS DATE) AS day
         FROM ks, generate_series(ks.first_day, ks.last_day, INTERVAL 1 DAY) AS t(g)),
f AS MATERIALIZED (
    SELECT grid.sid, grid.State, grid.Country, grid.day, CAST(grid.day - grid.first_day AS INTEGER) AS pos,
           last_value(m.value IGNORE NULLS) OVER (PARTITION BY grid.sid ORDER BY grid.day
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM grid LEFT JOIN merged AS m ON m.State IS NOT DISTINCT FROM grid.State AND m.Country = grid.Country
                                    AND m.day = grid.day),
rec(sid, pos, r) AS (
    SELECT sid, pos, v FROM f WHERE pos = 0
    UNION ALL
    SELECT f.sid, f.pos,
           CASE WHEN f.v >= rec.r THEN f.v
                ELSE coalesce(floor((rec.r + (SELECT q.v FROM f AS q WHERE q.sid = f.sid AND q.pos > f.pos
                                                AND q.v >= rec.r ORDER BY q.pos LIMIT 1)) / 2), rec.r) END
    FROM rec JOIN f ON f.sid = rec.sid AND f.pos = rec.pos + 1),
rt AS MATERIALIZED (
    SELECT f.sid, f.State, f.Country, f.day, f.pos, f.v AS value, rec.r AS repaired,
           rec.r - coalesce(lag(rec.r) OVER (PARTITION BY f.sid ORDER BY f.pos), 0) AS increment
    FROM f JOIN rec USING (sid, pos))
"""
REPAIRED_SERIES_TABLE_SQL = _REPAIRED_BASE + "SELECT State, Country, day, value, repaired, increment FROM rt"
COUNTRY_DAILY_TOTALS_SQL = _REPAIRED_BASE + """
SELECT Country, day, sum(repaired) AS total, sum(increment) AS increment, count(*) AS series
FROM rt GROUP BY Country, day
"""
REPRODUCTION_NUMBERS_SQL = _REPAIRED_BASE + """,
i AS MATERIALIZED (SELECT Country, day, sum(increment) AS increment FROM rt GROUP BY Country, day),
weights AS (SELECT s, pow(s, 0.87) * exp(-0.28 * s) / sum(pow(s, 0.87) * exp(-0.28 * s)) OVER () AS w FROM range(1, 29) AS t(s)),
c AS (SELECT a.Country, a.day, sum(b.increment) AS cases FROM i AS a JOIN i AS b
      ON b.Country = a.Country AND b.day BETWEEN a.day - 6 AND a.day GROUP BY ALL),
e AS (SELECT a.Country, a.day, sum(weights.w * b.increment) AS expected
      FROM i AS a, range(0, 7) AS t(k), weights, i AS b
      WHERE b.Country = a.Country AND b.day = a.day - CAST(t.k + weights.s AS INTEGER) GROUP BY ALL)
SELECT Country, day, cases, expected, cases / expected AS r FROM c JOIN e USING (Country, day) WHERE expected >= 10
"""
GROUP_TREND_STATS_EXTENDED_SQL = _REPAIRED_BASE + """,
full_keys AS (SELECT sid FROM rt GROUP BY sid
              HAVING min(day) = DATE '2020-01-22' AND max(day) = (SELECT max(day) FROM rt)),
pts AS (SELECT rt.sid, any_value(State) OVER (PARTITION BY rt.sid) AS State, Country,
               CAST(greatest(pos - 1, 0) AS DOUBLE) AS x, increment AS y
        FROM rt JOIN full_keys USING (sid)),
sc AS (SELECT sid, any_value(State) AS State, any_value(Country) AS Country,
              CASE WHEN count(*) * sum(x * x) - sum(x) * sum(x) <> 0
                   THEN (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) END
                   AS slope
       FROM pts GROUP BY sid),
top AS (SELECT sid, Country FROM sc
        ORDER BY slope DESC NULLS LAST, Country ASC NULLS FIRST, State ASC NULLS FIRST LIMIT 100),
grp AS (SELECT country, continent FROM country_groups WHERE continent IS NOT NULL AND continent <> ''),
tot AS (SELECT grp.continent, rt.day, sum(rt.repaired) AS total
        FROM top JOIN grp ON grp.country = top.Country JOIN rt ON rt.sid = top.sid GROUP BY ALL),
d AS (SELECT continent, day,
             total - coalesce(lag(total) OVER (PARTITION BY continent ORDER BY day), 0) AS increment FROM tot)
SELECT continent, CAST(date_trunc('week', day) AS DATE) AS week_start, avg(increment) AS mean,
       coalesce(stddev_samp(increment), 0) AS stdev, max(increment) AS max, min(increment) AS min
FROM d GROUP BY ALL
"""
