"""Jobs over the typed ``bulletins`` table.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a lazy DataFrame.  Jobs that publish output write it under the
session's shared folder (``spark.checkpoint.dir``) as a new table version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import folder_tag, materialize, read_table, shared_dir
from cumulus.functions import dates as D
from cumulus.operators import bulletins as B
from cumulus.operators import weekly as W
from cumulus.operators.delays import outcome_delays_of
from cumulus.operators.occupancy import forecast_occupancy
from cumulus.sinks.reports import write_ordered_csv, write_per_key_csv
from cumulus.sinks.tables import publish, read_current, upsert

ANCHOR = _dt.date(2020, 2, 24)
RATE_COUNTERS = ["dimessi_guariti", "tamponi"]


def _bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulletins")


def _counted_rows(df: DataFrame) -> DataFrame:
    """Rows that enter the weekly jobs: recoveries present, day derived."""
    return B.with_day(df).where(F.col("dimessi_guariti").isNotNull())


def weekly_rates_of(df: DataFrame, float32: bool = False) -> DataFrame:
    """Weekly mean daily increase of recoveries and tests per area, from bulletin rows."""
    return W.weekly_rates(
        _counted_rows(df), ["stato"], RATE_COUNTERS, ["rate_recovered", "rate_tests"], anchor=ANCHOR, float32=float32
    )


def weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates from every bulletin, redeliveries and corrections included."""
    return weekly_rates_of(_bulletins(spark, data_dir))


def weekly_rates_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates computed in 32-bit floats, so 83 / 7 prints as 11.857142."""
    return weekly_rates_of(_bulletins(spark, data_dir), float32=True)


def latest_bulletins_of(df: DataFrame) -> DataFrame:
    return B.latest_bulletins(df)


def weekly_rates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates after corrections replace what they amend and redeliveries are dropped."""
    return weekly_rates_of(latest_bulletins_of(_bulletins(spark, data_dir)))


def weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and anchored week: the close (latest bulletin) and the bulletin count."""
    closes = W.weekly_close(_counted_rows(_bulletins(spark, data_dir)), ["stato"], RATE_COUNTERS, anchor=ANCHOR)
    return closes.select(
        "stato",
        "week",
        "close_day",
        F.col("dimessi_guariti").alias("recovered"),
        F.col("tamponi").alias("tests"),
        "n_rows",
    )


def previous_week_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly close paired with the previous week's close (zero baseline for week 1)."""
    closes = W.weekly_close(_counted_rows(_bulletins(spark, data_dir)), ["stato"], RATE_COUNTERS, anchor=ANCHOR)
    paired = W.previous_week_close(closes, ["stato"], RATE_COUNTERS, anchor=ANCHOR)
    return paired.select(
        "stato",
        "week",
        "close_day",
        F.col("dimessi_guariti").alias("recovered"),
        F.col("tamponi").alias("tests"),
        "n_rows",
        "prev_day",
        F.col("prev_dimessi_guariti").alias("prev_recovered"),
        F.col("prev_tamponi").alias("prev_tests"),
    )


def weekly_rates_all_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rate of each cumulative counter per area, in long form, over latest bulletins."""
    long = B.counter_long(latest_bulletins_of(_bulletins(spark, data_dir)))
    rates = W.weekly_rates(long, ["stato", "counter"], ["value"], ["rate"], anchor=ANCHOR)
    return rates.select("stato", "counter", "week", "start_day", "rate")


def anchored_week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bulletin keyed by its anchored week."""
    df = B.with_day(_bulletins(spark, data_dir))
    return df.select("stato", "day", D.anchored_week_index("day", ANCHOR).alias("week"))


def previous_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report day with the Sunday on or before it."""
    days = _bulletins(spark, data_dir).select(D.timestamp_to_day("data").alias("day")).distinct()
    return days.select(
        "day",
        D.previous_sunday("day").alias("sunday"),
        F.datediff("day", D.previous_sunday("day")).cast("int").alias("days_since"),
    )


def publication_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole calendar days between each bulletin's report day and the day it was received."""
    df = _bulletins(spark, data_dir)
    return df.select(
        "stato",
        D.timestamp_to_day("data").alias("report_day"),
        D.timestamp_to_day("published_at").alias("received_day"),
    ).withColumn("delay_days", D.day_distance("report_day", "received_day").cast("int"))


def earlier_later_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, its first and last bulletin by report day."""
    return B.first_last_bulletin(_bulletins(spark, data_dir))


def bulletin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which an area sent nothing, between its first and last bulletin."""
    return B.bulletin_gaps(_bulletins(spark, data_dir))


def bulletin_counter_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cumulative counter falls below its previous reported value."""
    return B.counter_falls(latest_bulletins_of(_bulletins(spark, data_dir)))


def _merge_latest(rows: DataFrame) -> DataFrame:
    return B.latest_bulletins(rows.drop("day"))


def upsert_latest_bulletins(updates: DataFrame, table_dir: str) -> str:
    """Upsert bulletins into the latest-bulletin table at ``table_dir`` (keyed by area and day).

    The merge picks the same winner whatever the order or repetition of the
    rows, so replaying a batch leaves the table unchanged.
    """
    rows = latest_bulletins_of(updates)
    return upsert(rows, table_dir, _merge_latest)


def latest_bulletins(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Latest bulletin per area and day, upserted into a table and read back.

    Without ``table_dir`` each input folder has a lasting table of its own.
    """
    table_dir = table_dir or f"{shared_dir(spark)}/tables/latest_bulletins/{folder_tag(data_dir)}"
    upsert_latest_bulletins(_bulletins(spark, data_dir), table_dir)
    return read_current(spark, table_dir)


def weekly_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates of all areas written as one CSV report per area; returns the rows in order."""
    rates = materialize(weekly_rates(spark, data_dir))
    out_dir = f"{shared_dir(spark)}/reports/weekly_rates/{folder_tag(data_dir)}"
    write_per_key_csv(rates, out_dir, "stato", ["week"])
    return rates.orderBy("stato", "week")


def intensive_care_forecast(spark: SparkSession, data_dir: str, first_day: _dt.date = _dt.date(2020, 12, 14), days: int = 14) -> DataFrame:
    """Every area's intensive-care patients on each of ``days`` days from ``first_day`` on.

    Learns only from bulletins published before ``first_day`` begins.
    """
    known = _bulletins(spark, data_dir).where(F.col("published_at") < F.lit(first_day).cast("timestamp_ntz"))
    return forecast_occupancy(latest_bulletins_of(known), "terapia_intensiva", first_day, days)


def national_weekly_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly mean daily increase of recoveries and tests over all areas together, also written as a CSV report."""
    totals = B.national_totals(latest_bulletins_of(_bulletins(spark, data_dir)), RATE_COUNTERS)
    rates = materialize(W.weekly_rates(totals, [], RATE_COUNTERS, ["rate_recovered", "rate_tests"], anchor=ANCHOR))
    write_ordered_csv(rates, out_dir or f"{shared_dir(spark)}/reports/national_weekly_rates/{folder_tag(data_dir)}", ["week"])
    return rates


def weekly_rates_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's weekly rates as they were known when the week ended, beside the current ones.

    What was known at a week's end needs the bulletins of that week and the one
    before, so each bulletin enters at most two such views.
    """
    bulletins = _bulletins(spark, data_dir)
    week = D.anchored_week_index("day", ANCHOR)
    seen = B.with_day(bulletins).withColumn("known", F.explode(F.array(week, week + 1)))
    seen = seen.where(F.col("published_at") < F.date_add(F.lit(ANCHOR), 7 * F.col("known")).cast("timestamp_ntz"))
    rows = B.latest_bulletins(seen.drop("day"), within=["known"]).where(F.col("dimessi_guariti").isNotNull())
    names = ["first_recovered", "first_tests"]
    first = W.weekly_rates(rows, ["stato", "known"], RATE_COUNTERS, names, anchor=ANCHOR).where("week = known")
    current = weekly_rates_of(latest_bulletins_of(bulletins))
    return current.join(first.select("stato", "week", *names), ["stato", "week"], "full").select(
        "stato", "week", "first_recovered", "rate_recovered", "first_tests", "rate_tests"
    )


def bulletin_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every bulletin with its time span, written as a table and read back.

    ``cumulus.operators.bulletins.bulletins_known_at`` gives the bulletins of
    any past moment from it.  The same input writes an equal table.
    """
    out_dir = out_dir or f"{shared_dir(spark)}/tables/bulletin_history/{folder_tag(data_dir)}"
    versions = B.bulletin_versions(_bulletins(spark, data_dir))
    return spark.read.schema(versions.schema).parquet(publish(versions, out_dir))


def bulletin_balance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of current bulletins that do not add up within the bulletin or with the day before."""
    return B.balance_errors(latest_bulletins_of(_bulletins(spark, data_dir)))


def outcome_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, how many days recoveries and deaths follow the cases, and the share of cases ending in each."""
    return outcome_delays_of(latest_bulletins_of(_bulletins(spark, data_dir)))


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered as views.
# Shared steps: bulletin rows with recoveries, keyed by anchored week; closes; pairs.
_WEEKLY_PAIRS_SQL = """
WITH k AS (
    SELECT stato, CAST(data AS DATE) AS day, dimessi_guariti AS a, tamponi AS b,
           CAST(abs(CAST(data AS DATE) - DATE '2020-02-24') // 7 AS INTEGER) + 1 AS week
    FROM {source} WHERE dimessi_guariti IS NOT NULL),
c AS (
    SELECT stato, week, day AS close_day, a, b, n FROM (
        SELECT *, count(*) OVER (PARTITION BY stato, week) AS n,
               row_number() OVER (PARTITION BY stato, week ORDER BY day DESC, a DESC, b DESC) AS rn
        FROM k) WHERE rn = 1),
p AS (
    SELECT c.stato, c.week, c.close_day, c.a, c.b, c.n,
           CASE WHEN c.week = 1 THEN DATE '2020-02-23' ELSE q.close_day END AS prev_day,
           CASE WHEN c.week = 1 THEN 0 ELSE q.a END AS pa,
           CASE WHEN c.week = 1 THEN 0 ELSE q.b END AS pb
    FROM c LEFT JOIN c AS q ON q.stato = c.stato AND q.week = c.week - 1
    WHERE c.week = 1 OR q.week IS NOT NULL)
"""

LATEST_BULLETINS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT stato, CAST(data AS DATE) AS day, data, ricoverati_con_sintomi, terapia_intensiva,
           totale_ospedalizzati, isolamento_domiciliare, totale_positivi, variazione_totale_positivi,
           nuovi_positivi, dimessi_guariti, deceduti, totale_casi, tamponi, casi_testati, note_it,
           note_en, published_at,
           row_number() OVER (PARTITION BY stato, CAST(data AS DATE)
                              ORDER BY published_at DESC, tamponi DESC NULLS LAST,
                                       dimessi_guariti DESC NULLS LAST, data DESC) AS rn
    FROM bulletins) WHERE rn = 1
"""

WEEKLY_RATES_SQL = _WEEKLY_PAIRS_SQL.format(source="bulletins") + """
SELECT stato, week, CAST(prev_day + 1 AS DATE) AS start_day,
       abs(a - pa) / CAST(n AS DOUBLE) AS rate_recovered, abs(b - pb) / CAST(n AS DOUBLE) AS rate_tests
FROM p
"""

WEEKLY_RATES_LATEST_SQL = (
    _WEEKLY_PAIRS_SQL.format(source=f"({LATEST_BULLETINS_SQL})")
    + """
SELECT stato, week, CAST(prev_day + 1 AS DATE) AS start_day,
       abs(a - pa) / CAST(n AS DOUBLE) AS rate_recovered, abs(b - pb) / CAST(n AS DOUBLE) AS rate_tests
FROM p
"""
)

WEEKLY_RATES_FLOAT32_SQL = _WEEKLY_PAIRS_SQL.format(source="bulletins") + """
SELECT stato, week, CAST(prev_day + 1 AS DATE) AS start_day,
       CAST(CAST(abs(a - pa) AS FLOAT) / CAST(n AS FLOAT) AS FLOAT) AS rate_recovered,
       CAST(CAST(abs(b - pb) AS FLOAT) / CAST(n AS FLOAT) AS FLOAT) AS rate_tests
FROM p
"""

WEEKLY_CLOSE_SQL = _WEEKLY_PAIRS_SQL.format(source="bulletins") + """
SELECT stato, week, close_day, CAST(a AS BIGINT) AS recovered, CAST(b AS BIGINT) AS tests,
       CAST(n AS BIGINT) AS n_rows
FROM c
"""

PREVIOUS_WEEK_CLOSE_SQL = _WEEKLY_PAIRS_SQL.format(source="bulletins") + """
SELECT stato, week, close_day, CAST(a AS BIGINT) AS recovered, CAST(b AS BIGINT) AS tests,
       CAST(n AS BIGINT) AS n_rows, prev_day, CAST(pa AS BIGINT) AS prev_recovered,
       CAST(pb AS BIGINT) AS prev_tests
FROM p
"""

WEEKLY_RATES_REPORT_SQL = WEEKLY_RATES_SQL

ANCHORED_WEEK_INDEX_SQL = """
SELECT stato, CAST(data AS DATE) AS day,
       CAST(abs(CAST(data AS DATE) - DATE '2020-02-24') // 7 AS INTEGER) + 1 AS week
FROM bulletins
"""

PREVIOUS_SUNDAY_SQL = """
SELECT day, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS sunday,
       CAST(dayofweek(day) AS INTEGER) AS days_since
FROM (SELECT DISTINCT CAST(data AS DATE) AS day FROM bulletins)
"""

PUBLICATION_DELAY_DAYS_SQL = """
SELECT stato, CAST(data AS DATE) AS report_day, CAST(published_at AS DATE) AS received_day,
       CAST(abs(CAST(published_at AS DATE) - CAST(data AS DATE)) AS INTEGER) AS delay_days
FROM bulletins
"""

EARLIER_LATER_BULLETIN_SQL = """
WITH r AS (SELECT stato, CAST(data AS DATE) AS day, dimessi_guariti AS a, tamponi AS b
           FROM bulletins WHERE dimessi_guariti IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stato ORDER BY day ASC, a DESC, b DESC) AS rn
                     FROM r) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stato ORDER BY day DESC, a DESC, b DESC) AS rn
                     FROM r) WHERE rn = 1)
SELECT f.stato, f.day AS first_day, CAST(f.a AS BIGINT) AS first_recovered, CAST(f.b AS BIGINT) AS first_tests,
       l.day AS last_day, CAST(l.a AS BIGINT) AS last_recovered, CAST(l.b AS BIGINT) AS last_tests
FROM f JOIN l USING (stato)
"""

BULLETIN_GAPS_SQL = """
WITH d AS (SELECT DISTINCT stato, CAST(data AS DATE) AS day FROM bulletins),
n AS (SELECT stato, day, lead(day) OVER (PARTITION BY stato ORDER BY day) AS nxt FROM d)
SELECT stato, CAST(g AS DATE) AS missing_day, CAST(nxt - day - 1 AS INTEGER) AS run_length
FROM n, generate_series(day + 1, nxt - 1, INTERVAL 1 DAY) AS t(g)
WHERE nxt - day > 1
"""

BULLETIN_COUNTER_FALLS_SQL = f"""
WITH lb AS ({LATEST_BULLETINS_SQL}),
u AS (
    SELECT stato, day, 'dimessi_guariti' AS counter, CAST(dimessi_guariti AS BIGINT) AS value FROM lb
    UNION ALL SELECT stato, day, 'deceduti', CAST(deceduti AS BIGINT) FROM lb
    UNION ALL SELECT stato, day, 'totale_casi', CAST(totale_casi AS BIGINT) FROM lb
    UNION ALL SELECT stato, day, 'tamponi', CAST(tamponi AS BIGINT) FROM lb),
w AS (SELECT stato, counter, day, value,
             lag(day) OVER (PARTITION BY stato, counter ORDER BY day) AS previous_day,
             lag(value) OVER (PARTITION BY stato, counter ORDER BY day) AS previous_value
      FROM u WHERE value IS NOT NULL)
SELECT stato, counter, day, previous_day, previous_value, value FROM w WHERE value < previous_value
"""

WEEKLY_RATES_ALL_COUNTERS_SQL = f"""
WITH lb AS ({LATEST_BULLETINS_SQL}),
u AS (
    SELECT stato, day, 'dimessi_guariti' AS counter, CAST(dimessi_guariti AS BIGINT) AS value FROM lb
    UNION ALL SELECT stato, day, 'deceduti', CAST(deceduti AS BIGINT) FROM lb
    UNION ALL SELECT stato, day, 'totale_casi', CAST(totale_casi AS BIGINT) FROM lb
    UNION ALL SELECT stato, day, 'tamponi', CAST(tamponi AS BIGINT) FROM lb),
k AS (SELECT *, CAST(abs(day - DATE '2020-02-24') // 7 AS INTEGER) + 1 AS week FROM u WHERE value IS NOT NULL),
c AS (SELECT stato, counter, week, day AS close_day, value, n FROM (
          SELECT *, count(*) OVER (PARTITION BY stato, counter, week) AS n,
                 row_number() OVER (PARTITION BY stato, counter, week ORDER BY day DESC, value DESC) AS rn
          FROM k) WHERE rn = 1)
SELECT c.stato, c.counter, c.week,
       CAST(CASE WHEN c.week = 1 THEN DATE '2020-02-23' ELSE q.close_day END + 1 AS DATE) AS start_day,
       abs(c.value - CASE WHEN c.week = 1 THEN 0 ELSE q.value END) / CAST(c.n AS DOUBLE) AS rate
FROM c LEFT JOIN c AS q ON q.stato = c.stato AND q.counter = c.counter AND q.week = c.week - 1
WHERE c.week = 1 OR q.week IS NOT NULL
"""

NATIONAL_WEEKLY_RATES_SQL = f"""
WITH lb AS ({LATEST_BULLETINS_SQL}),
g AS (SELECT s.stato, CAST(t.d AS DATE) AS day FROM (SELECT DISTINCT stato FROM lb) AS s,
             (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM lb) AS t),
f AS (SELECT g.day,
             last_value(lb.dimessi_guariti IGNORE NULLS) OVER w AS a, last_value(lb.tamponi IGNORE NULLS) OVER w AS b
      FROM g LEFT JOIN lb ON lb.stato = g.stato AND lb.day = g.day
      WINDOW w AS (PARTITION BY g.stato ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
n AS (SELECT day, sum(coalesce(a, 0)) AS a, sum(coalesce(b, 0)) AS b,
             CAST(abs(day - DATE '2020-02-24') // 7 AS INTEGER) + 1 AS week FROM f GROUP BY day),
c AS (SELECT week, max(day) AS close_day, arg_max(a, day) AS a, arg_max(b, day) AS b, count(*) AS n FROM n GROUP BY week)
SELECT c.week, CAST(CASE WHEN c.week = 1 THEN DATE '2020-02-23' ELSE q.close_day END + 1 AS DATE) AS start_day,
       abs(c.a - CASE WHEN c.week = 1 THEN 0 ELSE q.a END) / CAST(c.n AS DOUBLE) AS rate_recovered,
       abs(c.b - CASE WHEN c.week = 1 THEN 0 ELSE q.b END) / CAST(c.n AS DOUBLE) AS rate_tests
FROM c LEFT JOIN c AS q ON q.week = c.week - 1 WHERE c.week = 1 OR q.week IS NOT NULL
"""

_FACTS = ", ".join(c for c in B.BULLETIN_COLUMNS if c != "stato")
_PER_MOMENT_SQL = LATEST_BULLETINS_SQL.replace("PARTITION BY stato,", "PARTITION BY published_at, stato,")
BULLETIN_HISTORY_SQL = f"""
WITH r AS ({_PER_MOMENT_SQL}),
h AS (SELECT *, lag(row({_FACTS})) OVER (PARTITION BY stato, day ORDER BY published_at) AS before FROM r)
SELECT stato, day, CAST(row_number() OVER w AS INTEGER) AS version, published_at AS valid_from,
       lead(published_at) OVER w AS valid_to, {_FACTS}
FROM h WHERE before IS DISTINCT FROM row({_FACTS})
WINDOW w AS (PARTITION BY stato, day ORDER BY published_at)
"""

BULLETIN_BALANCE_ERRORS_SQL = f"""
WITH lb AS ({LATEST_BULLETINS_SQL}),
t AS (
    SELECT stato, day, 'hospital' AS rule, totale_ospedalizzati AS reported,
           CAST(ricoverati_con_sintomi AS BIGINT) + terapia_intensiva AS expected FROM lb
    UNION ALL SELECT stato, day, 'positives', totale_positivi,
                     CAST(totale_ospedalizzati AS BIGINT) + isolamento_domiciliare FROM lb
    UNION ALL SELECT stato, day, 'cases', totale_casi,
                     CAST(totale_positivi AS BIGINT) + dimessi_guariti + deceduti FROM lb
    UNION ALL SELECT a.stato, a.day, 'positives_change', a.variazione_totale_positivi,
                     CAST(a.totale_positivi AS BIGINT) - b.totale_positivi
              FROM lb AS a JOIN lb AS b ON b.stato IS NOT DISTINCT FROM a.stato AND b.day = a.day - 1
    UNION ALL SELECT a.stato, a.day, 'new_cases', a.nuovi_positivi, CAST(a.totale_casi AS BIGINT) - b.totale_casi
              FROM lb AS a JOIN lb AS b ON b.stato IS NOT DISTINCT FROM a.stato AND b.day = a.day - 1)
SELECT stato, day, rule, CAST(reported AS BIGINT) AS reported, expected FROM t WHERE reported <> expected
"""
