"""Operators on the long update feed of series values and its merge into the series.

The feed carries one row per delivered value: ``update_id, State, Country,
day, value, received_at``.  Deliveries can be redelivered (same
``update_id``), arrive late, or restate a day with a new value.  The current
value of a (series, day) is the non-NULL value with the latest
``received_at``, ties to the larger ``update_id``.

Keys are ``(State, Country)`` compared exactly, with a NULL State equal to
a NULL State; joins on them use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import series as FS

KEYS = ["State", "Country"]
# Order key of a delivery: received_at (microseconds) in the top digits, then
# update_id offset to stay positive in a twenty-digit slot.
_ID_SLOT = 10**20
_ID_OFFSET = 2**63


def ntz_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ or DATE, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def delivery_order(received_at: str = "received_at", update_id: str = "update_id") -> Column:
    """One DECIMAL(38,0) that orders deliveries by ``received_at``, then ``update_id``.

    Packing both into one number lets ``max_by`` pick the current value with
    a hash aggregate (and partial aggregation) instead of sorting structs.
    """
    def big(n: int) -> Column:
        return F.lit(str(n)).cast("decimal(38,0)")

    micros = ntz_micros(received_at).cast("decimal(38,0)")
    uid = (F.col(update_id).cast("decimal(38,0)") + big(_ID_OFFSET)).cast("decimal(38,0)")
    return (micros * big(_ID_SLOT) + uid).cast("decimal(38,0)")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def dedupe_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``update_id``.

    Rows sharing an ``update_id`` are copies of one delivery, so a plain
    ``distinct`` (a hash aggregate on the row) keeps exactly one of each;
    restatements have their own ids and stay.
    """
    return feed.distinct()


def current_values(feed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and day, the latest non-NULL delivered value (``keys, day, value``)."""
    order = delivery_order()
    return (
        feed.where(F.col("value").isNotNull())
        .groupBy(*keys, "day")
        .agg(F.max_by("value", order).alias("value"))
    )


def late_deliveries_by_day(feed: DataFrame, keys: Sequence[str] = KEYS, late_hours: int = 48) -> DataFrame:
    """Per value day: deliveries, late deliveries, series, restated series and the largest delay.

    A delivery is late when it arrives ``late_hours`` or more after 00:00 of
    its day.  Two partial aggregations (per key and day, then per day)
    replace distinct counts.
    """
    delay_us = ntz_micros("received_at") - ntz_micros("day")
    per_key = (
        dedupe_deliveries(feed)
        .groupBy("day", *keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(delay_us >= late_hours * 3_600_000_000, 1).otherwise(0)).alias("_late"),
            F.max(delay_us).alias("_delay"),
        )
    )
    return per_key.groupBy("day").agg(
        F.sum("_n").alias("deliveries"),
        F.sum("_late").cast("long").alias("late"),
        F.count(F.lit(1)).alias("series"),
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("restated"),
        F.floor(F.max("_delay") / 3_600_000_000).cast("long").alias("max_delay_hours"),
    )


def wide_kept_unique(wide: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = KEYS):
    """Kept wide rows reduced to one row per key, and the keys with conflicting rows.

    Identical rows count once: a key whose smallest and largest row are equal
    has one distinct row; any other key conflicts and is returned separately.
    """
    row = F.struct(*[c for c in wide.columns if c not in keys])
    ends = wide.where(F.col(value_cols[0]).isNotNull()).groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return ends.where(same).select(*keys, "_lo.*").select(*wide.columns), ends.where(~same).select(*keys)


def wide_long(unique: DataFrame, value_cols: Sequence[str], first_day, keys: Sequence[str] = KEYS) -> DataFrame:
    """Kept wide rows as ``keys, day, value``; value column ``i`` is ``first_day + i``.

    A NULL cell carries no value for its day and gives no row, as a NULL
    delivery in the feed does.
    """
    arr = F.array(*[F.col(c).cast("double") for c in value_cols])
    return (
        unique.select(*keys, F.posexplode(arr).alias("_pos", "value"))
        .where(F.col("value").isNotNull())
        .select(*keys, F.date_add(F.lit(first_day), F.col("_pos")).alias("day"), "value")
    )


def merge_series(wide: DataFrame, value_cols: Sequence[str], first_day, feed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Upsert the feed's current values into the wide series: ``keys, history``, one row per series.

    ``history`` has an element ``day, _order, value`` for every day with a value, in day order.  A
    current update replaces the wide value of its day and adds days the wide
    table lacks.  Wide rows without a first value are skipped; keys whose other wide
    rows differ are left out with their updates.  Wide values take order key 0
    and deliveries their packed (received_at, update_id) key; the last element
    of a day is the current one.  A series travels as one array and its
    deliveries, never as a row per day, so a task holds little.
    """
    others = [c for c in wide.columns if c not in keys and c not in value_cols]
    row = F.struct(*others, F.array(*[F.col(c).cast("double") for c in value_cols]).alias("_values"))
    upd = feed.where(F.col("value").isNotNull()).select(*keys, F.struct("day", delivery_order().alias("_order"), "value").alias("_delivery"))
    rows = wide.where(F.col(value_cols[0]).isNotNull()).select(*keys, row.alias("_row")).unionByName(upd, allowMissingColumns=True)
    series = rows.groupBy(*keys).agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"), F.array_sort(F.collect_list("_delivery")).alias("_new"))

    def dated(value, i):
        return F.struct(F.date_add(F.lit(first_day), i).alias("day"), F.lit(0).cast("decimal(38,0)").alias("_order"), value.alias("value"))

    def merged(both):
        old, new = both["old"], both["new"]
        # Days before the first delivery stay as they are; only the others are sorted in.
        before = lambda e: F.coalesce(e["day"] < F.get(new, F.lit(0))["day"], F.size(new) == 0)
        mixed = F.array_sort(F.concat(F.filter(old, lambda e: ~before(e)), new))
        last = FS.let(mixed, lambda m: F.filter(m, lambda e, i: (i == F.size(m) - 1) | ~e["day"].eqNullSafe(F.get(m, i + 1)["day"])))
        return F.concat(F.filter(old, before), last)

    kept = series.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    old = F.filter(F.transform(F.coalesce("_lo._values", F.array().cast("array<double>")), dated), lambda e: e["value"].isNotNull())
    return kept.select(*keys, FS.let(F.struct(old.alias("old"), F.col("_new").alias("new")), merged).alias("history"))


def merged_long(merged: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Merged series as ``keys, day, value, source``, one row per day with a value."""
    # For a plain explode Spark adds a filter on the history's size, which merges every series again to know it.
    days = merged.select(*keys, F.explode_outer("history").alias("_e")).where(F.col("_e").isNotNull())
    source = F.when(F.col("_e._order") > 0, "update").otherwise("wide")
    return days.select(*keys, F.col("_e.day").alias("day"), F.col("_e.value").alias("value"), source.alias("source"))


def merged_arrays(merged: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Merged series as dense, filled arrays: ``keys, first_day, series_values``, as ``series_arrays_from_long`` gives them."""

    def dense(h):
        def stretch(e, i):
            earlier = F.transform(F.filter(F.slice(h, 1, i + 1), lambda x: x["value"].isNotNull()), lambda x: x["value"])
            days = F.coalesce(F.datediff(F.get(h, i + 1)["day"], e["day"]), F.lit(1))
            return F.array_repeat(F.coalesce(e["value"], F.try_element_at(earlier, F.lit(-1))), days)

        return F.flatten(F.transform(h, stretch))

    first = F.array_min(F.transform("history", lambda e: e["day"]))
    return merged.select(*keys, first.alias("first_day"), FS.let(F.col("history"), dense).alias("series_values"))


def restatements(wide_values: DataFrame, feed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days present on both sides whose current update differs from the wide value."""
    upd = current_values(feed, keys).withColumnRenamed("value", "update_value")
    w = wide_values.withColumnRenamed("value", "wide_value")
    cond = null_safe_on(w, upd, keys) & (w["day"] == upd["day"])
    joined = w.join(upd, cond, "inner").select(
        *[w[k] for k in keys], w["day"], "wide_value", "update_value"
    )
    return joined.where(~F.col("wide_value").eqNullSafe(F.col("update_value"))).withColumn(
        "change", F.col("update_value") - F.col("wide_value")
    )


def series_arrays_from_long(long: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Dense, filled series per key from long ``keys, day, value`` rows.

    Days missing between a key's first and last day, and NULL values, take
    the previous value that exists.  The window and the gathering aggregate
    share one shuffle on the key; a key's group is bounded by its history.
    Output: ``keys, first_day, series_values`` (one element per day).
    """
    w = Window.partitionBy(*keys).orderBy("day")
    filled = long.select(
        *keys,
        "day",
        F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
        F.coalesce(F.datediff(F.lead("day").over(w), F.col("day")), F.lit(1)).alias("_span"),
    )
    gathered = filled.groupBy(*keys).agg(
        F.min("day").alias("first_day"),
        F.array_sort(F.collect_list(F.struct("day", "_v", "_span"))).alias("_s"),
    )
    dense = F.flatten(F.transform("_s", lambda e: F.array_repeat(e["_v"], e["_span"])))
    return gathered.select(*keys, "first_day", dense.alias("series_values"))


def repaired_arrays(series: DataFrame) -> DataFrame:
    """Add ``repaired`` and ``increments`` arrays to a series frame."""
    with_r = series.withColumn("repaired", FS.repair_dips("series_values"))
    return with_r.withColumn("increments", FS.increments("repaired"))


def repaired_long_table(arrays: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``keys, day, value, repaired, increment`` from repaired arrays."""
    z = F.arrays_zip(
        F.col("series_values").alias("value"), F.col("repaired").alias("repaired"), F.col("increments").alias("increment")
    )
    return arrays.select(*keys, "first_day", F.posexplode(z).alias("_pos", "_e")).select(
        *keys,
        F.date_add("first_day", F.col("_pos")).alias("day"),
        F.col("_e.value").alias("value"),
        F.col("_e.repaired").alias("repaired"),
        F.col("_e.increment").alias("increment"),
    )
