"""Outbreaks: places whose counts rise fast, joined with all such places near them.

Places are points on a sphere, kept in kilometres from its centre, where a
limit along the ground is a limit on the straight distance.  The sphere is cut
into cubes so small that everything within one is near.  So cubes, not places,
are linked, and a week has no more cubes than the Earth's surface has room for,
however many places report.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import week_start

RADIUS_KM = 6371.0
#: Boxes along each edge of a cube; only boxes whose distance leaves it open are compared place by place.
BOXES = 8
#: Numbers that a cube's place along one axis can take in its name.
AXIS = 1 << 16
AXES = ("x", "y", "z")


def rising(long: DataFrame, keys: Sequence[str], since: datetime.date, least: float = 50.0, growth: float = 1.5) -> DataFrame:
    """``week_start, keys, increase`` of every key and week whose increase is high and well above the week before.

    ``long`` has ``keys, day, increment``.  A week without rows counts as 0.
    Weeks before that of ``since`` are only compared with.
    """
    weekly = long.groupBy(*keys, week_start("day").alias("week_start")).agg(F.coalesce(F.sum("increment"), F.lit(0.0)).alias("increase"))
    w = Window.partitionBy(*keys).orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    before = F.coalesce(F.when(follows, F.lag("increase").over(w)), F.lit(0.0))
    high = (F.col("increase") >= least) & (F.col("increase") >= growth * F.col("before"))
    return weekly.withColumn("before", before).where(high & (F.col("week_start") >= week_start(F.lit(since)))).select("week_start", *keys, "increase")


def positioned(places: DataFrame, lat: str, lon: str, limit_km: float) -> DataFrame:
    """Add ``x, y, z``, the ``cube`` that holds them and the ``box`` in it; places without a position are left out."""
    up, east = F.radians(lat), F.radians(lon)
    at = {"x": F.cos(up) * F.cos(east), "y": F.cos(up) * F.sin(east), "z": F.sin(up)}
    rows = places.withColumns({axis: RADIUS_KM * value for axis, value in at.items()})
    rows = rows.where(" AND ".join(f"{axis} IS NOT NULL AND NOT isnan({axis})" for axis in AXES))
    edge = straight(limit_km) / math.sqrt(3)
    return rows.withColumns({"cube": _name(edge), "box": _name(edge / BOXES)})


def straight(ground_km: float) -> float:
    """The straight distance between two points ``ground_km`` apart along the ground."""
    return 2 * RADIUS_KM * math.sin(ground_km / (2 * RADIUS_KM))


def _name(edge: float) -> Column:
    x, y, z = (F.floor(F.col(axis) / edge) + AXIS // 2 for axis in AXES)
    return (x * AXIS + y) * AXIS + z


def near_cubes(places: DataFrame, limit_km: float) -> DataFrame:
    """``week_start, cube, other`` for cubes that hold two places within the limit of each other.

    Two boxes link their cubes if even their farthest corners are near, and
    cannot if their nearest are not.  Places are compared only where all boxes
    of two cubes leave it open; a box with one place leaves nothing open.
    """
    limit = straight(limit_km) ** 2
    ends = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = places.groupBy("week_start", "cube", "box").agg(*ends)
    cubes = boxes.select("week_start", "cube").distinct()
    steps = [(i * AXIS + j) * AXIS + k for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3)]
    beside = F.explode(F.array(*[F.col("cube") + F.lit(s) for s in steps if s > 0]))
    pairs = cubes.withColumn("other", beside).join(cubes.withColumnRenamed("cube", "other"), ["week_start", "other"])
    others = boxes.toDF("week_start", "other", "other_box", *[f"{c}_2" for c in boxes.columns[3:]])
    met = pairs.join(boxes, ["week_start", "cube"]).join(others, ["week_start", "other"])
    gap = lambda a: F.greatest(F.col(f"lo_{a}_2") - F.col(f"hi_{a}"), F.col(f"lo_{a}") - F.col(f"hi_{a}_2"), F.lit(0.0))
    reach = lambda a: F.greatest(F.col(f"hi_{a}_2") - F.col(f"lo_{a}"), F.col(f"hi_{a}") - F.col(f"lo_{a}_2"))
    met = met.withColumns({"least": sum(gap(a) * gap(a) for a in AXES), "most": sum(reach(a) * reach(a) for a in AXES)})
    keys = ["week_start", "cube", "other"]
    judged = met.where(F.col("least") <= limit).groupBy(*keys).agg(F.min("most").alias("closest"))
    open_boxes = met.where(F.col("least") <= limit).join(judged.where(F.col("closest") > limit), keys).select(*keys, "box", "other_box")
    own = places.select("week_start", "box", *AXES).distinct()
    theirs = own.toDF("week_start", "other_box", *[f"{a}_2" for a in AXES])
    apart = sum((F.col(a) - F.col(f"{a}_2")) * (F.col(a) - F.col(f"{a}_2")) for a in AXES)
    compared = open_boxes.join(own, ["week_start", "box"]).join(theirs, ["week_start", "other_box"]).where(apart <= limit)
    return judged.where(F.col("closest") <= limit).select(*keys).union(compared.select(*keys).distinct())


def joined_cubes(links: pd.DataFrame) -> pd.DataFrame:
    """``week_start, cube, outbreak`` of one week's linked cubes: the smallest cube that each one reaches."""
    cubes, ends = np.unique(links[["cube", "other"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(cubes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    return pd.DataFrame({"week_start": links["week_start"].iloc[0], "cube": cubes, "outbreak": cubes[label]})


def outbreaks_of(places: DataFrame, limit_km: float = 250.0) -> DataFrame:
    """Add ``outbreak, places, outbreak_increase`` to the positioned places of each week.

    An outbreak is all places that chains of neighbours connect.  ``places`` is
    read several times, so pass a saved table.
    """
    # a week's links are bounded by the cubes on the Earth's surface, so one task can follow its chains
    labels = near_cubes(places, limit_km).groupBy("week_start").applyInPandas(joined_cubes, "week_start date, cube long, outbreak long")
    sums = places.groupBy("week_start", "cube").agg(F.count(F.lit(1)).alias("n"), F.sum("increase").alias("sum"))
    named = sums.join(labels, ["week_start", "cube"], "left").withColumn("outbreak", F.coalesce("outbreak", "cube"))
    whole = named.groupBy("week_start", "outbreak").agg(F.sum("n").alias("places"), F.sum("sum").alias("outbreak_increase"))
    totals = named.select("week_start", "cube", "outbreak").join(whole, ["week_start", "outbreak"])
    return places.join(totals, ["week_start", "cube"])
