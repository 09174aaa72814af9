"""Near-optimal clusters of one number per row, for every group of a large table.

A group of any size is summarised by a histogram whose bins keep their count,
mean and spread.  Rounds over the table split the bins that still matter, until
the spread inside bins is a small share of the clusters' own.  Then the best
cut between bins, found exactly, is near the best cut between rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins that a bin is split into.
_PARTS = 32


def best_cuts(count: np.ndarray, mean: np.ndarray, k: int) -> tuple[list[int], float]:
    """Where at most ``k`` clusters of bins in ascending order begin, and their squared distances to their means.

    ``count`` rows are taken to lie on their bin's ``mean``.
    """
    middle = np.average(mean, weights=count)
    n, s, q = (np.concatenate([[0], np.cumsum(count * (mean.astype(np.longdouble) - middle) ** power)]) for power in range(3))

    def spread(first: np.ndarray, last: int) -> np.ndarray:
        """Squared distances of the bins from each of ``first`` to before ``last``."""
        return np.maximum(q[last] - q[first] - (s[last] - s[first]) ** 2 / (n[last] - n[first]), 0)

    best = np.concatenate([[0], [spread(np.zeros(1, int), last)[0] for last in range(1, len(n))]])
    begins = []
    for clusters in range(2, min(k, len(count)) + 1):
        new, begin = np.full(len(n), np.inf, np.longdouble), np.zeros(len(n), int)
        for last in range(clusters, len(n)):
            first = np.arange(clusters - 1, last)
            costs = best[first] + spread(first, last)
            begin[last] = first[np.argmin(costs)]
            new[last] = costs.min()
        best = new
        begins.append(begin)
    cuts, last = [], len(count)
    for begin in reversed(begins):
        last = int(begin[last])
        cuts.append(last)
    return [0, *reversed(cuts)], float(best[-1])


def _bins_of(rows: DataFrame, group: str, value: str, edges: dict[object, np.ndarray]) -> pd.DataFrame:
    """Count, mean, spread, least and largest value of every bin; bin ``i`` begins at edge ``i``."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins = np.zeros(len(batch), np.int32)
            for name, at in batch.groupby("g").indices.items():
                bins[at] = np.searchsorted(edges[name], batch["v"].to_numpy()[at], side="right")
            yield batch.assign(bin=bins)

    kind = rows.schema[group].dataType.simpleString()
    placed = rows.select(F.col(group).alias("g"), F.col(value).alias("v")).mapInPandas(place, f"g {kind}, v double, bin int")
    moments = placed.groupBy("g", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count(F.lit(1))).alias("spread"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    return moments.toPandas().sort_values(["g", "low"], ignore_index=True)


def cluster_values(rows: DataFrame, group: str, value: str, k: int = 4, error: float = 0.001) -> DataFrame:
    """Per group, up to ``k`` clusters of near-equal values: ``group, cluster, low, high, centre``.

    Clusters are numbered from 1 by ascending values and do not overlap; a row
    belongs to the cluster with ``low <= value <= high``, ``centre`` is the mean
    of its rows.  With ``k`` or fewer different values each is a cluster.  The
    squared distances to the centres are at most 1.07 times the smallest
    possible ones for the default ``error``, the share of them that may lie
    within bins.  ``value`` must not be null or NaN.  ``rows`` is read once a
    round, so pass a saved table.  There must be few enough groups for the
    driver to hold their histograms, as with months or years.
    """
    spark = rows.sparkSession
    names = [row["g"] for row in rows.select(F.col(group).alias("g")).distinct().collect()]
    edges: dict[object, np.ndarray] = {name: np.empty(0) for name in names}
    done: list[tuple] = []
    while edges:
        left = {}
        for name, bins in _bins_of(rows.where(F.col(group).isin(list(edges))), group, value, edges).groupby("g"):
            n, mean = bins["n"].to_numpy(float), bins["mean"].to_numpy()
            low, high = bins["low"].to_numpy(), bins["high"].to_numpy()
            inside = np.where(low == high, 0.0, bins["spread"])
            cuts, between = best_cuts(n, mean, k)
            splits = inside > error * (between + inside.sum()) / (2 * len(bins)) if len(bins) > k else low < high
            # bins whose limits are neighbouring numbers cannot be split
            splits &= np.nextafter(low, np.inf) < high
            if inside.sum() > error * (between + inside.sum()) and splits.any():
                parts = [np.linspace(a, b, _PARTS + 1)[1:] for a, b in zip(low[splits], high[splits])]
                left[name] = np.unique(np.concatenate([low[1:], *parts]))
                continue
            for number, (first, last) in enumerate(zip(cuts, [*cuts[1:], len(n)]), 1):
                centre = float(np.average(mean[first:last], weights=n[first:last]))
                done.append((name, number, float(low[first]), float(high[last - 1]), centre))
        edges = left
    kind = rows.schema[group].dataType.simpleString()
    return spark.createDataFrame(done, f"{group} {kind}, cluster int, low double, high double, centre double")
