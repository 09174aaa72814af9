"""Approximate nearest neighbours with balanced posting lists.

The centroids of the lists come from a bounded sample and are small enough for
every task's memory, where a graph over them is searched.  Each vector is put
into its nearest list; one that lies near a boundary goes into several.  A query reads
only the lists whose centroids are nearly as close as the nearest one.  Lists
of any size are read in parts, so that no task gets a whole hot list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.frames import saved

#: Rows that the lists are fitted on, at most.
SAMPLE = 50_000
#: Vectors, and distinct queries, that one task compares at once.
PART = 8_192


@dataclass
class ListIndex:
    """Centroids, each one's neighbours in the graph, and the places from which searches start."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point and their distances, nearest first."""
        width = min(width, len(self.centres))
        near = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        best = None
        while True:
            ids = np.sort(near, axis=1)
            far = np.linalg.norm(points[:, None, :] - self.centres[ids], axis=2)
            far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
            if best is not None and np.array_equal(ids, best):
                return ids, far
            best = ids
            near = np.concatenate([ids, self.links[ids].reshape(len(points), -1)], axis=1)


def fit_lists(sample: np.ndarray, lists: int, seed: int = 0) -> ListIndex:
    """Halve the distinct sampled vectors until there are at least ``lists`` parts, and link the parts' centres.

    A part is halved at the median along the line between two centres found by
    a few k-means steps, so all parts are of equal size.
    """
    rng, parts, done = np.random.RandomState(seed), [np.unique(sample, axis=0)], []
    per_list = max(8, -(-len(parts[0]) // lists))
    while parts:
        part = parts.pop()
        if len(part) <= per_list:
            done.append(part.mean(axis=0))
            continue
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(5):
            side = (part - (a + b) / 2) @ (a - b) > 0
            if side.all() or not side.any():
                break
            a, b = part[side].mean(axis=0), part[~side].mean(axis=0)
        order = np.argsort(part @ (a - b), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    centres = np.array(done)
    links = np.empty((len(centres), min(12, len(centres)) + 4), np.int64)
    for i, centre in enumerate(centres):
        links[i, :-4] = np.argsort(np.linalg.norm(centres - centre, axis=1))[: links.shape[1] - 4]
        links[i, -4:] = rng.randint(0, len(centres), 4)  # long links keep the graph in one piece
    return ListIndex(centres, links, np.arange(0, len(centres), max(1, len(centres) // 32)))


def _usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite numbers, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & ~odd & F.exists(vector, lambda x: x != 0)


def _points(vectors: pd.Series, longest: float | None) -> np.ndarray:
    """Vectors with one more component, which gives all stored ones the length ``longest``; queries get 0.

    Among vectors of equal length the nearest one has the largest inner product.
    """
    x = np.array(vectors.tolist(), np.float64)
    more = np.zeros(len(x)) if longest is None else np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))
    return np.column_stack([x, more])


def _lists_of_rows(rows: DataFrame, index, longest: float, spread: float, copies: int) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = index.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                ids, far = lists.search(_points(part["vector"], longest), copies)
                row, k = np.nonzero(far <= spread * far[:, :1])
                yield pd.DataFrame({"list": ids[row, k], "vec_id": part["vec_id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})

    return rows.mapInPandas(assign, "list long, vec_id long, vector array<double>")


def _lists_of_queries(queries: DataFrame, index, sizes: dict[int, int], ratio: float, width: int, least: int) -> DataFrame:
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(index.value.centres), np.int64)
        counts[list(sizes)] = list(sizes.values())
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids, far = index.value.search(_points(part["vector"], None), width)
                before = np.cumsum(counts[ids], axis=1) - counts[ids]
                row, k = np.nonzero((far <= ratio * far[:, :1]) | (before < least))
                yield pd.DataFrame({"list": ids[row, k], "query": part["query"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})

    return queries.mapInPandas(choose, "list long, query long, vector array<double>")


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` largest inner products, ties to smaller ids: place, ids, products."""
    rough = queries @ vectors.T
    for i, row in enumerate(rough):
        if len(row) > k:
            edge = np.partition(row, len(row) - k)[len(row) - k]
            near = np.flatnonzero(row >= edge - 1e-9 * max(1.0, abs(edge)))
        else:
            near = np.arange(len(row))
        exact = np.einsum("nd,d->n", vectors[near], queries[i])  # the same sum for equal vectors wherever they stand
        order = np.lexsort((ids[near], -exact))[:k]
        yield i, ids[near][order], exact[order]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, ratio: float = 1.08, width: int = 256, spread: float = 1.1, copies: int = 4
) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query.

    Both tables have ``vec_id`` and ``embedding``; returns ``query_id, rank``
    (from 1)``, vec_id, score``, ties to smaller ids.  A query never finds rows
    of its own id.  Vectors that are null, zero, of another size than most, or hold null, NaN
    or infinite components take no part.  Rows that agree in id and vector count
    once.  ``ratio`` is how much farther than the nearest centroid a list may
    be to be read, among the ``width`` nearest; near lists are read on until
    they hold enough rows.  An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    common = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], empty)
    plain = lambda df, name: df.where(_usable(F.col("embedding"), common["size"])).select(
        F.col("vec_id").cast("long").alias(name), F.col("embedding").cast("array<double>").alias("vector")
    )
    rows, asked = plain(vectors, "vec_id"), plain(queries, "query_id").withColumn("query", F.xxhash64("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not total:
        return spark.createDataFrame([], empty)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    index = spark.sparkContext.broadcast(fit_lists(_points(sample, longest), round(total**0.5 / 8) or 1))

    stored = saved(_lists_of_rows(rows, index, longest, spread, copies), "posting_lists")
    sizes = {row["list"]: row["count"] for row in stored.groupBy("list").count().collect()}  # a row per centroid
    # equal queries are searched once; one place more makes up for a query's own row
    distinct = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    wanted = saved(_lists_of_queries(distinct, index, sizes, ratio, width, 10 * k), "query_lists")
    askers = {row["list"]: row["count"] for row in wanted.groupBy("list").count().collect()}

    parts = [(i, -(-n // PART), -(-askers.get(i, 0) // PART)) for i, n in sizes.items() if i in askers]
    parts = F.broadcast(spark.createDataFrame(parts, "list long, rows_in int, queries_in int"))  # a row per centroid
    deal = lambda df, own, one, other, key: df.join(parts, "list").withColumn(one, F.pmod(F.xxhash64(key), own).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col("queries_in" if own == "rows_in" else "rows_in") - 1))
    )
    left = deal(stored, "rows_in", "r", "q", "vec_id").select("list", "r", "q", "vec_id", "vector")
    right = deal(wanted, "queries_in", "q", "r", "query").select("list", "r", "q", "query", "vector")

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asking.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        x, ids, names = np.array(own["vector"].tolist()), own["vec_id"].to_numpy(), asking["query"].to_numpy()
        found = []
        for at in range(0, len(names), 256):
            block = np.array(asking["vector"].iloc[at : at + 256].tolist())
            found += [pd.DataFrame({"query": names[at + i], "vec_id": v, "score": s}) for i, v, s in best_matches(block, x, ids, k + 1)]
        return pd.concat(found)

    met = left.groupBy("list", "r", "q").cogroup(right.groupBy("list", "r", "q")).applyInPandas(compare, "query long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = met.distinct().withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= k + 1)
    results = asked.select("query_id", "query").distinct().join(best.drop("place"), "query").where("vec_id != query_id")
    results = results.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return results.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
