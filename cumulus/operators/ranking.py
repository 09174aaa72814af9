"""Ranking of whole tables and top-k per group without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33


def global_rank(df: DataFrame, order, rank_col: str = "rank") -> tuple[DataFrame, int]:
    """Number rows 1..N in the total order ``order``; returns the ranked rows and N.

    A window without partitioning would pull every row into one task.
    Instead the table is range-partitioned and sorted (``orderBy``) and each
    row gets its position inside its partition.  Partition sizes (one number
    per partition) go to the driver, become offsets, and come back as a
    broadcast table bounded by the partition count.  The sorted table is
    checkpointed to the shared folder first, so sizes and rows come from the
    same materialised partitions even if an executor is lost.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    located = ids.select(
        "*",
        F.shiftright("_id", _ROW_BITS).alias("_part"),
        F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1).alias("_local"),
    )
    sizes = sorted(tuple(r) for r in located.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((int(part), total))
        total += int(n)
    table = spark.createDataFrame(offsets or [(0, 0)], "_part LONG, _offset LONG")
    ranked = located.join(F.broadcast(table), "_part")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
    return ranked.drop("_id", "_part", "_local", "_offset"), total


def top_k_per_group(df: DataFrame, group_col: str, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    Planned with a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most ``k`` rows per group: a group holding a third of
    all rows costs no more shuffle than any other.
    """
    w = Window.partitionBy(group_col).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
