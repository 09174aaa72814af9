"""Helpers that the operators share: saved intermediate tables and gapless numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    Cuts the lineage, so that steps which read the rows several times compute
    them once and a lost executor costs a re-read only.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_side(df: DataFrame, name: str, most: int = 100_000) -> DataFrame:
    """A saved join side, sent to every executor if it has at most ``most`` rows, so that hot keys stay spread."""
    side = saved(df, name)
    return F.broadcast(side) if side.count() <= most else side


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key of a document made from its id and text, never null.

    Ids may be null or repeated; rows that agree in both columns are the same
    document and share the key.
    """
    parts = (docs[id_col], docs[text_col])
    return F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"))


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``name``.

    A group may hold any share of the rows: it is dealt over many buckets by a
    hash of ``order``, each bucket numbers its own rows, and the buckets'
    counts give the numbers they start from.  ``df`` is read twice, so pass a
    saved table where it is costly; ``groups`` must not be null.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*groups, "_bucket"]
    upto = Window.partitionBy(*groups).orderBy("_bucket")
    starts = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, (F.sum("_n").over(upto) - F.col("_n")).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return dealt.join(starts, keys).withColumn(name, F.col("_start") + place - 1).drop("_bucket", "_start")


def join_counted(rows: DataFrame, side: DataFrame, keys: Sequence[str], count: str, most: int = 10_000) -> DataFrame:
    """Inner join to ``side``, which has each key once and in ``count`` how many of ``rows`` have it.

    Keys with more than one in ``most`` of all rows number less than ``most``;
    they are sent to every executor, so their rows stay where they are.  The
    others are joined by a shuffle.  Both sides are read twice.
    """
    many = max(rows.count() // most, 1000)
    hot = F.broadcast(side.where(F.col(count) > many))
    return rows.join(hot, list(keys)).unionByName(rows.join(hot, list(keys), "left_anti").join(side.where(F.col(count) <= many), list(keys)))
