"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node that it reaches.

    Each round takes the smallest label among a node's neighbours and then the
    label of the label, so long chains shorten fast; the graph stays distributed.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node")
    while True:
        labels = saved(labels, "labels")
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        stepped = saved(better.join(further, "component").select("node", "old", F.least("component", "next").alias("component")), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("component != old").isEmpty():
            return labels
