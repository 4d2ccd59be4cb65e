"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.session import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, from pairs of long ids ``a`` and ``b``.

    Nodes that are the smallest of their component, or in no link to another node,
    are left out. Each round joins every node to the smallest neighbour known so far,
    first for its larger neighbours, then for its smaller ones (the alternating star
    method), so long chains shrink by a constant factor and the number of links never
    grows. Links stay in Spark; each round is written to the shared folder. So are the
    smallest neighbours before they are joined: Spark splits the links of a node that has
    very many only if both sides of the join come straight from a shuffle.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    table, state = store(links, "links"), None
    while True:
        both = table.union(table.select("low", "node"))
        least = store(both.groupBy("node").agg(F.least("node", F.min("low")).alias("least")), "least")
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        larger = store(larger.distinct(), "links")
        discard(least)
        least = store(larger.groupBy("node").agg(F.min("low").alias("least")), "least")
        smaller = larger.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = store(smaller.union(least).distinct(), "links")
        discard(table, larger, least)
        table, before = stars, state
        state = table.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return table.withColumnRenamed("low", "component")
