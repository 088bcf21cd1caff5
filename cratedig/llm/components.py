"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (columns a, b), as (id, component_id).

    Links are turned into stars in alternating steps. First each node's larger neighbours are
    linked to its smallest one, then its smaller neighbours and itself. When nothing changes, each
    node has one link, to the smallest of its component. A step is an aggregation and a join, so
    the neighbours of a hub are never gathered in one place, and the number of steps grows with
    the logarithm of the number of nodes.
    """

    def fresh(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        links = written(pairs.where("a > b").distinct(), "links")
        return links, tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())

    links, state = fresh(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links, now = fresh(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least))
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
        state = now
