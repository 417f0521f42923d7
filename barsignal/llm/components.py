"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.session import stored


def _point_to_least(links: DataFrame) -> DataFrame:
    """Replace each node's links (``a`` to ``b``) by links from its neighbours to the least of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the least node it can reach (``node``, ``root``).

    Rounds of large-star and small-star steps shrink the graph to one star for each component; the
    number of rounds grows with the logarithm of the longest path. Each round's links are written
    to the shared folder. Links with a null end and links of a node to itself are ignored, repeated
    links count once, and without links the result is empty.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _point_to_least(large.distinct())
        ends = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        links = stored(small.select(ends).select("col.*").where("a <> b").distinct(), "links")
