"""Connected components of links between rows, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (columns a, b).

    Links are replaced again and again by links to smaller neighbours, first
    from larger nodes, then from all, until every node points at the smallest
    one of its component (Kiveris et al., 2014). Steps grow with the logarithm of the
    longest chain. Each takes minima per node, which combine before the shuffle.
    They are stored before they join the links, so that Spark sends them to all
    tasks while they are few, and splits nodes with very many links otherwise.
    Nodes without links don't appear.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    stars = stored(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "components")
    before = None
    while (state := fingerprint(stars)) != before:
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outer = both.join(stored(lowest, "components"), "a").where("b > a")
        outer = stored(outer.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")
        lowest = stored(outer.groupBy("a").agg(F.min("b").alias("low")), "components")
        inner = outer.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(inner.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
    return stars.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).union(stars.select("b", "b")).distinct()


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
