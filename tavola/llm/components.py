"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Name every node of ``links`` (long columns ``a``, ``b``) by the smallest node it can reach.

    Returns ``node``, ``root``.  Links are rewired towards ever smaller neighbours, first
    from each node's larger neighbours, then from its smaller ones, until nothing changes;
    the number of rounds grows with the logarithm of the longest chain.  The smallest
    neighbour is found by a partial aggregate and joined back, so the many links of a hub
    can be split over tasks.  No links: an empty table.
    """
    larger = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    larger, state = _settled(larger)
    while True:
        both = larger.unionByName(larger.select(F.col("b").alias("a"), F.col("a").alias("b")))
        starred = _distinct(_towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        nearest = _towards_smallest(starred)
        larger, after = _settled(_distinct(
            nearest.select("a", F.col("low").alias("b"))
            .unionByName(nearest.select(F.col("b").alias("a"), F.col("low").alias("b")))))
        if after == state:
            break
        state = after
    members = larger.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``: the smallest of node ``a`` and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").withColumn("low", F.least("a", "low"))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = cut_lineage(links)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
