"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage


def _toward_least(links: DataFrame) -> DataFrame:
    """Point each node's neighbours, and the node, to the least node among them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps that replace links by links to smaller nodes until each
    node points straight at its component. The number of rounds grows with the
    logarithm of the longest path, and the number of links never grows. Links with
    a null end and links of a node to itself are left out.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _toward_least(large)
        links = cut_lineage(small.select("a", F.col("least").alias("b")).union(small.where("b != least").select("b", "least")).distinct())
