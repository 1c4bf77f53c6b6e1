"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("to"))
    moved = links.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return moved.unionByName(least.select("a", F.col("to").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``) with the smallest node they can reach.

    Returns ``node`` and ``component`` for every node that isn't the smallest
    of its component.  Links of a node to itself are ignored.  The number of steps grows with the
    logarithm of the longest path, and no node's neighbours are gathered in one place.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = staged(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = staged(_small_star(_large_star(links).distinct()).distinct(), "links")
