"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links``, whose columns are ``a`` and ``b``; the root is the smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours
    below its smallest one, then itself and its smaller neighbours. Long chains shorten
    by half or more each time. Each step's links are written, so lineage stays short.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        both = _both_ways(links)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(larger.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        links = stored(smaller.union(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
