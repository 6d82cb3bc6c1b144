"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``: numbers): the smallest node it is connected to.

    Alternates two steps until nothing changes. Each node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows, so paths
    shrink to stars in a number of rounds that grows with their length's logarithm.
    The smallest nodes are written before they are joined, so that Spark can split
    the many edges of one node among tasks.
    """
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs, before = written(pairs.distinct(), "edges"), None
    while (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "least")
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = written(larger.where("a != b").distinct(), "edges")
        least = written(larger.groupBy("a").agg(F.min("b").alias("root")), "least")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smaller = smaller.unionByName(least.select("a", F.col("root").alias("b")))
        pairs = written(smaller.where("a != b").distinct(), "edges")
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
