"""Connected components over links that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import scratch_root


def components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Large-star and small-star steps in turn: each node's larger neighbours, then
    its smaller ones, are tied to the smallest node around it. The number of
    links never grows and the rounds grow with the logarithm of the longest
    chain. Each round is checkpointed, so a lost executor costs one round.
    """
    scratch_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        after = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).where("a <> b").distinct().checkpoint())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    roots = after.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
