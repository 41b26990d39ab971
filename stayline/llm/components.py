"""Connected components of a link table, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: rows of ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each round ties a node's larger
    neighbours, then its smaller ones, to the smallest node next to it, until
    every node hangs on its component's smallest. Rounds grow with the logarithm
    of the longest chain; no task holds a component.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        tied = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(tied.union(least.select("a", F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
