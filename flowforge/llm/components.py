"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import stored


def _star(pairs: DataFrame) -> DataFrame:
    """Per ``u``: its smallest partner or itself."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; component is its smallest node.

    Alternates two steps until nothing changes: every node's larger partners
    are linked to its smallest partner, then its smaller ones are. Links stay
    linear in number and each component ends as a star around its smallest
    node, after a number of steps that grows with the logarithm of its size.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_star(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")))
        large = stored(larger.distinct(), "links")
        smaller = (large.join(_star(large), "u").where("v <> low")
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = stored(smaller.union(_star(large).select("u", F.col("low").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
