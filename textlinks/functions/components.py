"""Connected components by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the least of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("vertex", "other")
    least = both.groupBy("vertex").agg(F.min("other").alias("least"))
    linked = both.join(least, "vertex").where(F.col("other") > F.col("vertex"))
    return linked.select(F.col("other").alias("high"), F.least("least", "vertex").alias("low")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") > F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.toDF("high", "low")).distinct()


def least_reachable(links: DataFrame) -> DataFrame:
    """For each linked vertex, the least vertex it is connected to.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a null end are ignored. Returns
    vertex and component, without the components' own least vertices. Star
    steps repeat until the edges stay the same, which takes a number of rounds
    that grows with the logarithm of the largest component, not its diameter.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("vertex", "component")
        edges, before = staged(small_star(large_star(edges)), "links"), now
