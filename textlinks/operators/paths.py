"""Shortest paths themselves: the chain of each request, and the traffic of each vertex."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.staging import staged
from . import search


def request_chains(
    edges: DataFrame, vertices: DataFrame, requests: DataFrame, max_hops: int = search.DEFAULT_MAX_HOPS
) -> DataFrame:
    """The requests with found, hops and path, the vertices of one shortest chain.

    ``requests`` has source, target and directed, as in
    :func:`search.batch_requests`. The chain is followed back from the target,
    one level at a time, for all requests at once. Among equally short chains
    the least predecessor is taken. ``path`` is NULL where nothing is found.
    """
    graph, levels = search.search_requests(edges, vertices, requests, max_hops)
    answers = staged(search.answer_requests(requests, search.distances(levels), graph, vertices, ("directed",)), "answers")
    ident = ["source", "directed", "target"]
    chains = answers.where("found").select(*ident, "hops", F.array("target").alias("path")).distinct()
    into = graph.select("directed", F.col("src").alias("vertex"), F.col("dst").alias("next"))
    for hops in range(len(levels) - 1, 0, -1):
        heads = chains.where(F.col("hops") >= hops).withColumn("next", F.col("path")[0])
        before = heads.join(into, ["directed", "next"]).join(levels[hops - 1].drop("hops"), ["source", "directed", "vertex"])
        longer = before.groupBy(*ident, "hops", "path").agg(F.min("vertex").alias("vertex"))
        longer = longer.select(*ident, "hops", F.concat(F.array("vertex"), "path").alias("path"))
        chains = staged(longer.unionByName(chains.where(F.col("hops") < hops)), "chains")
    return answers.join(chains.drop("hops"), ident, "left").select(*requests.columns, "found", "hops", "path")


def count_paths(links: DataFrame, vertices: DataFrame) -> list[DataFrame]:
    """Levels of a search from every vertex, with the number of shortest paths to each."""
    level = staged(vertices.select(F.col("vertex").alias("source"), "vertex", F.lit(1.0).alias("paths")), "path-counts")
    levels = [level]
    while True:
        reached = reduce(DataFrame.unionByName, levels).select("source", "vertex")
        ahead = level.join(links, level["vertex"] == links["src"]).groupBy("source", F.col("dst").alias("vertex"))
        level = staged(ahead.agg(F.sum("paths").alias("paths")).join(reached, ["source", "vertex"], "left_anti"), "path-counts")
        if level.isEmpty():
            return levels
        levels.append(level)


def betweenness(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """How many shortest paths between other vertices run through each vertex.

    For every ordered pair of vertices, each vertex between them counts the
    share of the pair's shortest paths that it lies on. Paths are counted
    outwards from every source, then their shares are summed on the way back,
    so no path is ever listed. The state has one row per connected pair.
    """
    links = small_side(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    levels = count_paths(links, vertices)
    later = levels[-1].withColumn("through", F.lit(0.0))
    found = [later.limit(0)]
    for level in reversed(levels[1:-1]):
        share = later.select("source", F.col("vertex").alias("dst"), ((F.col("through") + 1) / F.col("paths")).alias("share"))
        gained = share.join(links, "dst").groupBy("source", F.col("src").alias("vertex")).agg(F.sum("share").alias("share"))
        through = F.coalesce(F.col("share") * F.col("paths"), F.lit(0.0)).alias("through")
        later = staged(level.join(gained, ["source", "vertex"], "left").select("source", "vertex", "paths", through), "path-shares")
        found.append(later)
    total = reduce(DataFrame.unionByName, found).groupBy("vertex").agg(F.sum("through").alias("through"))
    return vertices.join(total, "vertex", "left").select("vertex", F.coalesce("through", F.lit(0.0)).alias("betweenness"))
