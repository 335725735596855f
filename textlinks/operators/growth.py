"""How a crawl graph and its separations change as crawl files are added.

Files are numbered in order, and run n uses the first n of them. An edge that
first appears in file f is in the graph of every run from f on, so one table of
first appearances stands for the graphs of all runs, and one search answers
them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.staging import staged
from . import search
from .graph import entity_pairs


def first_edges(mentions: DataFrame, files: DataFrame) -> DataFrame:
    """src, dst and the first file in which a document links them.

    ``mentions`` has doc_key, segment and entity; ``files`` segment and file.
    """
    sets = mentions.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("entity")).alias("entities"), F.min("segment").alias("segment")
    )
    numbered = sets.join(small_side(files), "segment").groupBy("entities").agg(F.min("file").alias("file"))
    return entity_pairs(numbered, keep=("file",)).groupBy("src", "dst").agg(F.min("file").alias("file"))


def first_vertices(edges: DataFrame) -> DataFrame:
    """vertex and the first file in which it has an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex"), "file").groupBy("vertex").agg(F.min("file").alias("file"))


def least_hops(edges: DataFrame, start: str, max_hops: int = search.DEFAULT_MAX_HOPS) -> DataFrame:
    """Least hops from ``start`` to each vertex, and the runs for which they hold.

    Returns vertex, hops, file and before: the distance is ``hops`` from run
    ``file`` up to, but not including, run ``before`` (NULL: no end). Round by
    round, a vertex is kept if a path of one more edge reaches it in an earlier
    run than all shorter ones do.
    """
    level = first_vertices(edges).where(F.col("vertex") == start)
    level = staged(level.select("vertex", F.lit(0).alias("hops"), "file", F.lit(None).cast("long").alias("before")), "arrivals")
    levels = [level]
    for hops in range(1, max_hops + 1):
        known = reduce(DataFrame.unionByName, levels).groupBy("vertex").agg(F.min("file").alias("before"))
        ahead = level.select(F.col("vertex").alias("src"), F.col("file").alias("reached")).join(edges, "src")
        ahead = ahead.groupBy(F.col("dst").alias("vertex")).agg(F.min(F.greatest("reached", "file")).alias("file"))
        better = ahead.join(known, "vertex", "left").where("before is null or file < before")
        level = staged(better.select("vertex", F.lit(hops).alias("hops"), "file", "before"), "arrivals")
        if level.isEmpty():
            break
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def runs_between(first, before, last: int):
    """One row per run from ``first`` up to ``before``, or to the last run."""
    end = F.coalesce(before - 1, F.lit(last))
    return F.explode(F.when(first <= end, F.sequence(first, end))).alias("files")


def separation_by_files(
    counts: DataFrame, mentions: DataFrame, start: str | None = None, target: str | None = None, max_hops: int = search.DEFAULT_MAX_HOPS
) -> DataFrame:
    """Per run: counts, graph size and the separation of two places.

    ``counts`` has segment, records and passing of each crawl file;
    ``mentions`` as in :func:`first_edges`. Files are taken in code point order
    of their names. By default the search runs between the whole graph's
    :func:`search.default_ends`. Names are lower-cased.
    """
    counts = staged(counts.withColumn("file", F.row_number().over(Window.orderBy("segment")).cast("long")), "file-counts")
    last = counts.count()
    edges = staged(first_edges(mentions, counts.select("segment", "file")), "first-edges")
    ends = search.default_ends(edges)
    start, target = ends[0] if start is None else start, ends[1] if target is None else target
    start, target = start.lower(), target.lower()

    near = staged(least_hops(edges, start, max_hops), "least-hops")
    reached = near.where(F.col("vertex") == target).select("hops", runs_between(F.col("file"), F.col("before"), last))
    into = edges.where(F.col("dst") == target).select(F.col("src").alias("vertex"), F.col("file").alias("linked"))
    ways = (
        near.join(into, "vertex")
        .select("vertex", (F.col("hops") + 1).alias("hops"), runs_between(F.greatest("file", "linked"), F.col("before"), last))
        .groupBy("files", "hops")
        .agg(F.count_distinct("vertex").alias("directions"))
    )
    answers = reached.join(ways, ["files", "hops"], "left")

    size = lambda table, name: table.groupBy("file").agg(F.count(F.lit(1)).alias(name))
    grown = counts.join(size(first_vertices(edges), "vertices"), "file", "left").join(size(edges, "edges"), "file", "left")
    so_far = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name)
    runs = grown.select(F.col("file").alias("files"), *map(total, ["records", "passing", "vertices", "edges"]))
    found = F.col("hops").isNotNull()
    return runs.join(answers, "files", "left").select(
        *runs.columns,
        found.alias("found"),
        F.col("hops").cast("int"),
        F.when(F.col("hops") > 0, F.col("hops") - 1).cast("int").alias("separation"),
        F.when(found, F.coalesce("directions", F.lit(0))).cast("long").alias("directions"),
    )
