"""A stored index of separations: hops between any two vertices without a search.

Every vertex keeps its distance to and from a few hubs. Vertices rank as hubs
by their number of edges, and a pair of a vertex and a hub is kept only if no
place on any shortest path between them ranks higher. Every connected pair
then shares its highest-ranking place as a hub, so two short lists of hubs
give its distance. Hubs are searched in batches of growing size: what the
highest ones already explain stops the searches of all later ones early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.staging import staged
from .search import DEFAULT_MAX_HOPS

# Hubs of the first batch, and how many times more each later one may add.
FIRST_HUBS, GROWTH = 32, 32
LABEL = "side string, vertex string, hub string, degree long, hops int"


def batch_limits(degrees: DataFrame) -> list[int]:
    """Least degree of each batch of hubs, from one count per distinct degree."""
    limits, wanted, seen = [], FIRST_HUBS, 0
    for degree, n in degrees.groupBy("degree").count().orderBy(F.desc("degree")).toLocalIterator():
        seen += n
        if seen >= wanted:
            limits.append(degree)
            wanted = seen * GROWTH
    return [*limits, 0] if not limits or limits[-1] else limits


def before(degree: str, hub: str, other_degree: str, other: str) -> Column:
    """Whether one hub ranks before another: more edges, then the lesser name."""
    a, b = F.col(degree), F.col(other_degree)
    return (a > b) | ((a == b) & (F.col(hub) < F.col(other)))


def through(found: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``found`` with each hub that links their two ends: via, via_degree and via_hops."""
    near = labels.select("side", "vertex", F.col("hub").alias("via"), F.col("degree").alias("via_degree"), F.col("hops").alias("near"))
    other = F.when(F.col("side") == "in", "out").otherwise("in").alias("side")
    far = labels.select(other, F.col("vertex").alias("hub"), F.col("hub").alias("via"), F.col("hops").alias("far"))
    return found.join(near, ["side", "vertex"]).join(far, ["side", "hub", "via"]).withColumn("via_hops", F.col("near") + F.col("far"))


def search_hubs(hubs: DataFrame, links: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Distances of a batch of hubs, in both directions, level by level.

    A vertex is not followed further where earlier hubs already give a path
    that is no longer. Later levels would find it needless again, so every pair
    of a hub and a vertex is looked up once only.
    """
    ident = ["side", "hub", "vertex"]
    level = staged(hubs.withColumn("hops", F.lit(0)), "hub-level")
    reached, seen, hops = level, level, 0
    while True:
        hops += 1
        step = level.join(links, ["side", "vertex"]).select("side", "hub", "degree", F.col("next").alias("vertex")).distinct()
        step = step.join(seen.select(*ident), ident, "left_anti").withColumn("hops", F.lit(hops))
        level = step = staged(step, "hub-level")
        seen = seen.unionByName(step)
        if labels is not None:
            known = through(step, labels).where(F.col("via_hops") <= F.col("hops")).select(*ident).distinct()
            level = staged(step.join(known, ident, "left_anti"), "hub-level")
        if level.isEmpty():
            return reached
        reached = reached.unionByName(level)


def separation_index(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The index of a graph: vertex, side, hub and hops, written to the work folder.

    Side ``out`` has the hops of shortest paths from the vertex to the hub, side
    ``in`` those from the hub to the vertex. Every vertex is its own hub with 0
    hops. Leaving out any row would make some answer wrong. Repeated edges
    count once and self-loops change nothing; an empty graph has no rows.
    """
    links = staged(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "index-edges")
    ends = links.select(F.explode(F.array("src", "dst")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("degree"))
    degrees = staged(vertices.join(ends, "vertex", "left").select("vertex", F.coalesce("degree", F.lit(0)).alias("degree")), "degrees")
    forward = links.select(F.lit("in").alias("side"), F.col("src").alias("vertex"), F.col("dst").alias("next"))
    sides = small_side(forward.unionByName(links.select(F.lit("out").alias("side"), F.col("dst").alias("vertex"), F.col("src").alias("next"))))
    labels, above = None, None
    for least in batch_limits(degrees):
        some = degrees.where((F.col("degree") >= least) & (F.lit(above is None) | (F.col("degree") < (above or 0))))
        above = least
        hubs = some.select(F.explode(F.array(F.lit("in"), F.lit("out"))).alias("side"), F.col("vertex").alias("hub"), "degree", "vertex")
        found = staged(search_hubs(hubs, sides, labels), "hub-distances")
        # Hubs of one batch are searched side by side, so those that others of the batch make needless go afterwards.
        needless = through(found, found).where((F.col("via_hops") <= F.col("hops")) & before("via_degree", "via", "degree", "hub"))
        kept = found.join(needless.select("side", "hub", "vertex").distinct(), ["side", "hub", "vertex"], "left_anti")
        labels = staged(kept if labels is None else labels.unionByName(kept), "separation-index")
    return labels.select("vertex", "side", "hub", F.col("hops").cast("int"))


def indexed_hops(pairs: DataFrame, index: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The distinct (source, target) pairs that are connected, with their hops.

    ``keys`` are columns of both tables that tell several graphs apart.
    """
    leave = index.where("side = 'out'").select(*keys, F.col("vertex").alias("source"), "hub", F.col("hops").alias("first"))
    arrive = index.where("side = 'in'").select(*keys, F.col("vertex").alias("target"), "hub", F.col("hops").alias("second"))
    met = pairs.select(*keys, "source", "target").distinct().join(leave, [*keys, "source"]).join(arrive, [*keys, "target", "hub"])
    return met.groupBy(*keys, "source", "target").agg(F.min(F.col("first") + F.col("second")).alias("hops"))


def answer_from_index(
    requests: DataFrame, index: DataFrame, edges: DataFrame, keys: tuple[str, ...] = (), max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Answer (source, target) requests by lookups, equal to a search's answers.

    Adds found, hops, separation (hops - 1) and directions: the target's
    predecessors that lie one hop nearer to the source. Requests with unknown
    or missing names, or that need more than ``max_hops``, are not found.
    """
    pair = [*keys, "source", "target"]
    hops = staged(indexed_hops(requests, index, keys).where(F.col("hops") <= max_hops), "found-pairs")
    into = edges.where(F.col("src") != F.col("dst")).select(*keys, F.col("src").alias("near"), F.col("dst").alias("target")).distinct()
    last = staged(hops.where("hops > 0").join(into, [*keys, "target"]), "last-steps")
    short = indexed_hops(last.select(*keys, "source", F.col("near").alias("target")), index, keys)
    short = short.select(*keys, "source", F.col("target").alias("near"), F.col("hops").alias("near_hops"))
    ways = last.join(short, [*keys, "source", "near"]).where("near_hops = hops - 1").groupBy(*pair).agg(F.count("*").alias("directions"))
    known = hops.join(ways, pair, "left")
    return requests.join(known, pair, "left").select(
        *requests.columns,
        F.col("hops").isNotNull().alias("found"),
        "hops",
        F.when(F.col("hops") > 0, F.col("hops") - 1).alias("separation"),
        F.when(F.col("hops").isNotNull(), F.coalesce("directions", F.lit(0).cast("long"))).alias("directions"),
    )
