"""Communities of a weighted graph: vertices linked more to each other than chance explains.

A grouping is judged by its modularity, the share of link weight inside the
communities less the share expected if the same links were drawn at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.components import least_reachable
from ..functions.staging import staged
from .graph import both_directions

# Groupings grown side by side from different draws; the best one is returned.
DRAWS = 3
# Steps in which vertices move before communities merge, and again after that.
FIRST_STEPS, LAST_STEPS = 8, 4
# Moving ends early once fewer than one vertex in so many still moves.
SETTLED = 50
MEMBER = ["draw", "vertex", "strength"]


def move(links: DataFrame, members: DataFrame, total: int, step: int) -> DataFrame:
    """Move half of the vertices to the neighbouring community that gains most by it.

    Two steps in a row ask every vertex once. Gains are those of moving alone,
    which is why neighbours should not all move at once. Ties keep a vertex
    where it is.
    """
    asked = F.pmod(F.xxhash64("draw", "vertex", F.lit(step // 2)), F.lit(2)) == step % 2
    now = members.select(*MEMBER, "community")
    moving = now.where(asked)
    places = now.select("draw", F.col("vertex").alias("neighbor"), F.col("community").alias("to"))
    towards = links.join(moving, ["draw", "vertex"]).join(places, ["draw", "neighbor"]).drop("neighbor")
    staying = moving.withColumns({"to": F.col("community"), "weight": F.lit(0).cast("long")})
    options = towards.unionByName(staying).groupBy(*MEMBER, "community", "to").agg(F.sum("weight").alias("weight"))
    sizes = now.groupBy("draw", F.col("community").alias("to")).agg(F.sum("strength").alias("size"))
    own = F.col("to") == F.col("community")
    others = F.col("size") - F.when(own, F.col("strength")).otherwise(0)
    gain = F.col("weight") - F.col("strength") * (others / F.lit(2.0 * total))
    order = F.struct(gain.alias("gain"), own.alias("own"), F.xxhash64("draw", "to").alias("drawn"), "to")
    best = options.join(sizes, ["draw", "to"]).groupBy(*MEMBER, "community").agg(F.max(order).alias("best"))
    moved = best.select(*MEMBER, F.col("best.to").alias("community"), (~F.col("best.own")).alias("moved"))
    return moved.unionByName(now.where(~asked).withColumn("moved", F.lit(False)))


def settle(links: DataFrame, members: DataFrame, total: int, steps: int) -> DataFrame:
    """Move vertices for a number of steps, or until hardly any gains by it."""
    quiet = 0
    for step in range(steps):
        members = staged(move(links, members, total, step), "members")
        moved, n = members.agg(F.count_if("moved"), F.count("*")).first()
        quiet = quiet + 1 if moved <= n // SETTLED else 0
        if quiet == 2:
            break
    return members.drop("moved")


def best_partners(links: DataFrame, members: DataFrame, total: int) -> DataFrame:
    """For each community the one that it gains most by merging with, if any."""
    sizes = members.groupBy("draw", "community").agg(F.sum("strength").alias("size"))
    end = lambda name, label: members.select("draw", F.col("vertex").alias(name), F.col("community").alias(label))
    ends = links.join(end("vertex", "community"), ["draw", "vertex"]).join(end("neighbor", "other"), ["draw", "neighbor"])
    between = ends.where("community <> other").groupBy("draw", "community", "other").agg(F.sum("weight").alias("weight"))
    sized = between.join(sizes, ["draw", "community"]).join(sizes.toDF("draw", "other", "other_size"), ["draw", "other"])
    gain = F.col("weight") - F.col("size").cast("double") * F.col("other_size") / F.lit(2.0 * total)
    # Both ends see a pair in the same place of this order, so the first pair of all is mutual.
    low, high = F.least("community", "other"), F.greatest("community", "other")
    order = F.struct(gain.alias("gain"), F.xxhash64("draw", low, high).alias("drawn"), low.alias("low"), high.alias("high"), "other", "weight", "other_size")
    best = sized.where(gain > 0).groupBy("draw", "community", "size").agg(F.max(order).alias("best"))
    return best.select("draw", "community", "size", "best.other", "best.other_size", "best.weight", "best.gain")


def merge(links: DataFrame, members: DataFrame, total: int) -> DataFrame:
    """Merge communities until no two gain by it.

    Where two prefer each other, the larger one takes in all that prefer it, in
    the order of their gains, as long as each still gains after those before.
    """
    while True:
        best = staged(best_partners(links, members, total), "partners")
        if best.isEmpty():
            return members
        back = best.select("draw", F.col("community").alias("other"), F.col("other").alias("community"))
        smaller = F.struct("size", "community") < F.struct("other_size", "other")
        centres = best.join(back, ["draw", "community", "other"]).where(smaller).select("draw", "other")
        before = Window.partitionBy("draw", "other").orderBy(F.desc("gain"), "community").rowsBetween(Window.unboundedPreceding, -1)
        grown = F.col("other_size") + F.coalesce(F.sum("size").over(before), F.lit(0))
        offers = best.join(centres, ["draw", "other"]).withColumn("grown", grown)
        taken = offers.where(F.col("weight") > F.col("size").cast("double") * F.col("grown") / F.lit(2.0 * total))
        joined = members.join(taken.select("draw", "community", "other"), ["draw", "community"], "left")
        members = staged(joined.select(*MEMBER, F.coalesce("other", "community").alias("community")), "members")


def inner_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose two ends are in one community."""
    here = members.select("draw", "vertex", "community")
    there = members.select("draw", F.col("vertex").alias("neighbor"), "community")
    return links.join(here, ["draw", "vertex"]).join(there, ["draw", "neighbor", "community"])


def communities(edges: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The community of each vertex of an undirected graph weighted by doc_count.

    Vertices first move to the communities they are linked to most, beyond what
    their strengths explain. Communities then merge, and both is done once more. Of ``draws`` such groupings the one with the
    greatest modularity is kept, and split where it is not connected. The same
    edges always give the same result.

    Returns vertex, community (its least vertex) and size. Edges need src, dst
    and a positive doc_count; those from a vertex to itself or with a null end
    are ignored. Without edges there are no rows.
    """
    each = F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw")
    sides = both_directions(edges.where("src <> dst"), "doc_count")
    links = staged(sides.select(each, "vertex", "neighbor", F.col("doc_count").cast("long").alias("weight")), "links")
    alone = links.groupBy("draw", "vertex").agg(F.sum("weight").alias("strength")).withColumn("community", F.col("vertex"))
    alone = staged(alone, "members")
    total = (alone.where("draw = 0").agg(F.sum("strength")).first()[0] or 0) // 2
    if not total:
        return alone.select("vertex", "community", F.lit(0).cast("long").alias("size"))
    members = merge(links, settle(links, alone, total, FIRST_STEPS), total)
    members = merge(links, settle(links, members, total, LAST_STEPS), total)

    inside = staged(inner_links(links, members), "inner-links")
    share = lambda column: F.col(column) / F.lit(2.0 * total)
    sizes = members.groupBy("draw", "community").agg(F.sum("strength").alias("size"))
    chance = sizes.select("draw", (-share("size") * share("size")).alias("part"))
    parts = inside.select("draw", share("weight").alias("part")).unionByName(chance)
    quality = parts.groupBy("draw").agg(F.round(F.sum("part"), 9).alias("quality"))
    best = quality.orderBy(F.desc("quality"), "draw").first()["draw"]

    linked = least_reachable(inside.where(F.col("draw") == best).select("vertex", "neighbor"))
    named = alone.where("draw = 0").select("vertex").join(linked, "vertex", "left")
    named = staged(named.select("vertex", F.coalesce("component", "vertex").alias("community")), "communities")
    return named.join(named.groupBy("community").agg(F.count("*").alias("size")), "community").select("vertex", "community", "size")
