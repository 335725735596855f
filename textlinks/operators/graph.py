"""Co-occurrence graph operators: pairs, weighted edges, adjacency and rankings.

Edges are unordered pairs stored once with ``src < dst`` (code-point order).
The weight of an edge is twice the number of documents sharing the pair,
the convention of the saved edge files (each pair was counted once from
each side); ``doc_count`` carries the plain number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.components import least_reachable
from ..functions.joins import small_side
from ..functions.staging import staged

EDGE_COLUMNS = ["src", "dst", "doc_count", "weight"]
# Entities of one set that are paired in one task.
BLOCK_ENTITIES = 512


def set_blocks(sets: DataFrame, entities: str = "entities", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each sorted set cut into blocks that hold all its pairs between them.

    Returns first and second, two blocks of one set, for every two blocks, and
    each block alone (second is null) for the pairs within it. A set of up to
    ``BLOCK_ENTITIES`` stays one row.
    """
    last = F.ceil(F.size(entities) / BLOCK_ENTITIES).cast("int") - 1
    block = lambda no: F.slice("_set", F.col(no) * BLOCK_ENTITIES + 1, F.lit(BLOCK_ENTITIES))
    one = sets.where(F.size(entities) > 0).select(*keep, F.col(entities).alias("_set"), last.alias("_last"), F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    two = one.select("*", F.explode(F.sequence("_i", "_last")).alias("_j"))
    return two.select(*keep, block("_i").alias("first"), F.when(F.col("_j") > F.col("_i"), block("_j")).alias("second"))


def block_pairs(blocks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The pairs (src < dst) of each row of :func:`set_blocks`, without building their list in one array."""
    firsts = blocks.select(*keep, F.posexplode("first").alias("_i", "src"), "first", "second")
    partners = F.coalesce("second", F.slice("first", F.col("_i") + 2, F.size("first")))
    return firsts.select(*keep, "src", F.explode(partners).alias("dst")).filter(F.col("dst").isNotNull())


def entity_pairs(sets: DataFrame, entities: str = "entities", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every pair (src < dst) of a sorted, distinct entity array, one row each."""
    return block_pairs(set_blocks(sets, entities, keep), keep)


def document_entity_pairs(entity_sets: DataFrame) -> DataFrame:
    """The entity pairs each document contributes: doc_key, src, dst."""
    return entity_pairs(entity_sets.filter(F.col("n_entities") >= 2), keep=("doc_key",))


def cooccurrence_edges(entity_sets: DataFrame) -> DataFrame:
    """Weighted edges between entities sharing documents.

    Sets are cut into blocks, and equal ones are counted together first. So a
    set repeated on many pages (mirrors, directory pages) expands into pairs
    once, and a page that names very many entities is spread over tasks. The
    pair counts are then summed with map-side partial aggregation, which keeps
    hot pairs from concentrating rows in one task.
    """
    blocks = set_blocks(entity_sets.filter(F.col("n_entities") >= 2))
    counted = blocks.groupBy("first", "second").agg(F.count(F.lit(1)).alias("docs"))
    pairs = block_pairs(counted, keep=("docs",))
    edges = pairs.groupBy("src", "dst").agg(F.sum("docs").alias("doc_count"))
    return edges.select("src", "dst", "doc_count", (F.col("doc_count") * 2).alias("weight"))


def emerging_links(mentions: DataFrame, days: int = 7) -> DataFrame:
    """Per day and pair of entities, its documents against those of the ``days`` before.

    Documents without a crawl day are left out. ``rise`` compares the pair's
    share of all documents, so that a larger crawl is no rise; it is null for a
    pair that none of the earlier days has. Returns day, src, dst, documents,
    earlier and rise.
    """
    dated = mentions.where("day is not null").groupBy("doc_key").agg(
        F.first("day").alias("day"), F.sort_array(F.collect_set("entity")).alias("entities")
    )
    dated = staged(dated, "dated-sets")
    counted = set_blocks(dated, keep=("day",)).groupBy("day", "first", "second").agg(F.count("*").alias("docs"))
    pairs = block_pairs(counted, ("day", "docs")).groupBy("day", "src", "dst").agg(F.sum("docs").alias("documents"))
    before = Window.partitionBy("src", "dst").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    pairs = pairs.withColumn("earlier", F.coalesce(F.sum("documents").over(before), F.lit(0)))

    totals = dated.groupBy("day").agg(F.count("*").alias("all_docs"))
    ahead = totals.select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("later"), "day", "all_docs")
    past = ahead.groupBy(F.date_add("day", F.col("later")).alias("day")).agg(F.sum("all_docs").alias("all_earlier"))
    shares = pairs.join(small_side(totals.join(past, "day", "left")), "day")
    rise = (F.col("documents") / F.col("all_docs")) / (F.col("earlier") / F.col("all_earlier"))
    return shares.select("day", "src", "dst", "documents", "earlier", F.when(F.col("earlier") > 0, rise).alias("rise"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Forward neighbour list of every vertex that is a ``src`` of some edge."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("neighbors"))


def both_directions(edges: DataFrame, *cols: str) -> DataFrame:
    """Each undirected edge as (vertex, neighbor, cols...) in both directions."""
    fwd = edges.select(F.col("src").alias("vertex"), F.col("dst").alias("neighbor"), *cols)
    back = edges.select(F.col("dst").alias("vertex"), F.col("src").alias("neighbor"), *cols)
    return fwd.unionByName(back)


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: distinct neighbours, edges as src, and summed doc_count."""
    sides = both_directions(edges, "doc_count").withColumn("as_src", F.col("vertex") < F.col("neighbor"))
    return sides.groupBy("vertex").agg(
        F.count_distinct("neighbor").alias("degree"),
        F.count_if(F.col("as_src")).alias("out_degree"),
        F.sum("doc_count").alias("strength"),
    )


def heaviest_edges(edges: DataFrame, k: int = 100) -> DataFrame:
    """Edges whose rank by doc_count (1 + number strictly heavier) is at most k.

    Ranks are computed over the k greatest distinct doc_count values, not over
    edges: no other value can have a rank of k or less. So no task sorts more
    than k rows, and the joined rank table is small enough to broadcast.
    """
    values = edges.groupBy("doc_count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("doc_count")).limit(k)
    heavier = Window.orderBy(F.desc("doc_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        "doc_count", (F.coalesce(F.sum("n").over(heavier), F.lit(0)) + 1).alias("rank")
    ).filter(F.col("rank") <= k)
    return edges.join(F.broadcast(ranked), "doc_count").select("src", "dst", "doc_count", "weight", "rank")


def top_neighbors_per_entity(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per vertex, the neighbours ranked k or better by doc_count, ties kept.

    As in :func:`heaviest_edges`, ranks are taken over the distinct doc_count
    values of each vertex (at most one row per value), and the edges are then
    joined to the kept (vertex, doc_count) pairs, so a hub vertex's edges
    spread over tasks by weight instead of landing in one window partition.
    """
    sides = both_directions(edges, "doc_count")
    values = sides.groupBy("vertex", "doc_count").agg(F.count(F.lit(1)).alias("n"))
    heavier = Window.partitionBy("vertex").orderBy(F.desc("doc_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = values.select(
        "vertex", "doc_count", (F.coalesce(F.sum("n").over(heavier), F.lit(0)) + 1).cast("long").alias("rank")
    ).filter(F.col("rank") <= k)
    return sides.join(ranked, ["vertex", "doc_count"]).select("vertex", "neighbor", "doc_count", "rank")


def strongest_backbone(edges: DataFrame) -> DataFrame:
    """The strongest edges that still connect all vertices, without a cycle.

    Edges rank by doc_count, then by src and dst. In each round every group of
    connected vertices takes its highest-ranked edge to another group, and the
    groups that these edges join become one. Groups at least halve, so rounds
    grow with the logarithm of the number of vertices.
    """
    rank = F.struct((-F.col("doc_count")).alias("lightness"), "src", "dst").alias("edge")
    links = staged(edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"), rank), "links")
    chosen = links.select("edge").limit(0)
    while not links.isEmpty():
        sides = links.select(F.explode(F.array("a", "b")).alias("group"), F.struct("edge", "a", "b").alias("link"))
        best = staged(sides.groupBy("group").agg(F.min("link").alias("link")).select("link.*").distinct(), "best-links")
        chosen = chosen.unionByName(best.select("edge"))
        groups = staged(least_reachable(best.select("a", "b")), "groups")
        for end in ("a", "b"):
            links = links.join(groups.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
        apart = links.where(F.col("a") != F.col("b")).groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = staged(apart.agg(F.min("edge").alias("edge")), "links")
    doc_count = -F.col("edge.lightness")
    return chosen.select("edge.src", "edge.dst", doc_count.alias("doc_count"), (doc_count * 2).alias("weight"))


def compare_edges(saved: DataFrame, crawl: DataFrame) -> DataFrame:
    """Full comparison of a saved undirected graph with a freshly built one.

    ``saved`` has src, dst, weight (src <= dst); ``crawl`` has src, dst, weight.
    status is 'new', 'dropped', 'changed' or 'same'.
    """
    s = saved.select("src", "dst", F.col("weight").alias("saved_weight"))
    c = crawl.select("src", "dst", F.col("weight").alias("crawl_weight"))
    both = s.join(c, ["src", "dst"], "full_outer")
    status = (
        F.when(F.col("saved_weight").isNull(), "new")
        .when(F.col("crawl_weight").isNull(), "dropped")
        .when(F.col("saved_weight") != F.col("crawl_weight"), "changed")
        .otherwise("same")
    )
    return both.select("src", "dst", "saved_weight", "crawl_weight", status.alias("status"))


def cooccurrence_pmi(edges: DataFrame, frequency: DataFrame, documents: int) -> DataFrame:
    """Pointwise mutual information of each edge, to rank links beyond popularity.

    ``frequency`` has entity and documents (documents mentioning it);
    ``documents`` is the number of documents with an entity set. pmi =
    ln(N * doc_count / (documents(src) * documents(dst))); npmi divides it by
    -ln(doc_count / N), giving 1 for pairs that always appear together. The
    per-entity table is bounded by the dictionary and broadcast after a size
    check.
    """
    freq = small_side(frequency.select("entity", "documents"))
    a = freq.select(F.col("entity").alias("src"), F.col("documents").alias("src_documents"))
    b = freq.select(F.col("entity").alias("dst"), F.col("documents").alias("dst_documents"))
    n = F.lit(float(documents))
    joint = F.col("doc_count").cast("double") / n
    pmi = F.log(n * F.col("doc_count") / (F.col("src_documents") * F.col("dst_documents")))
    npmi = F.when(joint < 1.0, pmi / (-F.log(joint)))
    return (
        edges.join(a, "src")
        .join(b, "dst")
        .select("src", "dst", "doc_count", "src_documents", "dst_documents", pmi.alias("pmi"), npmi.alias("npmi"))
    )
