"""Breadth-first search on edge DataFrames: distances, separations, traces.

The search is level-synchronous and multi-source: the state is a set of
(source, vertex, hops) rows, and each round joins the current frontier with
the edge table, keeps the least new arrivals and drops vertices already
reached. Edges stay in their own table (never in per-vertex arrays), so a hub
with a huge neighbour list is just many edge rows. Every level is
checkpointed to the session's shared checkpoint folder, which keeps lineage
short and lets a lost executor be recovered from the last level instead of
from the first round. The Spark driver sees one row count per round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.components import least_reachable
from ..functions.joins import small_side
from ..functions.staging import staged
from ..session import checkpoint_dir

DEFAULT_MAX_HOPS = 21


def symmetric(edges: DataFrame) -> DataFrame:
    """Edges followed in both directions, without self-loops, distinct."""
    fwd = edges.select("src", "dst")
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return fwd.unionByName(back).filter(F.col("src") != F.col("dst")).distinct()


def edge_vertices(edges: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """All vertex names of an edge table (plus an optional ``src`` frame)."""
    v = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    if extra is not None:
        v = v.unionByName(extra.select(F.col("src").alias("vertex")))
    return v.distinct()


def default_ends(edges: DataFrame) -> tuple[str, str]:
    """Names to search between when none are given.

    The start is the ``src`` of most edges (least name on ties), the target the
    greatest name of all. Both are empty for a graph without edges.
    """
    most = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "src").first()
    return (most["src"], edges.agg(F.max(F.greatest("src", "dst"))).first()[0]) if most else ("", "")


def bfs_levels(
    edges: DataFrame,
    seeds: DataFrame,
    max_hops: int = DEFAULT_MAX_HOPS,
    stop_at: str | None = None,
    keys: tuple[str, ...] = (),
    targets: DataFrame | None = None,
) -> list[DataFrame]:
    """Levels of a multi-source BFS: list of (source, *keys, vertex, hops) frames.

    ``seeds`` has columns source, vertex (normally equal) and ``keys``;
    ``edges`` has src, dst and the same ``keys``, so several graphs (say,
    directed and undirected) are searched in one pass, each seed following
    only the edges with its own key values. Level r holds the pairs first
    reached after r edges. The search stops after ``max_hops`` rounds, when a
    level is empty, or, for a single-source search, once ``stop_at`` has been
    reached. With ``targets`` (source, *keys, vertex), a source is searched no
    further once all its targets are reached.
    """
    checkpoint_dir(edges.sparkSession)
    keys = tuple(keys)
    ident = ["source", *keys, "vertex"]
    # The edge table is joined every round: it is checkpointed once, and
    # broadcast when its measured size allows, so rounds do not re-shuffle it.
    adj = small_side(edges.select(*keys, F.col("src").alias("vertex"), "dst"))
    level = seeds.select(*ident).distinct().withColumn("hops", F.lit(0)).checkpoint()
    levels = [level]
    if level.isEmpty():
        return levels
    if targets is not None:
        targets = targets.select(*ident).distinct().join(level, ident, "left_anti").checkpoint()
    if stop_at is not None and not level.filter(F.col("vertex") == stop_at).isEmpty():
        return levels
    for r in range(1, max_hops + 1):
        reached = reduce(DataFrame.unionByName, levels).select(*ident)
        if targets is not None:
            level = level.join(targets.select("source", *keys).distinct(), ["source", *keys], "left_semi")
        step = bfs_expand(level, adj, reached, r, keys).checkpoint()
        # One small job answers both questions: is the level empty, and does
        # it hold the target.
        hit = F.lit(False) if stop_at is None else (F.col("vertex") == F.lit(stop_at))
        size, hits = step.agg(F.count(F.lit(1)), F.count_if(hit)).first()
        if size == 0:
            break
        levels.append(step)
        level = step
        if targets is not None:
            targets = targets.join(step, ident, "left_anti").checkpoint()
        if hits:
            break
    return levels


def bfs_expand(level: DataFrame, adj: DataFrame, reached: DataFrame, hops: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """One round: follow every edge out of the frontier, keep first arrivals.

    ``adj`` has (keys..., vertex, dst); ``reached`` holds every (source,
    keys..., vertex) already at a smaller distance.
    """
    ident = ["source", *keys, "vertex"]
    return (
        level.join(adj, [*keys, "vertex"])
        .select("source", *keys, F.col("dst").alias("vertex"))
        .distinct()
        .join(reached, ident, "left_anti")
        .withColumn("hops", F.lit(hops))
    )


def distances(levels: list[DataFrame]) -> DataFrame:
    """All levels as one (source, vertex, hops) frame."""
    return reduce(DataFrame.unionByName, levels)


def answer_requests(
    requests: DataFrame, dist: DataFrame, edges: DataFrame, vertices: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Answer (source, target) requests from BFS distances.

    found, hops (least path length), separation = hops - 1 and directions (the
    distinct vertices at distance hops - 1 with an edge to the target). A
    request whose source equals a target that is a vertex is found at hops 0
    with NULL separation and 0 directions; unknown names or unreachable
    targets are not found and have NULL measures. Extra request columns are
    kept. ``keys`` name columns shared by requests, distances and edges
    that select one of several graphs searched together.
    """
    keys = tuple(keys)
    vset = vertices.select(F.col("vertex").alias("_v"))
    reqs = requests.join(vset, requests["source"] == vset["_v"], "left").withColumn(
        "_src_known", F.col("_v").isNotNull()
    ).drop("_v")
    d = dist.select("source", *keys, F.col("vertex").alias("target"), F.col("hops").alias("_hops"))
    hit = reqs.join(d, ["source", *keys, "target"], "left")
    hops = F.when(F.col("_src_known") & F.col("target").isNotNull(), F.col("_hops"))
    hit = hit.withColumn("hops", hops.cast("int")).drop("_hops", "_src_known")

    need = hit.filter(F.col("hops") >= 1).select("source", *keys, "target", "hops").distinct()
    dirs = arrival_directions(need, dist, edges, keys).withColumnRenamed("directions", "_dirs")
    out = hit.join(dirs, ["source", *keys, "target", "hops"], "left")
    found = F.col("hops").isNotNull()
    return out.select(
        *[c for c in requests.columns],
        found.alias("found"),
        F.col("hops"),
        F.when(F.col("hops") >= 1, F.col("hops") - 1).cast("int").alias("separation"),
        F.when(F.col("hops") == 0, F.lit(0).cast("long"))
        .when(found, F.coalesce(F.col("_dirs"), F.lit(0)).cast("long"))
        .alias("directions"),
    )


def arrival_directions(
    found: DataFrame, dist: DataFrame, edges: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """For found (source, target, hops): distinct vertices at hops - 1 with an edge to target."""
    prev = dist.select("source", *keys, F.col("vertex").alias("u"), (F.col("hops") + 1).alias("hops"))
    cand = found.join(prev, ["source", *keys, "hops"]).select("source", *keys, "target", "hops", "u")
    into = edges.select(*keys, F.col("src").alias("u"), F.col("dst").alias("target"))
    return (
        cand.join(into, [*keys, "u", "target"], "left_semi")
        .groupBy("source", *keys, "target", "hops")
        .agg(F.count_distinct("u").alias("directions"))
    )


def single_source(edges: DataFrame, vertices: DataFrame, start: str) -> DataFrame:
    """Seed frame for one start name (empty when it is not a vertex)."""
    return vertices.filter(F.col("vertex") == F.lit(start)).select(F.col("vertex").alias("source"), "vertex")


def bfs_distances(
    edges: DataFrame, vertices: DataFrame, start: str, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Least hop count from ``start`` to every vertex reachable within max_hops."""
    levels = bfs_levels(edges, single_source(edges, vertices, start), max_hops)
    return distances(levels).select("vertex", F.col("hops").cast("int"))


def search_pair(
    edges: DataFrame,
    with_line: DataFrame,
    vertices: DataFrame,
    start: str,
    target: str | None,
    directed: bool = True,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> tuple[DataFrame, DataFrame]:
    """One search from ``start`` towards ``target``: its answer row and its round trace.

    The levels are computed once and both results are read from them. The
    trace follows the graph as searched (edges as stored when ``directed``).
    """
    graph = edges if directed else symmetric(edges)
    levels = bfs_levels(graph, single_source(graph, vertices, start), max_hops, stop_at=target)
    spark = edges.sparkSession
    req = spark.createDataFrame([(start, target)], "source string, target string")
    answer = answer_requests(req, distances(levels), graph, vertices)
    return answer, trace_from_levels(levels, graph, with_line, start, target, max_hops)


def meet_in_middle(
    graph: DataFrame, start: str, target: str, max_hops: int = DEFAULT_MAX_HOPS
) -> tuple[list[DataFrame], list[DataFrame], DataFrame | None]:
    """Search from both ends at once, until the two searches share a vertex.

    Returns the levels from ``start``, those to ``target`` (along edges
    followed backwards) and the vertices where they met, None if they did not.
    Each round grows the end whose frontier has fewer edges to follow, so a hub
    near one end is not expanded if the other end reaches it first. Together
    the levels make up a shortest path; the target's is at least one deep.
    """
    ways = [("src", "dst"), ("dst", "src")]
    links = small_side(graph.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    adj = [links.select(F.col(a).alias("vertex"), F.col(b).alias("dst")) for a, b in ways]
    seed = lambda name: graph.sparkSession.createDataFrame([(name, name, 0)], "source string, vertex string, hops int")
    levels = [[seed(start)], [seed(target)]]
    edges_ahead = [levels[i][0].join(adj[i], "vertex").count() for i in (0, 1)]
    for done in range(max_hops):
        if not all(edges_ahead):
            break
        side = 1 if done == 0 or edges_ahead[1] < edges_ahead[0] else 0
        step = bfs_expand(levels[side][-1], adj[side], distances(levels[side]).select("source", "vertex"), len(levels[side]))
        levels[side].append(staged(step, "search-level"))
        met = levels[side][-1].join(levels[1 - side][-1].select("vertex"), "vertex", "left_semi").select("vertex")
        if not met.isEmpty():
            return levels[0], levels[1], met
        edges_ahead[side] = levels[side][-1].join(adj[side], "vertex").count()
    return levels[0], levels[1], None


def degrees_of_separation(
    edges: DataFrame,
    vertices: DataFrame,
    start: str,
    target: str,
    directed: bool = True,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """One-row answer for a (start, target) pair; names are used as given.

    The search runs from both ends. Its ``directions`` are the target's
    predecessors that the places where it met lead to.
    """
    graph = edges if directed else symmetric(edges)
    columns = "source string, target string, found boolean, hops int, separation int, directions long"
    answer = lambda *row: edges.sparkSession.createDataFrame([(start, target, *row)], columns)
    if start == target:
        known = not vertices.where(F.col("vertex") == F.lit(start)).isEmpty()
        return answer(True, 0, None, 0) if known else answer(False, None, None, None)
    ahead, back, met = meet_in_middle(graph, start, target, max_hops)
    if met is None:
        return answer(False, None, None, None)
    for level in reversed(back[1:-1]):
        onward = graph.join(met, F.col("src") == F.col("vertex"), "left_semi").select(F.col("dst").alias("vertex"))
        met = level.select("vertex").join(onward, "vertex", "left_semi")
    hops = len(ahead) + len(back) - 2
    return answer(True, hops, hops - 1, met.count())


def trace_from_levels(
    levels: list[DataFrame],
    edges: DataFrame,
    with_line: DataFrame,
    start: str,
    target: str | None,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Per-round figures of a single-source search given its levels.

    Round r expands the vertices at distance r; rounds stop after the one
    reaching ``target``. ``values_processed`` is the messages plus the state
    rows: every vertex with an adjacency line and every vertex without one
    reached before round r.
    """
    spark = edges.sparkSession
    schema = "iteration int, frontier long, messages long, values_processed long"
    if target is not None and start == target:
        return spark.createDataFrame([], schema)
    dist = distances(levels)
    reached = target is not None and not dist.filter(F.col("vertex") == F.lit(target)).isEmpty()
    last_round = len(levels) - 2 if reached else min(len(levels) - 1, max_hops - 1)
    rounds = dist.filter(F.col("hops") <= last_round)
    out_deg = edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("deg"))
    lined = with_line.select(F.col("src").alias("vertex"), F.lit(True).alias("has_line")).distinct()
    per = (
        rounds.join(out_deg, "vertex", "left")
        .join(lined, "vertex", "left")
        .groupBy("hops")
        .agg(
            F.count(F.lit(1)).alias("frontier"),
            F.coalesce(F.sum("deg"), F.lit(0)).alias("messages"),
            F.count_if(F.col("has_line").isNull()).alias("no_line"),
        )
    )
    # At most max_hops rows, so one ordered window over them is cheap.
    before = Window.orderBy("hops").rowsBetween(Window.unboundedPreceding, -1)
    n_lined = lined.count()
    return per.select(
        F.col("hops").cast("int").alias("iteration"),
        F.col("frontier").cast("long"),
        F.col("messages").cast("long"),
        (F.col("messages") + F.lit(n_lined) + F.coalesce(F.sum("no_line").over(before), F.lit(0)))
        .cast("long")
        .alias("values_processed"),
    )


def bfs_trace(
    edges: DataFrame,
    with_line: DataFrame,
    vertices: DataFrame,
    start: str,
    target: str | None,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Per search round: frontier size, messages sent and values processed."""
    if target is not None and start == target:
        return trace_from_levels([], edges, with_line, start, target, max_hops)
    levels = bfs_levels(edges, single_source(edges, vertices, start), max_hops, stop_at=target)
    return trace_from_levels(levels, edges, with_line, start, target, max_hops)


def search_requests(
    edges: DataFrame, vertices: DataFrame, requests: DataFrame, max_hops: int = DEFAULT_MAX_HOPS
) -> tuple[DataFrame, list[DataFrame]]:
    """Search for all (source, target, directed) requests at once: graph and levels.

    Directed requests follow the edges as stored and undirected ones the
    symmetric edges; both graphs are tagged with ``directed`` and searched
    together, so the number of Spark jobs depends on the depth of the graph,
    not on the number of requests. A source stops once its targets are reached;
    unknown targets are not searched for.
    """
    tagged = edges.select("src", "dst").withColumn("directed", F.lit(True)).unionByName(
        symmetric(edges).withColumn("directed", F.lit(False))
    )
    asked = requests.select("source", "directed", F.col("target").alias("vertex")).join(vertices, "vertex", "left_semi")
    seeds = (
        asked.select("source", "directed")
        .distinct()
        .join(vertices, F.col("source") == F.col("vertex"))
        .select("source", "directed", "vertex")
    )
    return tagged, bfs_levels(tagged, seeds, max_hops, keys=("directed",), targets=asked)


def batch_requests(
    edges: DataFrame,
    vertices: DataFrame,
    requests: DataFrame,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Answer many (source, target, directed) requests with one multi-source search."""
    tagged, levels = search_requests(edges, vertices, requests, max_hops)
    return answer_requests(requests, distances(levels), tagged, vertices, keys=("directed",))


def all_pairs(edges: DataFrame, vertices: DataFrame, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Least hop count for every ordered pair of distinct connected vertices."""
    seeds = vertices.select(F.col("vertex").alias("source"), "vertex")
    dist = distances(bfs_levels(edges, seeds, max_hops))
    return dist.filter(F.col("hops") >= 1).select(
        "source",
        F.col("vertex").alias("target"),
        F.col("hops").cast("int"),
        (F.col("hops") - 1).cast("int").alias("separation"),
    )


def separation_histogram(pairs: DataFrame, n_vertices: int) -> DataFrame:
    """Pairs per hop count, plus one row (hops NULL) for unreachable pairs.

    ``n_vertices`` is the number of vertices; the unreachable count is
    n(n-1) minus the reachable pairs, read back as one number.
    """
    per_hops = pairs.groupBy("hops").agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    reach = per_hops.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    missing = n_vertices * (n_vertices - 1) - reach
    out = per_hops.select(F.col("hops").cast("int"), F.col("pairs").cast("long"))
    if missing > 0:
        spark = pairs.sparkSession
        out = out.unionByName(spark.createDataFrame([(None, missing)], "hops int, pairs long"))
    return out


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Component of every vertex (least member name) and component size.

    Edge direction does not matter. Star steps repeat until nothing changes,
    so the number of rounds does not grow with the graph's diameter.
    """
    linked = least_reachable(edges.select("src", "dst")).withColumnRenamed("vertex", "member")
    labels = vertices.join(linked, F.col("vertex") == F.col("member"), "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )
    labels = staged(labels, "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")


def sampled_separation_histogram(
    edges: DataFrame,
    vertices: DataFrame,
    starts: int = 128,
    seed: int = 7,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Estimated all-pairs hop distribution from searches of sampled starts.

    Only vertices with an outgoing edge reach others, so ``starts`` of them,
    chosen by a hash of their name, are searched, and each hop count's pairs
    are scaled by their number. ``standard_error`` tells how far an estimate
    is off, by how much the starts differ; it is null for a single start and
    0 if all were searched. The unreachable pairs (hops NULL) are the rest. A
    graph without vertices gives no rows.
    """
    draw = F.xxhash64(F.lit(seed), "vertex")
    able = staged(edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("vertex")).distinct(), "starts")
    seeds = staged(able.orderBy(draw, "vertex").limit(starts).select(F.col("vertex").alias("source"), "vertex"), "sampled-starts")
    n, population, sources = vertices.count(), able.count(), seeds.count()
    dist = distances(bfs_levels(edges, seeds, max_hops)).where("hops >= 1")
    each = dist.groupBy("source", "hops").agg(F.count("*").alias("reached"))
    each = each.unionByName(each.groupBy("source").agg(F.lit(None).cast("int").alias("hops"), F.sum("reached").alias("reached")))
    sums = each.groupBy("hops").agg(F.sum("reached").alias("pairs"), F.sum(F.col("reached").cast("double") ** 2).alias("squares"))
    scale = population / max(1, sources)
    spread = F.greatest(F.lit(0.0), F.col("squares") - F.col("pairs") ** 2 / max(1, sources)) / (sources - 1 or 1)
    error = F.sqrt(spread * sources * (1 - 1 / scale if scale else 0)) * scale
    # The row of all reached pairs turns into that of the unreached ones.
    rest = F.col("hops").isNull()
    found = sums.select(
        F.col("hops").cast("int"),
        F.when(rest, sources * (n - 1) - F.col("pairs")).otherwise(F.col("pairs")).cast("long").alias("sampled_pairs"),
        F.lit(sources).cast("long").alias("sources"),
        F.when(rest, n * (n - 1) - F.col("pairs") * scale).otherwise(F.col("pairs") * scale).alias("estimated_pairs"),
        F.when(F.lit(sources > 1 or population == 1), error).alias("standard_error"),
    )
    if sources or n == 0:
        return found
    return edges.sparkSession.createDataFrame([(None, 0, 0, float(n * (n - 1)), 0.0)], found.schema)
