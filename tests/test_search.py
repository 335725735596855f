"""Search semantics on small hand-built graphs, and batch answers against a plain BFS."""

from __future__ import annotations

from collections import deque

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textlinks.operators import search
from textlinks.plans import tables
from textlinks.sources import saved

from .conftest import tables_dir

# Adjacency of a small co-occurrence graph: avon-bray twice, avon-colby,
# bray-colby, colby-dover, dover-elgin (names invented).
SMALL = ["avon bray colby", "bray colby", "colby dover", "dover elgin"]
DIAMOND = ["a b c", "b d", "c d", "d e"]
CHAIN = [" ".join([f"v{i:02d}", f"v{i + 1:02d}"]) for i in range(22)]


def graph_of(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    edges, with_line = saved.adjacency_edges(df)
    vertices = search.edge_vertices(edges, with_line)
    return edges, with_line, vertices


def answer(spark, lines, start, target, directed=True):
    edges, _, vertices = graph_of(spark, lines)
    row = search.degrees_of_separation(edges, vertices, start, target, directed).first()
    return row["found"], row["hops"], row["separation"], row["directions"]


@pytest.mark.parametrize(
    "lines,start,target,directed,expected",
    [
        (SMALL, "avon", "bray", True, (True, 1, 0, 1)),
        (SMALL, "avon", "elgin", True, (True, 3, 2, 1)),
        (SMALL, "elgin", "avon", True, (False, None, None, None)),
        (SMALL, "elgin", "avon", False, (True, 3, 2, 1)),
        (SMALL, "nowhere", "avon", True, (False, None, None, None)),
        (SMALL, "avon", "avon", True, (True, 0, None, 0)),
        (DIAMOND, "a", "d", True, (True, 2, 1, 2)),
        (DIAMOND, "a", "e", True, (True, 3, 2, 1)),
        (CHAIN, "v00", "v21", True, (True, 21, 20, 1)),
        (CHAIN, "v00", "v22", True, (False, None, None, None)),
    ],
)
def test_degrees_of_separation(spark, lines, start, target, directed, expected):
    assert answer(spark, lines, start, target, directed) == expected


def test_trace_counts_state_and_messages(spark):
    edges, with_line, vertices = graph_of(spark, SMALL)
    rows = search.bfs_trace(edges, with_line, vertices, "avon", "elgin").orderBy("iteration").collect()
    assert [(r.iteration, r.frontier, r.messages, r.values_processed) for r in rows] == [
        (0, 1, 2, 6),
        (1, 2, 2, 6),
        (2, 1, 1, 5),
    ]


def test_trace_is_empty_for_start_equal_target(spark):
    edges, with_line, vertices = graph_of(spark, SMALL)
    assert search.bfs_trace(edges, with_line, vertices, "avon", "avon").count() == 0


def test_components_ignore_direction(spark):
    edges, _, vertices = graph_of(spark, ["a b", "c b", "x y", "lonely"])
    got = {(r.vertex, r.component, r.size) for r in search.connected_components(edges, vertices).collect()}
    assert got == {
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 2),
        ("y", "x", 2),
        ("lonely", "lonely", 1),
    }


def plain_bfs(adj, start, limit=21):
    dist = {start: 0}
    todo = deque([start])
    while todo:
        v = todo.popleft()
        if dist[v] == limit:
            continue
        for n in adj.get(v, ()):
            if n not in dist:
                dist[n] = dist[v] + 1
                todo.append(n)
    return dist


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_requests_match_plain_search(spark, folder):
    d = tables_dir(folder)
    edges, _, vertices = tables.saved_search_graph(spark, d)
    fwd, back = {}, {}
    for r in edges.collect():
        fwd.setdefault(r.src, set()).add(r.dst)
        if r.src != r.dst:
            back.setdefault(r.src, set()).add(r.dst)
            back.setdefault(r.dst, set()).add(r.src)
    names = {r.vertex for r in vertices.collect()}
    got = {r.request_id: r for r in tables.batch_separation_requests(spark, d).collect()}
    reqs = tables.table(spark, d, "search_requests").collect()
    assert len(got) == len(reqs)
    for q in reqs:
        source = q.start_name.lower()
        target = q.target_name.lower() if q.target_name is not None else None
        adj = fwd if q.directed else back
        row = got[q.request_id]
        assert (row.source, row.target) == (source, target)
        if source not in names or target is None or target not in names:
            assert (row.found, row.hops, row.directions) == (False, None, None)
            continue
        dist = plain_bfs(adj, source)
        if target not in dist:
            assert row.found is False and row.hops is None
            continue
        h = dist[target]
        dirs = sum(1 for u, du in dist.items() if du == h - 1 and target in adj.get(u, ())) if h else 0
        assert (row.found, row.hops, row.directions) == (True, h, dirs)
        assert row.separation == (h - 1 if h else None)


def test_components_match_plain_search(spark):
    d = tables_dir("sf0.01")
    edges, _, vertices = tables.saved_search_graph(spark, d)
    und = {}
    for r in edges.collect():
        und.setdefault(r.src, set()).add(r.dst)
        und.setdefault(r.dst, set()).add(r.src)
    got = {r.vertex: (r.component, r.size) for r in tables.connected_components(spark, d).collect()}
    for v in {r.vertex for r in vertices.collect()}:
        members = set(plain_bfs(und, v, limit=10**9))
        assert got[v] == (min(members), len(members))


# Made-up random graphs: vertex names are short letters so paths stay small.
names = st.sampled_from(list("abcdefgh"))


def _random_graph_answers(spark, pairs, start, target):
    lines = {}
    for u, v in pairs:
        lines.setdefault(u, []).append(v)
    text = [" ".join([u, *vs]) for u, vs in lines.items()]
    edges, with_line, vertices = graph_of(spark, text or ["a"])
    answer, trace = search.search_pair(edges, with_line, vertices, start, target)
    return lines, answer.first(), sorted(tuple(r) for r in trace.collect())


def test_random_graphs_match_plain_search(spark):
    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(pairs=st.lists(st.tuples(names, names), max_size=14), start=names, target=names)
    def check(pairs, start, target):
        lines, row, trace = _random_graph_answers(spark, pairs, start, target)
        adj = {u: set(vs) for u, vs in lines.items()}
        verts = set(adj) | {v for vs in adj.values() for v in vs} if pairs else {"a"}
        if start not in verts or target not in verts:
            assert row.found is False
            return
        dist = plain_bfs(adj, start)
        if target not in dist:
            assert row.found is False and row.hops is None
            return
        h = dist[target]
        dirs = sum(1 for u, du in dist.items() if du == h - 1 and target in adj.get(u, ())) if h else 0
        assert (row.found, row.hops, row.directions) == (True, h, dirs)
        if h:
            lined = len(adj)
            expected = []
            for r in range(h):
                front = [u for u, du in dist.items() if du == r]
                msgs = sum(len(adj.get(u, ())) for u in front)
                early = sum(1 for u, du in dist.items() if du < r and u not in adj)
                expected.append((r, len(front), msgs, msgs + lined + early))
            assert trace == expected

    check()


def test_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n - 1).selectExpr("printf('v%04d', id) AS src", "printf('v%04d', id + 1) AS dst")
    vertices = spark.range(n).selectExpr("printf('v%04d', id) AS vertex").union(spark.sql("SELECT 'w'"))
    got = {tuple(r) for r in search.connected_components(edges, vertices).select("component", "size").distinct().collect()}
    assert got == {("v0000", n), ("w", 1)}
