"""Questions asked of whole graphs, compared with plain Python answers."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from textlinks.operators import corpus, entities, graph, growth, paths, search
from textlinks.plans import jobs, tables
from textlinks.sources import gazetteer

from .conftest import tables_dir
from .test_search import DIAMOND, graph_of, plain_bfs

FOLDERS = ["sf0.01", "odd"]


def neighbours(edges):
    out = defaultdict(set)
    for r in edges:
        out[r[0]].add(r[1])
    return out


def shortest_path_shares(adj, names):
    """Betweenness by counting, for every pair, the paths through each vertex."""
    dist = {v: plain_bfs(adj, v, limit=10**9) for v in names}
    paths_to = {}
    for s in names:
        count = paths_to[s] = {s: 1}
        for v in sorted(dist[s], key=dist[s].get)[1:]:
            count[v] = sum(count[u] for u in dist[s] if dist[s][u] == dist[s][v] - 1 and v in adj.get(u, ()))
    out = dict.fromkeys(names, 0.0)
    for s in names:
        for t in dist[s]:
            for v in dist[s]:
                if s != t and v not in (s, t) and t in dist[v] and dist[s][v] + dist[v][t] == dist[s][t]:
                    out[v] += paths_to[s][v] * paths_to[v][t] / paths_to[s][t]
    return out


@pytest.mark.parametrize("lines", [DIAMOND, ["a b c a", "b d e", "c d", "d e f a", "x y", "lonely"]])
def test_betweenness(spark, lines):
    edges, _, vertices = graph_of(spark, lines)
    want = shortest_path_shares(neighbours(edges.collect()), [r.vertex for r in vertices.collect()])
    got = {r.vertex: r.betweenness for r in paths.betweenness(edges, vertices).collect()}
    assert got == pytest.approx(want)


def test_betweenness_without_edges(spark):
    edges, _, vertices = graph_of(spark, ["a"])
    assert [tuple(r) for r in paths.betweenness(edges, vertices).collect()] == [("a", 0.0)]


def test_bridge_places_sum_to_inner_path_lengths(spark):
    d = tables_dir("sf0.01")
    total = tables.bridge_places(spark, d).agg(F.sum("betweenness")).first()[0]
    pairs = tables.all_pairs_separation(spark, d).agg(F.max("hops"), F.sum("separation")).first()
    assert pairs[0] < search.DEFAULT_MAX_HOPS
    assert total == pytest.approx(pairs[1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_chains_follow_edges(spark, folder):
    d = tables_dir(folder)
    edges, _, _ = tables.saved_search_graph(spark, d)
    adj = neighbours(edges.collect())
    directed = {r.request_id: r.directed for r in tables.table(spark, d, "search_requests").collect()}
    answers = {r.request_id: r for r in tables.batch_separation_requests(spark, d).collect()}
    chains = tables.request_chains(spark, d).collect()
    assert sorted(r.request_id for r in chains) == sorted(answers)
    for r in chains:
        same = answers[r.request_id]
        assert (r.source, r.target, r.found, r.hops) == (same.source, same.target, same.found, same.hops)
        if not r.found:
            assert r.path is None
            continue
        assert len(set(r.path)) == len(r.path) == r.hops + 1 and (r.path[0], r.path[-1]) == (r.source, r.target)
        assert all(b in adj[a] or not directed[r.request_id] and a in adj[b] for a, b in zip(r.path, r.path[1:]))


def kruskal(edges):
    group, out = {}, set()
    find = lambda v: v if group.setdefault(v, v) == v else find(group[v])
    for src, dst, n in sorted(edges, key=lambda e: (-e[2], e[0], e[1])):
        if find(src) != find(dst):
            group[find(src)] = find(dst)
            out.add((src, dst, n, 2 * n))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_backbone_is_the_greatest_spanning_forest(spark, folder):
    edges = tables.crawl_edges(spark, tables_dir(folder)).checkpoint()
    want = kruskal([(r.src, r.dst, r.doc_count) for r in edges.collect()])
    got = [tuple(r) for r in graph.strongest_backbone(edges).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_growing_crawl_equals_separate_runs(spark, folder):
    d = tables_dir(folder)
    texts, names = tables.piece_texts(spark, d).checkpoint(), tables.dictionary(spark, d)
    rows = sorted(tables.separation_by_crawl_size(spark, d).collect())
    files = sorted(r.segment for r in texts.select("segment").distinct().collect())
    assert [r.files for r in rows] == list(range(1, len(files) + 1))
    whole = tables.crawl_edges(spark, d).checkpoint()
    start = whole.groupBy("src").count().orderBy(F.desc("count"), "src").first()["src"]
    target = whole.agg(F.max("dst")).first()[0]
    for row in rows:
        part = texts.where(F.col("segment").isin(files[: row.files]))
        edges = graph.cooccurrence_edges(entities.entity_sets(entities.document_mentions(part, names))).checkpoint()
        vertices = search.edge_vertices(edges)
        assert (row.records, row.passing) == tuple(corpus.corpus_counts(part).first())
        assert (row.vertices, row.edges) == (vertices.count(), edges.count())
        alone = search.degrees_of_separation(edges, vertices, start, target).first()
        assert (row.found, row.hops, row.separation, row.directions) == (alone.found, alone.hops, alone.separation, alone.directions)


def test_later_files_shorten_a_path(spark):
    # Made-up mentions: files 1 to 3 link a-b-c-d, file 4 links a-c, file 5 a-d.
    links = ["ab", "bc", "cd", "ac", "ad"]
    found = [(str(i), f"f{i}", name) for i, pair in enumerate(links) for name in pair]
    mentions = spark.createDataFrame(found, "doc_key string, segment string, entity string")
    counts = spark.createDataFrame([(f"f{i}", 2, 1) for i in range(5)], "segment string, records long, passing long")
    rows = sorted(growth.separation_by_files(counts, mentions, "A", "D").collect())
    assert [(r.vertices, r.edges, r.hops, r.directions) for r in rows] == [
        (2, 1, None, None), (3, 2, None, None), (4, 3, 3, 1), (4, 4, 2, 1), (4, 5, 1, 1),
    ]


def test_withdrawn_host_leaves_the_graph_of_the_others(spark, tmp_path):
    found = tables.mentions(spark, tables_dir("sf0.01")).checkpoint()
    host = found.groupBy("host").count().orderBy(F.desc("count"), "host").first()["host"]
    edges = lambda m: {(r.src, r.dst): r.doc_count for r in graph.cooccurrence_edges(entities.entity_sets(m)).collect()}
    before, after = edges(found), edges(found.where(F.col("host") != host))
    jobs.store_document_graph(found, f"{tmp_path}/1")
    changed = jobs.withdraw_host(spark, f"{tmp_path}/1", host, f"{tmp_path}/2")
    want = {(*pair, n, after.get(pair, 0)) for pair, n in before.items() if after.get(pair, 0) != n}
    assert want and {tuple(r) for r in changed.collect()} == want
    assert {(r.src, r.dst): r.doc_count for r in spark.read.parquet(f"{tmp_path}/2/edges.parquet").collect()} == after
    assert spark.read.text(f"{tmp_path}/2/adjacency").count() == len({a for a, _ in after})
    # The host is gone, so withdrawing it again changes nothing.
    assert jobs.withdraw_host(spark, f"{tmp_path}/2", host, f"{tmp_path}/3").count() == 0


def test_small_initials(spark):
    # Made-up pages; the second is delivered twice, and the last has no body.
    page = "WARC/1.0\r\nWARC-Target-URI: http://hope.au/\r\n\r\n{}"
    texts = [page.format("Hope, hope and HOPE"), page.format("dale hope"), page.format("dale hope"), "http://x.au/ hope"]
    pieces = spark.createDataFrame([(t,) for t in texts], "text string")
    names = gazetteer.load_dictionary(spark.createDataFrame([("Hope,1",), ("Dale,1",)], "line string"))
    got = {tuple(r) for r in entities.small_initials(pieces, names).collect()}
    assert got == {("hope", 4, 2, 0.5), ("dale", 1, 1, 1.0)}


def test_pair_helper_lists_each_pair_once(spark):
    sets = spark.createDataFrame([(list("abcd"),)], "entities array<string>")
    assert sorted(map(tuple, graph.entity_pairs(sets).collect())) == list(combinations("abcd", 2))
