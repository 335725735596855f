"""Two-ended search, the index of separations, and estimates, against plain searches."""

from __future__ import annotations

import random
from collections import deque

import pytest

from textlinks.operators import search
from textlinks.operators import separation_index as hubs
from textlinks.plans import tables

from .conftest import tables_dir


def plain_hops(edges: set[tuple[str, str]], start: str) -> dict[str, int]:
    """Least hops from one vertex, by a queue."""
    out: dict[str, list[str]] = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    hops, queue = {start: 0}, deque([start])
    while queue:
        here = queue.popleft()
        for there in out.get(here, []):
            if there not in hops:
                hops[there] = hops[here] + 1
                queue.append(there)
    return hops


def random_graph(seed: int, n: int, links: int) -> tuple[set[tuple[str, str]], list[str]]:
    """Edges with a hub and self-loops, and all names, one without edges."""
    chance = random.Random(seed)
    names = [f"p{i:02d}" for i in range(n)]
    edges = {(chance.choice(names), chance.choice(names)) for _ in range(links)}
    return edges | {("p00", x) for x in chance.sample(names, n // 3)}, [*names, "alone"]


def frames(spark, edges, names):
    return (
        spark.createDataFrame([*edges, *list(edges)[:3]], "src string, dst string"),
        spark.createDataFrame([(n,) for n in names], "vertex string"),
    )


def test_index_holds_each_pair_that_no_higher_place_explains(spark, monkeypatch):
    monkeypatch.setattr(hubs, "FIRST_HUBS", 2)
    monkeypatch.setattr(hubs, "GROWTH", 3)
    edges, names = random_graph(1, 40, 70)
    got = {tuple(r) for r in hubs.separation_index(*frames(spark, edges, names)).collect()}
    hops = {n: plain_hops(edges, n) for n in names}
    degree = {n: sum(n in e for e in edges if e[0] != e[1]) for n in names}
    rank = {n: i for i, n in enumerate(sorted(names, key=lambda n: (-degree[n], n)))}
    want = set()
    for a in names:
        for b, d in hops[a].items():
            between = [x for x in names if x in hops[a] and b in hops[x] and hops[a][x] + hops[x][b] == d]
            top = min(between, key=rank.get)
            want |= {(a, "out", b, d)} if top == b else set()
            want |= {(b, "in", a, d)} if top == a else set()
    assert got == want


def test_lookups_equal_searches(spark):
    edges, names = random_graph(2, 30, 40)
    links, vertices = frames(spark, edges, names)
    asked = [(i, a, b) for i, (a, b) in enumerate([(a, b) for a in [*names, "unknown"] for b in [*names[::3], None, "unknown"]])]
    requests = spark.createDataFrame([*asked, *asked[:2]], "id int, source string, target string")
    got = hubs.answer_from_index(requests, hubs.separation_index(links, vertices), links).collect()
    hops = {n: plain_hops(edges, n) for n in names}
    assert len(got) == len(asked) + 2
    for r in got:
        d = hops.get(r["source"], {}).get(r["target"])
        ways = len({a for a, b in edges if b == r["target"] and a != b and hops[r["source"]].get(a) == d - 1}) if d else d
        assert (r["found"], r["hops"], r["separation"], r["directions"]) == (d is not None, d, d - 1 if d else None, ways)


def test_index_of_an_empty_graph(spark):
    assert hubs.separation_index(*frames(spark, set(), [])).collect() == []


def test_search_from_both_ends_spares_hubs(spark):
    """The start leads to a hub; coming from the target, the hub is not expanded."""
    edges = {("start", "hub"), ("start", "side"), ("side", "target"), *(("hub", f"leaf{i}") for i in range(500))}
    links, vertices = frames(spark, edges, {x for e in edges for x in e})
    ahead, back, met = search.meet_in_middle(links, "start", "target")
    visited = sum(level.count() for level in [*ahead, *back])
    assert visited < 10 and len(ahead) + len(back) - 2 == 2 and met.count() == 1
    one_ended = search.bfs_levels(links, search.single_source(links, vertices, "start"), stop_at="target")
    assert sum(level.count() for level in one_ended) > 500


@pytest.mark.parametrize("directed", [True, False])
def test_answers_from_both_ends(spark, directed):
    edges, names = random_graph(3, 30, 34)
    links, vertices = frames(spark, edges, names)
    graph = edges if directed else edges | {(b, a) for a, b in edges}
    for start, target in [("p01", "p07"), ("p00", "p09"), ("p05", "p00"), ("p12", "p03"), ("p04", "alone")]:
        hops = plain_hops(graph, start)
        d = hops.get(target)
        ways = len({a for a, b in graph if b == target and a != b and hops.get(a) == d - 1}) if d else None
        got = search.degrees_of_separation(links, vertices, start, target, directed).first()
        assert (got["found"], got["hops"], got["directions"]) == (d is not None, d, ways)


def test_sampled_histogram_is_near_the_exact_one(spark):
    edges, _, vertices = tables.saved_search_graph(spark, tables_dir("sf0.1"))
    exact = {r["hops"]: r["pairs"] for r in search.separation_histogram(search.all_pairs(edges, vertices), vertices.count()).collect()}
    got = {r["hops"]: r for r in search.sampled_separation_histogram(edges, vertices).collect()}
    for hops, pairs in exact.items():
        if pairs > max(exact.values()) / 100 or hops == 1:
            assert abs(got[hops]["estimated_pairs"] - pairs) <= 4 * got[hops]["standard_error"] + 1
            assert abs(got[hops]["estimated_pairs"] - pairs) < pairs / 2
    every = search.sampled_separation_histogram(edges, vertices, starts=10**6).collect()
    assert {r["hops"]: round(r["estimated_pairs"]) for r in every} == exact and all(r["standard_error"] == 0 for r in every)
