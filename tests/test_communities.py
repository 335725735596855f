"""Communities against their laws and a plain greedy grouping."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from textlinks.operators.communities import communities
from textlinks.plans import tables

from .conftest import tables_dir

EDGES = "src string, dst string, doc_count long"


def modularity(edges, label):
    total = sum(w for _, _, w in edges)
    inside, strength = 0, defaultdict(int)
    for a, b, w in edges:
        strength[label[a]] += w
        strength[label[b]] += w
        inside += w * (label[a] == label[b])
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def greedy_grouping(edges):
    """Merge the two groups that gain most, until no two gain."""
    total = sum(w for _, _, w in edges)
    links, strength = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for a, b, w in edges:
        links[a][b] += w
        links[b][a] += w
        strength[a] += w
        strength[b] += w
    label = {v: v for v in strength}
    while True:
        options = ((2 * total * w - strength[a] * strength[b], a, b) for a in links for b, w in links[a].items() if a < b)
        gain, a, b = max(options, default=(0, "", ""))
        if gain <= 0:
            return label
        for c, w in links.pop(b).items():
            del links[c][b]
            if c != a:
                links[a][c] += w
                links[c][a] += w
        strength[a] += strength.pop(b)
        label = {v: a if c == b else c for v, c in label.items()}


def check(edges, rows):
    """Names, sizes and connection of the communities, and how good they are."""
    label = {r.vertex: r.community for r in rows}
    assert len(label) == len(rows) and label.keys() == {v for a, b, _ in edges for v in (a, b)}
    members, near = defaultdict(set), defaultdict(set)
    for v, c in label.items():
        members[c].add(v)
    for a, b, _ in edges:
        if label[a] == label[b]:
            near[a].add(b)
            near[b].add(a)
    assert all(r.size == len(members[r.community]) for r in rows)
    for name, group in members.items():
        assert name == min(group)
        seen, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert seen == group
    assert modularity(edges, label) >= 0.95 * modularity(edges, greedy_grouping(edges))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawl_graph(spark, folder):
    d = tables_dir(folder)
    edges = [(r.src, r.dst, r.doc_count) for r in tables.cooccurrence_edges(spark, d).collect()]
    check(edges, tables.place_communities(spark, d).collect())


def test_separate_groups_are_found_and_never_joined(spark):
    """Three dense groups, two of them joined by one weak link, and a lone pair."""
    draw = random.Random(3)
    groups = [[f"{g}{i}" for i in range(8)] for g in "abc"]
    edges = [(u, v, draw.randint(2, 5)) for group in groups for i, u in enumerate(group) for v in group[i + 1 :]]
    edges += [("a0", "b0", 1), ("x", "y", 1)]
    rows = communities(spark.createDataFrame(edges, EDGES)).collect()
    check(edges, rows)
    assert {(r.community, r.size) for r in rows} == {("a0", 8), ("b0", 8), ("c0", 8), ("x", 2)}


def test_no_edges_and_edges_without_two_ends(spark):
    assert communities(spark.createDataFrame([], EDGES)).collect() == []
    assert communities(spark.createDataFrame([("a", "a", 3), (None, "b", 1)], EDGES)).collect() == []
