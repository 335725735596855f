"""Small made-up inputs with results worked out by hand."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from textlinks.operators import approx, corpus, entities, layers
from textlinks.plans import jobs, tables
from textlinks.sources import gazetteer, lines, saved

from .conftest import tables_dir

# Invented places; the second Dover overrides the first.
PLACES = """Avon,-30.0,150.0,Testland,TL,North,admin,900000,800000
Bray,-31.0,151.0,Testland,TL,North,,500000,400000
Colby,-32.0,149.0,Testland,TL,South,admin,,
Dover,-20.0,140.0,Testland,TL,North,,600000,500000
Dover,-33.0,148.0,Testland,TL,South,,7000,6000
Elgin,-34.0,147.0,Testland,TL,South,,499999,300000
Port Fenn,-35.0,146.0,Testland,TL,South,,800000,700000
"""
# Invented pages: hosts with a hyphen or another domain do not pass.
PAGES = [
    ("http://news.example.com.au/a", "Avon, BRAY and avon."),
    ("https://www.example.org.au/b", "Avon Bray Colby"),
    ("http://example.net.au/dover/", "Colby only"),
    ("http://my-shop.example.au/", "Avon Elgin"),
    ("http://www.auto.example/", "Dover Elgin"),
    ("http://example.com/", "Avon Dover"),
    ("http://example.au/c", "Port Fenn, Elgin_x, Elgin2, Bray"),
]
EDGES = {("avon", "bray", 2, 4), ("avon", "colby", 1, 2), ("bray", "colby", 1, 2), ("colby", "dover", 1, 2), ("dover", "elgin", 1, 2)}
OUTLINES = """{"type": "FeatureCollection", "features": [
{"type": "Feature", "id": 1, "properties": {"STATE_CODE": "1", "STATE_NAME": "North"}, "geometry": {"type": "Polygon",
 "coordinates": [[[0, 0], [9, 0], [9, 9], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]]}},
{"type": "Feature", "id": 2, "properties": {"STATE_CODE": "2", "STATE_NAME": "South"}, "geometry": {"type": "MultiPolygon",
 "coordinates": [[[[0, 0], [9, 0], [9, 9], [0, 0]]], [[[20, 0], [29, 0], [29, 9], [20, 0]]]]}}]}"""


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "places.csv").write_text(PLACES)
    (tmp_path / "outlines.json").write_text(OUTLINES)
    (tmp_path / "crawl").mkdir()
    page = "WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    text = "WARC/1.0\r\nWARC-Type: warcinfo\r\n\r\nmade up\r\n\r\n" + "".join(page.format(u, len(b), b) for u, b in PAGES)
    for name in ("a", "b"):
        (tmp_path / "crawl" / f"{name}.wet.gz").write_bytes(gzip.compress(text.encode()))
    return tmp_path


def test_gazetteer_and_dictionary(spark, inputs):
    (inputs / "more.csv").write_text(PLACES + "Solo\nFoo,,\n")
    names = gazetteer.load_dictionary(lines.numbered_lines(spark, str(inputs / "more.csv")))
    assert {r.entity for r in names.collect()} == {"avon", "bray", "colby", "dover", "elgin", "port fenn"}
    numbered = lines.numbered_lines(spark, str(inputs / "places.csv"))
    assert [r.line for r in numbered.orderBy("line_no").collect()] == PLACES.splitlines()
    assert [r.line_no for r in numbered.orderBy("line_no").collect()] == list(range(1, 8))
    dover = gazetteer.attribute_lookup(gazetteer.scan_gazetteer(numbered)).where(F.lower("city") == "dover").first()
    assert (dover.lat, dover.population) == (-33.0, 7000)


def test_crawl_to_map_from_files(spark, inputs):
    paths = [str(inputs / name) for name in ("places.csv", "outlines.json", "out")]
    one = jobs.crawl_cooccurrence_graph(spark, paths[0], str(inputs / "crawl" / "a.wet.gz"), str(inputs / "one"))
    assert (one.records, one.passing) == (9, 5)
    assert {tuple(r) for r in one.edges.collect()} == EDGES
    assert {r.value for r in spark.read.text(one.adjacency_path).collect()} == {
        "avon bray colby", "bray colby", "colby dover", "dover elgin",
    }
    # Two copies of the file double the counts and leave the edges alone.
    made = jobs.crawl_to_map(spark, str(inputs / "crawl"), *paths)
    assert tuple(spark.read.parquet(f"{paths[2]}/graph/counts").first()) == (18, 10)
    layer = {(r.src, r.dst): (r.color_value, round(r.width, 6)) for r in made.edge_layer.collect()}
    assert layer == {(s, d): (w, 4.0 if w == 4 else round(4 * 0.001**0.5, 6)) for s, d, _, w in EDGES}
    assert made.missing.count() == 0
    first = made.edge_layer.where("src = 'avon' and dst = 'bray'").first()
    assert (first.src_lng, first.src_lat, first.dst_lng, first.dst_lat) == (150.0, -30.0, 151.0, -31.0)
    regions = spark.read.parquet(made.paths["regions"]).orderBy("region_id").collect()
    assert [r.ring_counts for r in regions] == [[2], [1, 1]]
    # The map part alone, on the files of the run before, gives the same.
    again = jobs.map_tables_from_files(spark, f"{paths[2]}/graph/edges", *paths[:2], str(inputs / "map"))
    assert {(r.src, r.dst): (r.color_value, round(r.width, 6)) for r in again.edge_layer.collect()} == layer


def test_edge_lines(spark, tmp_path):
    (tmp_path / "edges").write_text('b,a,2\n"a",b,x\na,b,\n a,b,4,5\na\n')
    got = saved.scan_edges(lines.numbered_lines(spark, str(tmp_path / "edges"))).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(1, "b", "a", 2), (2, '"a"', "b", None), (3, "a", "b", None), (4, " a", "b", 4), (5, "a", None, None)]


@pytest.mark.parametrize("weights,scaled,rectified", [
    ([2, 4, 6, 10], [0, 0.25, 0.5, 1], [0.031623, 0.031623, 0.707107, 1]),
    ([2, 2], [None, None], [0.031623, 0.031623]),
])
def test_weight_transforms(spark, weights, scaled, rectified):
    edges = spark.createDataFrame([(f"a{i}", "b", w) for i, w in enumerate(weights)], "src string, dst string, weight long")
    found = layers.minmax_weights(edges)
    assert [r.scaled for r in found.orderBy("src").collect()] == scaled
    assert [round(r.transformed, 6) for r in layers.rectify_weights(found).orderBy("src").collect()] == rectified


def test_quartiles_and_bins(spark):
    values = spark.createDataFrame([(float(x),) for x in (10, 2, 1, 4)], "transformed double")
    box = layers.weight_box_stats(values).first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.outliers) == (1.75, 3, 5.5, 1, 10, 0)
    assert [r["count"] for r in layers.weight_histogram(values, bins=3).orderBy("bin").collect()] == [2, 1, 1]


def test_approximate_summaries_keep_their_bounds(spark):
    d = tables_dir("sf0.01")
    found = tables.mentions(spark, d).checkpoint()
    exact = {r.entity: r for r in entities.entity_document_frequency(found).collect()}
    for r in approx.approx_entity_distinct_hosts(found).collect():
        assert r.hosts_estimate == pytest.approx(exact[r.entity].hosts, rel=0.05, abs=0.5)
    top = approx.approx_top_entities(found, 5).collect()
    assert [r.documents_estimate for r in top] == sorted((e.documents for e in exact.values()), reverse=True)[:5]
    texts = tables.piece_texts(spark, d)
    passing = corpus.with_passing(texts).where("passes")
    row = approx.approx_distinct_documents(texts).first()
    assert row.passing == passing.count()
    assert row.documents_estimate == pytest.approx(passing.select("text").distinct().count(), rel=0.05)
    values = spark.range(1001).selectExpr("double(id) AS transformed")
    assert all(abs(r.value - 1000 * r.p) <= 1 for r in approx.approx_weight_quantiles(values).collect())


def test_written_and_composed_queries(spark):
    d = tables_dir("sf0.01")
    edges = {(r.src, r.dst): r for r in tables.cooccurrence_edges(spark, d).collect()}
    assert {r.line for r in tables.write_edges(spark, d).collect()} == {f"{a},{b},{r.weight}" for (a, b), r in edges.items()}
    lists = {r.src: r.neighbors for r in tables.adjacency_lists(spark, d).collect()}
    assert {r.src: r.line.split(" ")[1:] for r in tables.write_adjacency(spark, d).collect()} == lists
    first = min(edges, key=lambda e: (-edges[e].doc_count, e))
    evidence = tables.pair_evidence_documents(spark, d).collect()
    assert len({r.doc_key for r in evidence}) == len(evidence) == edges[first].doc_count
    compared = {(r.src, r.dst): r for r in tables.saved_vs_crawl_edges(spark, d).collect()}
    assert all(compared[e].crawl_weight == r.weight for e, r in edges.items())
    answer, last = tables.crawl_to_separation(spark, d).first(), tables.separation_by_crawl_size(spark, d).orderBy(F.desc("files")).first()
    same = ["records", "passing", "found", "hops", "separation", "directions"]
    assert [answer[c] for c in same] == [last[c] for c in same]
