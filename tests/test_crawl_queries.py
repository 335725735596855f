"""Crawl-side queries checked against the expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlinks.functions.text import url_host
from textlinks.plans import expected_sql as ref
from textlinks.plans import tables

from .conftest import assert_same, duck, tables_dir

CASES = [
    ("scan_wet_records", ref.SCAN_WET_RECORDS),
    ("corpus_counts", ref.CORPUS_COUNTS),
    ("corpus_counts_by_segment", ref.CORPUS_COUNTS_BY_SEGMENT),
    ("extract_domain", ref.EXTRACT_DOMAIN),
    ("filter_domain", ref.FILTER_DOMAIN),
    ("unparsed_host_records", ref.UNPARSED_HOST_RECORDS),
    ("exact_duplicate_records", ref.EXACT_DUPLICATE_RECORDS),
    ("mirrored_bodies", ref.MIRRORED_BODIES),
    ("host_page_counts", ref.HOST_PAGE_COUNTS),
    ("load_dictionary", ref.LOAD_DICTIONARY),
    ("tokenize_records", ref.TOKENIZE_RECORDS),
    ("match_dictionary", ref.MATCH_DICTIONARY),
    ("multiword_entity_mentions", ref.MULTIWORD_ENTITY_MENTIONS),
    ("entities_per_document", ref.ENTITIES_PER_DOCUMENT),
    ("document_entity_pairs", ref.DOCUMENT_ENTITY_PAIRS),
    ("cooccurrence_edges", ref.COOCCURRENCE_EDGES),
    ("body_only_cooccurrence", ref.BODY_ONLY_COOCCURRENCE),
    ("entity_document_frequency", ref.ENTITY_DOCUMENT_FREQUENCY),
    ("entity_mentions_by_host", ref.ENTITY_MENTIONS_BY_HOST),
    ("entity_daily_mentions", ref.ENTITY_DAILY_MENTIONS),
    ("adjacency_lists", ref.ADJACENCY_LISTS),
    ("vertex_degrees", ref.VERTEX_DEGREES),
    ("heaviest_edges", ref.HEAVIEST_EDGES),
    ("top_neighbors_per_entity", ref.TOP_NEIGHBORS_PER_ENTITY),
    ("cooccurrence_pmi", ref.COOCCURRENCE_PMI),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    df = getattr(tables, name)(spark, d)
    assert_same(df, duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suffix_filter_matches_python_url_parser(spark, folder):
    from urllib.parse import urlsplit

    d = tables_dir(folder)
    got = {(r.segment, r.piece_no): (r.url, r.host) for r in tables.filter_domain_suffix(spark, d).collect()}
    want = {}
    for r in tables.scan_wet_records(spark, d).collect():
        head = r.text.split("\r\n\r\n", 1)[0]
        urls = [line[len("WARC-Target-URI: "):] for line in head.split("\r\n") if line.startswith("WARC-Target-URI: ")]
        if not urls:
            continue
        host = urlsplit(urls[0]).hostname
        if host and (host.endswith(".au") or host == "au"):
            want[(r.segment, r.piece_no)] = (urls[0], host)
    assert got == want


def test_counts_leave_page_text_in_place(spark):
    """No exchange of the plan carries the text of ordinary records."""
    for query in (tables.corpus_counts, tables.cooccurrence_edges):
        plan = query(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression" not in plan and "Window" not in plan


def test_hosts_of_irregular_urls(spark):
    # Made-up URLs that a strict parser rejects as a whole.
    hosts = {
        "http://a_b.com.au/x": "a_b.com.au",
        "https://Bücher.com.au/": "bücher.com.au",
        "http://me:pw@www.x.au:8080/a b|c{d}[e]%zz": "www.x.au",
        "http://x.au?q=@y": "x.au",
        "http://[::1]:80/": "[::1]",
        "no url": None,
    }
    frame = spark.createDataFrame([(u,) for u in hosts], "url string")
    assert {r[0]: r[1] for r in frame.select("url", url_host(F.col("url"))).collect()} == hosts
