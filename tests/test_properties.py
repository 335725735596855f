"""Laws of the crawl graph, sink round trips, and record cutting on generated files."""

from __future__ import annotations

import gzip
import os
import random
import tempfile

from pyspark.sql import functions as F

from textlinks.operators import corpus, entities, graph
from textlinks.plans import jobs, tables
from textlinks.sources import crawl, saved

from .conftest import tables_dir


def test_doc_counts_add_up_to_pairs_per_document(spark):
    d = tables_dir("sf0.01")
    sets = tables.entities_per_document(spark, d)
    expected = sets.select(F.sum(F.col("n_entities") * (F.col("n_entities") - 1) / 2)).first()[0] or 0
    edges = graph.cooccurrence_edges(sets)
    assert edges.filter(F.col("src") >= F.col("dst")).count() == 0
    assert edges.filter(F.col("weight") % 2 != 0).count() == 0
    assert (edges.select(F.sum("doc_count")).first()[0] or 0) == expected


def test_edges_do_not_depend_on_partition_count(spark):
    d = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tables.cooccurrence_edges(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tables.cooccurrence_edges(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_edge_and_adjacency_files_round_trip(spark):
    d = tables_dir("sf0.01")
    edges = tables.cooccurrence_edges(spark, d)
    out = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    saved.write_edge_lines(edges, f"{out}/edges")
    saved.write_edge_lines(edges, f"{out}/edges")  # a second write replaces the first
    back = spark.read.schema("src string, dst string, weight long").csv(f"{out}/edges")
    assert sorted(back.collect()) == sorted(edges.select("src", "dst", "weight").collect())
    adjacency = graph.adjacency_lists(edges)
    saved.write_adjacency_lines(adjacency, f"{out}/adjacency")
    lines = spark.read.text(f"{out}/adjacency").select(F.col("value").alias("line"))
    assert sorted(saved.scan_adjacency(lines).collect()) == sorted(adjacency.collect())


def test_graph_job_over_gzip_files_matches_table(spark):
    d = tables_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="crawl-", dir="/tmp")
    files = (
        tables.table(spark, d, "wet_records")
        .groupBy("segment")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("record_no", "content"))), lambda r: r["content"]), "").alias("text"))
    )
    for i, row in enumerate(files.collect()):
        with gzip.open(os.path.join(folder, f"part-{i}.warc.wet.gz"), "wb") as fh:
            fh.write(row["text"].encode("utf-8"))
    gaz = os.path.join(folder, "gazetteer.csv")
    with open(gaz, "w", encoding="utf-8") as fh:
        for row in tables.table(spark, d, "gazetteer_lines").orderBy("line_no").collect():
            fh.write(row["line"] + "\n")
    run = jobs.crawl_cooccurrence_graph(spark, gaz, os.path.join(folder, "*.gz"), os.path.join(folder, "out"))
    counts = corpus.corpus_counts(tables.pieces(spark, d)).first()
    assert (run.records, run.passing) == (counts["records"], counts["passing"])
    assert sorted(run.edges.collect()) == sorted(tables.cooccurrence_edges(spark, d).collect())


def test_marker_split_across_rows(spark):
    df = spark.createDataFrame([("s1", 0, "aWARC/1."), ("s1", 1, "0b")], "segment string, record_no int, content string")
    assert sorted(tuple(r) for r in crawl.record_pieces(df).collect()) == [("s1", 0, "a"), ("s1", 1, "b")]


def test_markers_spread_over_many_blocks(spark):
    """Rows of one character each: every marker lies across several blocks and groups."""
    text = "xWARC/1.0WARC/1.0yWARC/1.WARC/1.0"
    rows = spark.createDataFrame([("s1", 2 * i, c) for i, c in enumerate(text)], "segment string, record_no int, content string")
    got = sorted(tuple(r) for r in crawl.record_pieces(rows, block_rows=4, group_blocks=2).collect())
    assert got == [("s1", i, piece) for i, piece in enumerate(text.split("WARC/1.0"))]


def test_many_generated_files_are_cut_like_plain_text(spark):
    """Made-up files with gaps, empty rows and markers in pieces, all cut in one run."""
    draw = random.Random(7)
    parts = ["WARC/1.0", "WARC/1.", "WARC", "/1.0", "0", "W", "a", "b c", "", ""]
    rows = [
        (f"s{i:03}", number, "".join(draw.choices(parts, k=draw.randint(0, 3))))
        for i in range(200)
        for number in sorted(draw.sample(range(40), draw.randint(1, 25)))
    ]
    # Every third row is delivered twice, and counts twice.
    rows = sorted(rows + rows[::3])
    files = {}
    for segment, _, text in rows:
        files[segment] = files.get(segment, "") + text
    want = {(s, i, p) for s, text in files.items() for i, p in enumerate(text.split("WARC/1.0"))}
    df = spark.createDataFrame(rows, "segment string, record_no int, content string")
    got = {tuple(r) for r in crawl.record_pieces(df, block_rows=4, group_blocks=2).collect()}
    assert got == want
    short = crawl.record_pieces(df, block_rows=4, shorten=lambda text: F.left(text, F.lit(2)))
    assert {tuple(r) for r in short.collect()} == {(s, i, p[:2]) for s, i, p in want}
    assert sorted(tuple(r) for r in crawl.piece_texts(df).collect()) == sorted((s, p) for s, _, p in want)


def test_rows_are_ordered_within_blocks_only(spark):
    rows = spark.createDataFrame([("s1", 0, "a")], "segment string, record_no int, content string")
    plan = crawl.join_split_markers(rows)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "record_no#" in line]
    assert windows and all("windowspecdefinition(segment#" in w and "block#" in w for w in windows)


def test_multiword_mentions_include_single_word_matches(spark):
    d = tables_dir("odd")
    pieces = tables.pieces(spark, d)
    dictionary = tables.dictionary(spark, d)
    single = set(map(tuple, entities.match_dictionary(pieces, dictionary).collect()))
    multi = set(map(tuple, entities.multiword_entity_mentions(pieces, dictionary).collect()))
    assert single <= multi
