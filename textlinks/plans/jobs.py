"""Composed jobs: the crawl-to-graph job, the search job and the map job.

Each job takes its inputs as DataFrames or paths and an output folder, writes
its files, and returns its main result. Outputs are written with
``mode('overwrite')``, so a rerun after a stop rewrites complete outputs.
Intermediate results that several outputs share are written once as Parquet
under the output folder and read back, which cuts lineage and means a lost
executor never forces the crawl to be re-read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corpus, entities, graph, layers, search
from ..session import checkpoint_dir
from ..functions.staging import staged
from ..sources import crawl, gazetteer, geojson, lines, saved


@dataclass
class GraphRun:
    """Results of one crawl-to-graph run."""

    records: int
    passing: int
    edges: DataFrame
    edge_lines_path: str
    adjacency_path: str
    out_dir: str


def build_crawl_graph(
    pieces: DataFrame,
    dictionary_lines: DataFrame,
    out_dir: str,
    fragment: str = corpus.DEFAULT_FRAGMENT,
) -> GraphRun:
    """Count records, build the co-occurrence graph and write its two text files.

    ``pieces`` needs a ``text`` column (record pieces of the crawl);
    ``dictionary_lines`` a ``line`` column (raw gazetteer lines). Writes
    ``counts`` (records and passing), ``edges/`` (``a,b,weight`` lines),
    ``adjacency/`` (``vertex n1 n2 ...``) and ``edges.parquet`` under ``out_dir``.
    """
    spark = pieces.sparkSession
    out = out_dir.rstrip("/")
    # One pass over the crawl: every piece is flagged, and only the text of
    # passing pieces (a small share of a crawl) is kept for the graph.
    flagged = (
        corpus.with_passing(pieces.select("text"), fragment)
        .select("passes", F.when(F.col("passes"), F.col("text")).alias("text"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = flagged.agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("passes")).alias("passing")
    ).first()
    spark.createDataFrame([tuple(counts)], "records long, passing long").write.mode("overwrite").parquet(f"{out}/counts")
    dictionary = gazetteer.load_dictionary(dictionary_lines)
    passing = flagged.filter(F.col("passes")).select("text")
    sets = entities.entity_sets(entities.document_mentions(passing, dictionary, fragment))
    graph.cooccurrence_edges(sets).write.mode("overwrite").parquet(f"{out}/edges.parquet")
    flagged.unpersist()
    edges = spark.read.parquet(f"{out}/edges.parquet")
    saved.write_edge_lines(edges, f"{out}/edges")
    saved.write_adjacency_lines(graph.adjacency_lists(edges), f"{out}/adjacency")
    return GraphRun(counts["records"], counts["passing"], edges, f"{out}/edges", f"{out}/adjacency", out)


def crawl_cooccurrence_graph(
    spark: SparkSession,
    dictionary_path: str,
    crawl_path: str,
    out_dir: str,
    fragment: str = corpus.DEFAULT_FRAGMENT,
) -> GraphRun:
    """The graph-building job over crawl files (plain or gzip) and a gazetteer file."""
    pieces = crawl.read_crawl_pieces(spark, crawl_path)
    lines = spark.read.text(dictionary_path).select(F.col("value").alias("line"))
    return build_crawl_graph(pieces, lines, out_dir, fragment)


@dataclass
class SearchRun:
    """Answer and per-round figures of one separation search."""

    answer: DataFrame
    trace: DataFrame


def search_saved_graph(
    adjacency_lines: DataFrame,
    start: str,
    target: str,
    max_hops: int = search.DEFAULT_MAX_HOPS,
) -> SearchRun:
    """Degrees of separation on saved adjacency lines, with the round trace.

    Names are lower-cased (not trimmed) and edges followed only forwards.
    """
    start, target = start.lower(), target.lower()
    edges, with_line = saved.adjacency_edges(adjacency_lines)
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    vertices = search.edge_vertices(edges, with_line).checkpoint()
    answer, trace = search.search_pair(edges, with_line, vertices, start, target, True, max_hops)
    return SearchRun(answer, trace)


def saved_graph_separation(
    spark: SparkSession, adjacency_path: str, start: str, target: str, max_hops: int = search.DEFAULT_MAX_HOPS
) -> SearchRun:
    """The search job on its own: a saved adjacency file or folder and two names."""
    lines = spark.read.text(adjacency_path).select(F.col("value").alias("line"))
    return search_saved_graph(lines, start, target, max_hops)


def search_crawl_graph(
    run: GraphRun, start: str, target: str, max_hops: int = search.DEFAULT_MAX_HOPS
) -> tuple[DataFrame, SearchRun]:
    """Search a freshly built crawl graph; returns the one-row answer with the counts.

    The work of each round is written to ``trace`` beside the graph's files.
    """
    start, target = start.lower(), target.lower()
    edges = run.edges.select("src", "dst")
    with_line = edges.select("src").distinct()
    vertices = search.edge_vertices(edges)
    answer, trace = search.search_pair(edges, with_line, vertices, start, target, True, max_hops)
    trace.write.mode("overwrite").parquet(f"{run.out_dir}/trace")
    row = answer.select(
        F.lit(run.records).cast("long").alias("records"),
        F.lit(run.passing).cast("long").alias("passing"),
        "*",
    )
    return row, SearchRun(answer, trace)


def crawl_to_separation(
    pieces: DataFrame,
    dictionary_lines: DataFrame,
    out_dir: str,
    start: str,
    target: str,
    fragment: str = corpus.DEFAULT_FRAGMENT,
    max_hops: int = search.DEFAULT_MAX_HOPS,
) -> tuple[DataFrame, GraphRun, SearchRun]:
    """The whole job: counts, graph files, then the search on the fresh graph.

    Writes the graph's files (see :func:`build_crawl_graph`) and ``trace``, the
    search's work per round. Returns a one-row answer with records and passing, the graph run and the
    search run (whose trace holds each round's work).
    """
    run = build_crawl_graph(pieces, dictionary_lines, out_dir, fragment)
    row, searched = search_crawl_graph(run, start, target, max_hops)
    return row, run, searched


def crawl_files_to_separation(
    spark: SparkSession,
    dictionary_path: str,
    crawl_path: str,
    out_dir: str,
    start: str,
    target: str,
    fragment: str = corpus.DEFAULT_FRAGMENT,
    max_hops: int = search.DEFAULT_MAX_HOPS,
) -> tuple[DataFrame, GraphRun, SearchRun]:
    """:func:`crawl_to_separation` over crawl files and a gazetteer file."""
    pieces = crawl.read_crawl_pieces(spark, crawl_path)
    lines = spark.read.text(dictionary_path).select(F.col("value").alias("line"))
    return crawl_to_separation(pieces, lines, out_dir, start, target, fragment, max_hops)


@dataclass
class MapTables:
    """Paths and frames written by the map job."""

    edge_layer: DataFrame
    missing: DataFrame
    paths: dict[str, str]


def edges_to_map_tables(
    edge_rows: DataFrame,
    gazetteer_lines: DataFrame,
    region_features: DataFrame,
    out_dir: str,
    threshold: float = layers.DEFAULT_THRESHOLD,
    population: int = layers.DEFAULT_POPULATION,
) -> MapTables:
    """Map layers and weight summaries from saved edges, a gazetteer and outlines.

    ``edge_rows`` has src, dst, weight and an order column line_id;
    ``gazetteer_lines`` has line_no and line; ``region_features`` has
    region_id and feature. Writes vertex_layer, edge_layer, box_stats,
    histogram, regions and missing_vertices as Parquet under ``out_dir``.
    """
    spark = edge_rows.sparkSession
    out = out_dir.rstrip("/")
    g = saved.undirected_graph(edge_rows)
    g.write.mode("overwrite").parquet(f"{out}/graph.parquet")
    g = spark.read.parquet(f"{out}/graph.parquet")
    attrs = gazetteer.attribute_lookup(gazetteer.scan_gazetteer(gazetteer_lines))
    enriched = staged(layers.enrich_vertices(g, attrs), "enriched-vertices")
    rect = layers.rectify_weights(layers.minmax_weights(g), threshold)
    rect.write.mode("overwrite").parquet(f"{out}/rectified.parquet")
    rect = spark.read.parquet(f"{out}/rectified.parquet")
    paths = {name: f"{out}/{name}" for name in ("vertex_layer", "edge_layer", "box_stats", "histogram", "regions", "missing_vertices")}
    layers.vertex_layer(enriched, population).write.mode("overwrite").parquet(paths["vertex_layer"])
    layers.edge_layer(rect, enriched).write.mode("overwrite").parquet(paths["edge_layer"])
    stats = layers.quartiles(rect, "transformed")
    layers.weight_box_stats(rect, stats=stats).write.mode("overwrite").parquet(paths["box_stats"])
    layers.weight_histogram(rect, stats=stats).write.mode("overwrite").parquet(paths["histogram"])
    geojson.scan_geojson(region_features).write.mode("overwrite").parquet(paths["regions"])
    layers.vertices_missing_attributes(g, attrs).write.mode("overwrite").parquet(paths["missing_vertices"])
    return MapTables(
        spark.read.parquet(paths["edge_layer"]), spark.read.parquet(paths["missing_vertices"]), paths
    )


def map_tables_from_files(
    spark: SparkSession,
    edges_path: str,
    gazetteer_path: str,
    regions_path: str,
    out_dir: str,
    threshold: float = layers.DEFAULT_THRESHOLD,
    population: int = layers.DEFAULT_POPULATION,
) -> MapTables:
    """:func:`edges_to_map_tables` over an edge file or folder, a gazetteer file and a GeoJSON file."""
    edge_rows = saved.scan_edges(lines.numbered_lines(spark, edges_path)).withColumnRenamed("line_no", "line_id")
    places = lines.numbered_lines(spark, gazetteer_path)
    regions = geojson.read_feature_collection(spark, regions_path)
    return edges_to_map_tables(edge_rows, places, regions, out_dir, threshold, population)


def crawl_to_map(
    spark: SparkSession,
    crawl_path: str,
    gazetteer_path: str,
    regions_path: str,
    out_dir: str,
    fragment: str = corpus.DEFAULT_FRAGMENT,
) -> MapTables:
    """The whole way from crawl files to map tables.

    The graph job writes its edge lines under ``out_dir/graph``; the map job
    reads only those, the gazetteer and the outlines, and writes under
    ``out_dir/map``. It can be repeated alone with :func:`map_tables_from_files`.
    """
    out = out_dir.rstrip("/")
    run = crawl_cooccurrence_graph(spark, gazetteer_path, crawl_path, f"{out}/graph", fragment)
    return map_tables_from_files(spark, run.edge_lines_path, gazetteer_path, regions_path, f"{out}/map")


def store_document_graph(mentions: DataFrame, out_dir: str) -> None:
    """Write a co-occurrence graph with the documents behind it.

    ``mentions`` has doc_key, host and entity. Writes ``documents`` (doc_key,
    host, entities, n_entities), ``edges.parquet`` and ``adjacency``.
    """
    out = out_dir.rstrip("/")
    documents = mentions.groupBy("doc_key", "host").agg(F.sort_array(F.collect_set("entity")).alias("entities"))
    documents.withColumn("n_entities", F.size("entities")).write.mode("overwrite").parquet(f"{out}/documents")
    stored = mentions.sparkSession.read.parquet(f"{out}/documents")
    _write_graph(graph.cooccurrence_edges(stored), out)


def _write_graph(edges: DataFrame, out: str) -> None:
    edges.write.mode("overwrite").parquet(f"{out}/edges.parquet")
    stored = edges.sparkSession.read.parquet(f"{out}/edges.parquet")
    saved.write_adjacency_lines(graph.adjacency_lists(stored), f"{out}/adjacency")


def withdraw_host(spark: SparkSession, graph_dir: str, host: str, out_dir: str) -> DataFrame:
    """Take one host's documents out of a stored graph; returns the edges that change.

    Reads a graph of :func:`store_document_graph` and writes the one without
    the host to ``out_dir``, another folder, so a stopped run leaves the old
    graph whole. Only the withdrawn documents are turned into pairs again.
    Returns src, dst, old_doc_count and new_doc_count (0 where the edge goes).
    Withdrawing a host twice, or an unknown one, changes nothing.
    """
    old, out = graph_dir.rstrip("/"), out_dir.rstrip("/")
    documents, edges = spark.read.parquet(f"{old}/documents"), spark.read.parquet(f"{old}/edges.parquet")
    lost = graph.cooccurrence_edges(documents.where(F.col("host") == host)).select("src", "dst", F.col("doc_count").alias("lost"))
    left = (F.col("doc_count") - F.coalesce("lost", F.lit(0))).alias("left")
    compared = staged(edges.join(lost, ["src", "dst"], "left").select("src", "dst", "doc_count", left), "compared-edges")
    documents.where(F.col("host") != host).write.mode("overwrite").parquet(f"{out}/documents")
    kept = compared.where("left > 0").select("src", "dst", F.col("left").alias("doc_count"), (F.col("left") * 2).alias("weight"))
    _write_graph(kept, out)
    changed = compared.where("left < doc_count")
    return changed.select("src", "dst", F.col("doc_count").alias("old_doc_count"), F.col("left").alias("new_doc_count"))


def quarantine(flagged: DataFrame, clean: DataFrame | None, out_dir: str) -> DataFrame:
    """Write flagged rows (and optionally clean rows) and return the quarantine read back."""
    spark = flagged.sparkSession
    out = out_dir.rstrip("/")
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    if clean is not None:
        clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")
