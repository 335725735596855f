"""Jobs over a folder of Parquet tables, one function per named query.

Each function takes a session and the folder holding the tables
(``wet_records``, ``gazetteer_lines``, ``saved_edges``, ``adjacency_lines``,
``search_requests``, ``region_features``) and returns the query's DataFrame.
They are thin: reading, then the operators of :mod:`textlinks.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, communities, corpus, entities, graph, growth, layers, paths, places, quality, regions, search
from ..operators import separation_index as hubs
from ..functions.joins import small_side
from ..functions.text import header_block, host_header
from ..session import checkpoint_dir, work_path
from ..sources import crawl, gazetteer, geojson, saved
from . import jobs


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pieces(spark: SparkSession, tables_dir: str, shorten=None) -> DataFrame:
    """Crawl pieces of the record table, or what ``shorten`` leaves of each."""
    return crawl.record_pieces(table(spark, tables_dir, "wet_records"), shorten=shorten)


def piece_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the same pieces, cut in place, for jobs that need no piece numbers."""
    return crawl.piece_texts(table(spark, tables_dir, "wet_records"))


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer.load_dictionary(table(spark, tables_dir, "gazetteer_lines"))


def mentions(spark: SparkSession, tables_dir: str, body_only: bool = False) -> DataFrame:
    return entities.document_mentions(
        piece_texts(spark, tables_dir), dictionary(spark, tables_dir), body_only=body_only
    )


def crawl_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cooccurrence_edges(entities.entity_sets(mentions(spark, tables_dir)))


# Crawl scans, filters and counts.


def scan_wet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pieces(spark, tables_dir)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_counts(piece_texts(spark, tables_dir))


def corpus_counts_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_counts_by_segment(piece_texts(spark, tables_dir))


def extract_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.extract_domain(pieces(spark, tables_dir, host_header))


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.filter_domain(pieces(spark, tables_dir, host_header))


def filter_domain_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.filter_domain_suffix(pieces(spark, tables_dir, header_block))


def validate_wet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine faulty records and write the others to a clean table."""
    records = table(spark, tables_dir, "wet_records")
    flagged = corpus.validate_wet_records(records)
    out = work_path(spark, "record-checks")
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    keys = small_side(quarantined.select("segment", F.col("record_no").cast("int").alias("record_no")))
    clean = records.join(keys, ["segment", "record_no"], "left_anti")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return quarantined


def unparsed_host_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the pages whose host cannot be read in a table of their own."""
    lost = corpus.unparsed_host_records(pieces(spark, tables_dir))
    return jobs.quarantine(lost, None, work_path(spark, "unparsed-hosts"))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Keys stand for the texts: equal texts have equal keys, and only empty ones none.
    key = lambda text: F.when(text != "", corpus.text_key(text)).otherwise("")
    return corpus.exact_duplicate_records(pieces(spark, tables_dir, key))


def mirrored_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.mirrored_bodies(piece_texts(spark, tables_dir))


def host_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.host_page_counts(piece_texts(spark, tables_dir))


# Dictionary and entity mentions.


def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary(spark, tables_dir)


def tokenize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.tokenize_records(pieces(spark, tables_dir))


def match_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.match_dictionary(pieces(spark, tables_dir), dictionary(spark, tables_dir))


def multiword_entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.multiword_entity_mentions(pieces(spark, tables_dir), dictionary(spark, tables_dir))


def entities_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.entity_sets(mentions(spark, tables_dir))


def document_entity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.document_entity_pairs(entities.entity_sets(mentions(spark, tables_dir)))


def entity_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.entity_document_frequency(mentions(spark, tables_dir))


def entity_mentions_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.entity_mentions_by_host(mentions(spark, tables_dir))


def entity_daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.entity_daily_mentions(mentions(spark, tables_dir))


def body_only_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cooccurrence_edges(entities.entity_sets(mentions(spark, tables_dir, body_only=True)))


def ordinary_word_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names by how often page text writes them with a small initial."""
    return entities.small_initials(piece_texts(spark, tables_dir), dictionary(spark, tables_dir))


# The crawl graph.


def cooccurrence_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_edges(spark, tables_dir)


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency_lists(crawl_edges(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_degrees(crawl_edges(spark, tables_dir))


def heaviest_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.heaviest_edges(crawl_edges(spark, tables_dir))


def top_neighbors_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_neighbors_per_entity(crawl_edges(spark, tables_dir))


def pair_evidence_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence pages of the crawl graph's heaviest edge (least names on ties)."""
    edges = crawl_edges(spark, tables_dir)
    top = edges.orderBy(F.desc("doc_count"), "src", "dst").select("src", "dst").first()
    a, b = (top["src"], top["dst"]) if top else ("", "")
    return entities.pair_evidence_documents(piece_texts(spark, tables_dir), dictionary(spark, tables_dir), a, b)


def strongest_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.strongest_backbone(crawl_edges(spark, tables_dir))


def separation_by_crawl_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, graph size and one separation as crawl files are added one by one."""
    texts = piece_texts(spark, tables_dir)
    found = entities.document_mentions(texts, dictionary(spark, tables_dir), keep=("segment",))
    return growth.separation_by_files(corpus.corpus_counts_by_segment(texts), found)


def withdraw_host_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges that change when the host with most passing documents is withdrawn."""
    hosts = host_page_counts(spark, tables_dir).where("passes")
    top = hosts.orderBy(F.desc("documents"), "host").first()
    store = work_path(spark, "document-graph")
    jobs.store_document_graph(mentions(spark, tables_dir), f"{store}/whole")
    return jobs.withdraw_host(spark, f"{store}/whole", top["host"] if top else "", f"{store}/without-host")


def saved_vs_crawl_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved_graph = saved.undirected_graph(table(spark, tables_dir, "saved_edges"))
    return graph.compare_edges(saved_graph, crawl_edges(spark, tables_dir))


def write_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "edges")
    saved.write_edge_lines(crawl_edges(spark, tables_dir), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "adjacency")
    saved.write_adjacency_lines(graph.adjacency_lists(crawl_edges(spark, tables_dir)), out)
    return saved.read_written_adjacency(spark, out)


def crawl_cooccurrence_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = jobs.build_crawl_graph(
        piece_texts(spark, tables_dir), table(spark, tables_dir, "gazetteer_lines"), work_path(spark, "crawl-graph")
    )
    return run.edges


def crawl_to_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job, searching between the graph's :func:`search.default_ends`."""
    run = jobs.build_crawl_graph(
        piece_texts(spark, tables_dir),
        table(spark, tables_dir, "gazetteer_lines"),
        work_path(spark, "crawl-to-separation"),
    )
    row, _ = jobs.search_crawl_graph(run, *search.default_ends(run.edges))
    return row


# Gazetteer and the saved map graph.


def gazetteer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer.scan_gazetteer(table(spark, tables_dir, "gazetteer_lines"))


def attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer.attribute_lookup(gazetteer_rows(spark, tables_dir))


def map_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.undirected_graph(table(spark, tables_dir, "saved_edges"))


def scan_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer_rows(spark, tables_dir)


def attribute_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes(spark, tables_dir)


def gazetteer_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer.gazetteer_duplicate_names(gazetteer_rows(spark, tables_dir))


def validate_gazetteer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = quality.validate_gazetteer_lines(table(spark, tables_dir, "gazetteer_lines"))
    return jobs.quarantine(flagged, None, work_path(spark, "gazetteer-quarantine"))


def validate_saved_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = quality.validate_saved_edges(table(spark, tables_dir, "saved_edges"), attributes(spark, tables_dir))
    return jobs.quarantine(flagged, None, work_path(spark, "edge-quarantine"))


def validate_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = quality.validate_adjacency_lines(table(spark, tables_dir, "adjacency_lines"))
    return jobs.quarantine(flagged, None, work_path(spark, "adjacency-quarantine"))


def undirected_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_graph(spark, tables_dir)


def enrich_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.enrich_vertices(map_graph(spark, tables_dir), attributes(spark, tables_dir))


def vertices_missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.vertices_missing_attributes(map_graph(spark, tables_dir), attributes(spark, tables_dir))


def induced_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = map_graph(spark, tables_dir)
    return layers.induced_subgraph(g, layers.enrich_vertices(g, attributes(spark, tables_dir)))


def minmax_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.minmax_weights(map_graph(spark, tables_dir))


def rectified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.rectify_weights(layers.minmax_weights(map_graph(spark, tables_dir)))


def rectify_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rectified(spark, tables_dir)


def weight_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.weight_box_stats(rectified(spark, tables_dir))


def weight_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.weight_histogram(rectified(spark, tables_dir))


def vertex_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = map_graph(spark, tables_dir)
    return layers.vertex_layer(layers.enrich_vertices(g, attributes(spark, tables_dir)))


def edge_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = map_graph(spark, tables_dir)
    enriched = layers.enrich_vertices(g, attributes(spark, tables_dir))
    return layers.edge_layer(layers.rectify_weights(layers.minmax_weights(g)), enriched)


def scan_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geojson.scan_geojson(table(spark, tables_dir, "region_features"))


def vertex_region_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.vertex_region_assignment(attributes(spark, tables_dir), scan_geojson(spark, tables_dir))


def region_pair_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_pair_weights(map_graph(spark, tables_dir), vertex_region_assignment(spark, tables_dir))


def edges_to_map_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = jobs.edges_to_map_tables(
        table(spark, tables_dir, "saved_edges"),
        table(spark, tables_dir, "gazetteer_lines"),
        table(spark, tables_dir, "region_features"),
        work_path(spark, "map-tables"),
    )
    return result.edge_layer


# Searches on the saved adjacency graph.


def saved_search_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Directed edges, vertices with a line, and all vertices of the saved adjacency."""
    edges, with_line = saved.adjacency_edges(table(spark, tables_dir, "adjacency_lines"))
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    with_line = with_line.checkpoint()
    return edges, with_line, search.edge_vertices(edges, with_line).checkpoint()


def scan_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.scan_adjacency(table(spark, tables_dir, "adjacency_lines"))


def bfs_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    start, _ = search.default_ends(edges)
    return search.bfs_distances(edges, vertices, start)


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    start, target = search.default_ends(edges)
    return search.degrees_of_separation(edges, vertices, start, target)


def bfs_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, with_line, vertices = saved_search_graph(spark, tables_dir)
    start, target = search.default_ends(edges)
    return search.bfs_trace(edges, with_line, vertices, start, target)


def saved_graph_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the saved graph; the work of each round goes to a table of its own."""
    lines = table(spark, tables_dir, "adjacency_lines")
    run = jobs.search_saved_graph(lines, *search.default_ends(saved.adjacency_edges(lines)[0]))
    run.trace.write.parquet(work_path(spark, "search-trace"))
    return run.answer


def stored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "search_requests").select(
        "request_id",
        F.lower("start_name").alias("source"),
        F.lower("target_name").alias("target"),
        "directed",
    )


def request_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shortest chain of places for every stored request."""
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    chains = paths.request_chains(edges, vertices, stored_requests(spark, tables_dir))
    return chains.select("request_id", "source", "target", "found", "hops", "path")


def bridge_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places by the number of shortest chains that run through them."""
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return paths.betweenness(edges, vertices)


def batch_separation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    answers = search.batch_requests(edges, vertices, stored_requests(spark, tables_dir))
    return answers.select("request_id", "source", "target", "found", "hops", "separation", "directions")


def separation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved graph's index of hubs, from which any separation can be looked up."""
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return hubs.separation_index(edges, vertices)


def k_hop_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places within two hops of the first saved edge's source."""
    g = map_graph(spark, tables_dir)
    first = table(spark, tables_dir, "saved_edges").orderBy("line_id").select("src").first()
    start = first["src"] if first else ""
    checkpoint_dir(spark)
    edges = search.symmetric(g).checkpoint()
    vertices = search.edge_vertices(g)
    dist = search.bfs_distances(edges, vertices, start, max_hops=2)
    return dist.filter(F.col("hops") >= 1)


def all_pairs_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return search.all_pairs(edges, vertices)


def separation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return search.separation_histogram(search.all_pairs(edges, vertices), vertices.count())


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return search.connected_components(edges, vertices)


def sampled_separation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _, vertices = saved_search_graph(spark, tables_dir)
    return search.sampled_separation_histogram(edges, vertices)


# Approximate summaries.


def approx_entity_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_entity_distinct_hosts(mentions(spark, tables_dir))


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_weight_quantiles(rectified(spark, tables_dir))


def approx_top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_entities(mentions(spark, tables_dir))


def approx_distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_documents(piece_texts(spark, tables_dir))


# Added analyses.


def cooccurrence_pmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-graph edges with pointwise mutual information of their two places."""
    ments = mentions(spark, tables_dir)
    sets = entities.entity_sets(ments)
    n_docs = sets.count()
    return graph.cooccurrence_pmi(
        graph.cooccurrence_edges(sets), entities.entity_document_frequency(ments), n_docs
    )


# What the crawl says about places.


def emerging_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of places by day, against the week before."""
    return graph.emerging_links(mentions(spark, tables_dir))


def host_home_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region that each web site writes about most."""
    return regions.host_home_regions(mentions(spark, tables_dir), vertex_region_assignment(spark, tables_dir))


def unexpected_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-graph edges against what population and distance explain."""
    return places.unexpected_links(crawl_edges(spark, tables_dir), attributes(spark, tables_dir))


def place_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the crawl graph in groups linked more within than between."""
    return communities.communities(crawl_edges(spark, tables_dir))


def resolve_repeated_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which place each page means by a name that several share."""
    return places.resolve_repeated_names(entities_per_document(spark, tables_dir), gazetteer_rows(spark, tables_dir))


def place_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that mark pages about each place."""
    names = dictionary(spark, tables_dir)
    return places.place_keywords(piece_texts(spark, tables_dir), entities_per_document(spark, tables_dir), names)
