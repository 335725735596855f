"""Map-side and saved-graph queries checked against the expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from textlinks.plans import expected_sql as ref
from textlinks.plans import tables

from .conftest import assert_same, duck, tables_dir

CASES = [
    ("scan_gazetteer", ref.SCAN_GAZETTEER),
    ("attribute_lookup", ref.ATTRIBUTE_LOOKUP),
    ("gazetteer_duplicate_names", ref.GAZETTEER_DUPLICATE_NAMES),
    ("undirected_graph", ref.UNDIRECTED_GRAPH),
    ("enrich_vertices", ref.ENRICH_VERTICES),
    ("vertices_missing_attributes", ref.VERTICES_MISSING_ATTRIBUTES),
    ("induced_subgraph", ref.INDUCED_SUBGRAPH),
    ("minmax_weights", ref.MINMAX_WEIGHTS),
    ("rectify_weights", ref.RECTIFY_WEIGHTS),
    ("weight_box_stats", ref.WEIGHT_BOX_STATS),
    ("weight_histogram", ref.WEIGHT_HISTOGRAM),
    ("vertex_layer", ref.VERTEX_LAYER),
    ("edge_layer", ref.EDGE_LAYER),
    ("edges_to_map_tables", ref.EDGES_TO_MAP_TABLES),
    ("scan_adjacency", ref.SCAN_ADJACENCY),
    ("bfs_distances", ref.BFS_DISTANCES),
    ("all_pairs_separation", ref.ALL_PAIRS_SEPARATION),
    ("separation_histogram", ref.SEPARATION_HISTOGRAM),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    df = getattr(tables, name)(spark, d)
    assert_same(df, duck(d), sql)
