"""Saved graph outputs: edge files (``src,dst,weight``) and adjacency text.

Both are read back into DataFrames: edge lines into a simple undirected
weighted graph, adjacency lines into neighbour sets and directed edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates fields of an adjacency line.
ADJACENCY_SPACE = r"[ \t\r\n]+"


def scan_edges(lines: DataFrame) -> DataFrame:
    """Typed edges of headerless ``src,dst,weight`` lines: line_no, src, dst, weight.

    Fields are split at every comma, and further ones are ignored. ``weight``
    is NULL unless it is a whole number. Names stay as written.
    """
    fields = F.split("line", ",", -1)
    weight = F.get(fields, F.lit(2))
    return lines.select(
        "line_no",
        fields[0].alias("src"),
        F.get(fields, F.lit(1)).alias("dst"),
        F.when(weight.rlike(r"^[+-]?[0-9]+$"), weight.try_cast("long")).alias("weight"),
    )


def undirected_graph(edges: DataFrame) -> DataFrame:
    """Simple undirected weighted graph: one row per unordered pair.

    Rows with a NULL weight are ignored; the pair is stored as (lesser,
    greater) name; a repeated pair keeps the weight of its greatest
    ``line_id`` (a later line overwrites an earlier one). Names compare
    exactly and self-loops stay.
    """
    # The lesser name by code point comes first.
    pairs = edges.filter(F.col("weight").isNotNull()).select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        "weight",
        "line_id",
    )
    last = pairs.groupBy("src", "dst").agg(F.max_by(F.struct("weight", "line_id"), F.col("line_id")).alias("r"))
    return last.select("src", "dst", "r.weight", "r.line_id")


def graph_vertices(graph: DataFrame) -> DataFrame:
    """Distinct vertex names of an edge table (``src`` and ``dst``)."""
    return graph.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def adjacency_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split adjacency lines: ``fields`` (array, empty for a blank line)."""
    trimmed = F.regexp_replace(F.col(line), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return lines.select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ADJACENCY_SPACE, -1))
        .alias("fields"),
    )


def scan_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per vertex with a line: the sorted union of its neighbours."""
    fields = adjacency_fields(lines, line).filter(F.size("fields") > 0)
    pairs = fields.select(
        F.col("fields")[0].alias("src"),
        F.explode_outer(F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(1)))).alias("n"),
    )
    return pairs.groupBy("src").agg(F.sort_array(F.collect_set("n")).alias("neighbors"))


def adjacency_edges(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Directed edges (src, dst) and the vertices that have a line (src).

    Edges are distinct; a vertex with a line but no neighbours appears only in
    the second frame.
    """
    fields = adjacency_fields(lines, line).filter(F.size("fields") > 0)
    heads = fields.select(F.col("fields")[0].alias("src"), F.slice("fields", 2, F.size("fields")).alias("ns"))
    edges = heads.select("src", F.explode("ns").alias("dst")).distinct()
    with_line = heads.select("src").distinct()
    return edges, with_line


def write_edge_lines(edges: DataFrame, path: str) -> None:
    """Write ``src,dst,weight`` lines, no header or quoting, replacing old output."""
    lines = edges.select(F.concat_ws(",", "src", "dst", F.col("weight").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_adjacency_lines(adjacency: DataFrame, path: str) -> None:
    """Write ``vertex n1 n2 ...`` lines separated by single spaces, replacing old output."""
    lines = adjacency.select(F.concat_ws(" ", F.col("src"), F.col("neighbors")).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_written_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_adjacency_lines`: src, n_neighbors, line."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    parts = F.split(F.col("line"), " ", -1)
    return lines.select(parts[0].alias("src"), (F.size(parts) - 1).cast("int").alias("n_neighbors"), "line")
