"""Map preparation: attributes, subgraphs, weight transforms and summaries.

Global statistics (minimum, maximum, quartiles, whiskers) are one-row
aggregates read back as numbers and used as literals in the next pass, so
every edge is processed where it lies. Quartiles are exact (linear
interpolation at p(n-1)): values are counted, the counts are sorted in ranges,
and only the ranges that hold a quartile are looked into.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.staging import staged
from ..sources.saved import graph_vertices

DEFAULT_THRESHOLD = 0.25
DEFAULT_FLOOR = 0.001
DEFAULT_POPULATION = 500_000
MAX_BINS = 50


def enrich_vertices(graph: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every vertex with lat, lng and population; NULLs when the name is unknown."""
    attrs = small_side(attributes.select(F.col("city").alias("vertex"), "lat", "lng", "population"))
    return graph_vertices(graph).join(attrs, "vertex", "left")


def vertices_missing_attributes(graph: DataFrame, attributes: DataFrame) -> DataFrame:
    """Vertices with no gazetteer entry and the number of edges touching them."""
    attrs = small_side(attributes.select(F.col("city").alias("vertex")))
    ends = graph.select(F.array_distinct(F.array("src", "dst")).alias("ends"))
    touched = ends.select(F.explode("ends").alias("vertex"))
    missing = touched.join(attrs, "vertex", "left_anti")
    return missing.groupBy("vertex").agg(F.count(F.lit(1)).alias("edges"))


def kept_vertices(enriched: DataFrame, threshold: int = DEFAULT_POPULATION) -> DataFrame:
    """Vertices kept by the population rule: unknown or at least ``threshold``."""
    keep = F.col("population").isNull() | (F.col("population") >= F.lit(threshold))
    return enriched.filter(keep)


def induced_subgraph(graph: DataFrame, enriched: DataFrame, threshold: int = DEFAULT_POPULATION) -> DataFrame:
    """Kept vertices with their population and degree among kept vertices."""
    kept = kept_vertices(enriched, threshold).select("vertex", "population")
    names = kept.select("vertex")
    inner = (
        graph.filter(F.col("src") != F.col("dst"))
        .join(names.withColumnRenamed("vertex", "src"), "src", "left_semi")
        .join(names.withColumnRenamed("vertex", "dst"), "dst", "left_semi")
    )
    ends = inner.select(F.col("src").alias("vertex")).unionByName(inner.select(F.col("dst").alias("vertex")))
    degree = ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))
    return kept.join(degree, "vertex", "left").select(
        "vertex", "population", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def minmax_weights(graph: DataFrame) -> DataFrame:
    """Weights rescaled to [0, 1] by the global minimum and maximum (NULL if equal)."""
    lo, hi = graph.agg(F.min("weight"), F.max("weight")).first()
    if lo is None or hi is None or lo == hi:
        scaled = F.lit(None).cast("double")
    else:
        scaled = (F.col("weight") - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
    return graph.select("src", "dst", "weight", scaled.alias("scaled"))


def rectify_weights(
    scaled: DataFrame, threshold: float = DEFAULT_THRESHOLD, floor: float = DEFAULT_FLOOR
) -> DataFrame:
    """sqrt(scaled) when scaled > threshold, else sqrt(floor); NULL counts as not above."""
    above = F.coalesce(F.col("scaled") > F.lit(threshold), F.lit(False))
    value = F.when(above, F.col("scaled")).otherwise(F.lit(floor))
    return scaled.select("src", "dst", "weight", F.sqrt(value).alias("transformed"))


def quartiles(values: DataFrame, col: str) -> dict:
    """n, min, max and the three quartiles of one column, as Python numbers.

    The quartiles are exact, linearly interpolated at position p(n-1).
    """
    x = F.col(col)
    counts = values.where(x.isNotNull()).groupBy(x.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = staged(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row per range of values, at most as many as there are partitions.
    parts = ranges.groupBy("part").agg(F.sum("n").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    parts = parts.orderBy("part").collect()
    n = sum(p["n"] for p in parts)
    if not n:
        return {"n": 0, "min": None, "max": None, "q1": None, "median": None, "q3": None}
    positions = [share * (n - 1) for share in (0.25, 0.5, 0.75)]
    ranks = sorted({f(position) for position in positions for f in (math.floor, math.ceil)})
    wanted, before = [], 0
    for part in parts:
        wanted += [(rank, part["part"], rank - before) for rank in ranks if before <= rank < before + part["n"]]
        before += part["n"]
    upto = ranges.where(F.col("part").isin([part for _, part, _ in wanted])).withColumn(
        "upto", F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    )
    hit = [F.when((F.col("part") == part) & (F.col("upto") > place), F.col("value")) for _, part, place in wanted]
    row = upto.agg(*[F.min(value) for value in hit]).first()
    at = {rank: value for (rank, _, _), value in zip(wanted, row)}
    low, high = [at[math.floor(p)] for p in positions], [at[math.ceil(p)] for p in positions]
    q1, median, q3 = (a + (b - a) * (p - math.floor(p)) for a, b, p in zip(low, high, positions))
    return {"n": n, "min": parts[0]["min"], "max": parts[-1]["max"], "q1": q1, "median": median, "q3": q3}


def weight_box_stats(values: DataFrame, col: str = "transformed", stats: dict | None = None) -> DataFrame:
    """n, quartiles, whiskers at 1.5 IQR and outlier count of one column.

    ``stats`` are its :func:`quartiles`, if they are known.
    """
    spark = values.sparkSession
    st = stats or quartiles(values, col)
    schema = (
        "n long, q1 double, median double, q3 double, whisker_low double, whisker_high double, outliers long"
    )
    if not st["n"]:
        return spark.createDataFrame([(0, None, None, None, None, None, 0)], schema)
    iqr = st["q3"] - st["q1"]
    lo_fence, hi_fence = st["q1"] - 1.5 * iqr, st["q3"] + 1.5 * iqr
    x = F.col(col)
    wl, wh = values.agg(
        F.min(F.when(x >= F.lit(lo_fence), x)), F.max(F.when(x <= F.lit(hi_fence), x))
    ).first()
    outside = (x < F.lit(wl)) | (x > F.lit(wh))
    return values.agg(
        F.lit(st["n"]).cast("long").alias("n"),
        F.lit(st["q1"]).cast("double").alias("q1"),
        F.lit(st["median"]).cast("double").alias("median"),
        F.lit(st["q3"]).cast("double").alias("q3"),
        F.lit(wl).cast("double").alias("whisker_low"),
        F.lit(wh).cast("double").alias("whisker_high"),
        F.count_if(outside).cast("long").alias("outliers"),
    )


def histogram_edges(st: dict, bins: int | None = None) -> list[tuple[int, float, float]]:
    """(bin, lo, hi) of equal-width bins over [min, max] by the default bin rule."""
    n, vmin, vmax = st["n"], st["min"], st["max"]
    if not n:
        return []
    if n < 2 or vmax == vmin:
        b = 1
    elif bins is not None:
        b = bins
    else:
        h = 2 * (st["q3"] - st["q1"]) / n ** (1.0 / 3.0)
        b = math.floor(math.sqrt(n)) if h == 0 else math.ceil((vmax - vmin) / h)
        b = min(b, MAX_BINS)
    width = (vmax - vmin) / b
    return [(i, vmin + (i - 1) * width, vmax if i == b else vmin + i * width) for i in range(1, b + 1)]


def weight_histogram(
    values: DataFrame, col: str = "transformed", bins: int | None = None, stats: dict | None = None
) -> DataFrame:
    """Equal-width bin counts over [min, max], empty bins included.

    Without ``bins`` the Freedman-Diaconis width 2 IQR / n^(1/3) is used
    (sqrt(n) bins when the IQR is 0), capped at 50 bins; one bin when n < 2
    or all values are equal. Bins are [lo, hi) except the last, which
    includes the maximum. Each value finds its bin with a chain of
    comparisons against the (at most 50) lower edges, then one group-by.
    ``stats`` are the column's :func:`quartiles`, if they are known.
    """
    spark = values.sparkSession
    edges = histogram_edges(stats or quartiles(values, col), bins)
    schema = "bin int, lo double, hi double"
    table = spark.createDataFrame(edges, schema)
    if not edges:
        return table.withColumn("count", F.lit(0).cast("long"))
    x = F.col(col)
    which = F.lit(1)
    for i, lo, _ in edges[1:]:
        which = F.when(x >= F.lit(lo), F.lit(i)).otherwise(which)
    counts = values.filter(x.isNotNull()).groupBy(which.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # The bin table has at most MAX_BINS rows (or the requested count).
    return (
        F.broadcast(table)
        .join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def vertex_layer(enriched: DataFrame, threshold: int = DEFAULT_POPULATION) -> DataFrame:
    """Map vertices: position, marker size (population / 1000) and label flag."""
    keep = F.col("population").isNull() | (F.col("population") >= F.lit(threshold))
    return enriched.select(
        "vertex",
        "lng",
        "lat",
        (F.col("population").cast("double") / 1000.0).alias("size"),
        keep.alias("labelled"),
    )


def edge_layer(rectified: DataFrame, enriched: DataFrame) -> DataFrame:
    """Map edges: endpoint positions, colour value (raw weight), width (4 x transformed)."""
    pos = small_side(enriched.select("vertex", "lng", "lat"))
    s = pos.select(F.col("vertex").alias("src"), F.col("lng").alias("src_lng"), F.col("lat").alias("src_lat"))
    d = pos.select(F.col("vertex").alias("dst"), F.col("lng").alias("dst_lng"), F.col("lat").alias("dst_lat"))
    joined = rectified.join(s, "src", "left").join(d, "dst", "left")
    return joined.select(
        "src",
        "dst",
        "src_lng",
        "src_lat",
        "dst_lng",
        "dst_lat",
        F.col("weight").alias("color_value"),
        (F.col("transformed") * 4).alias("width"),
    )
