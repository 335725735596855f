"""Approximate summaries for crawl-scale inputs, each one pass with bounded state.

* distinct hosts per entity: a DataSketches HLL sketch per entity
  (``hll_sketch_agg``); small counts stay exact because the sketch keeps
  individual coupons until it fills;
* quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries),
  which returns values of the data;
* most mentioned entities: repeated mentions are first removed exactly, in a
  shuffle that grows with the documents; the counts are bounded by the
  dictionary, and the top-k keeps only k rows per task;
* distinct documents: HyperLogLog++ over the document key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import DEFAULT_FRAGMENT, text_key, with_passing

DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
HLL_LG_K = 12


def approx_entity_distinct_hosts(mentions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hosts per entity from (doc_key, host, entity) mentions."""
    sk = F.hll_sketch_agg(F.col("host"), F.lit(lg_k))
    return mentions.groupBy("entity").agg(F.hll_sketch_estimate(sk).cast("double").alias("hosts_estimate"))


def approx_weight_quantiles(
    values: DataFrame, col: str = "transformed", probabilities=DEFAULT_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """One row per probability p with a data value near position p(n-1)."""
    ps = [float(p) for p in probabilities]
    q = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in ps]), accuracy)
    row = values.agg(q.alias("q"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def approx_top_entities(mentions: DataFrame, k: int = 50) -> DataFrame:
    """The k entities in the most documents, with their document counts.

    Counts are per-entity aggregates (state bounded by the dictionary), so
    they come out exact; ``orderBy(...).limit(k)`` keeps k rows per task.
    """
    per = mentions.select("doc_key", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("n"), "entity").limit(k)
    return top.select("entity", F.col("n").cast("double").alias("documents_estimate"))


def approx_distinct_documents(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT, rsd: float = 0.01) -> DataFrame:
    """Exact passing pieces and an estimate of their distinct texts."""
    passing = with_passing(pieces.select("text"), fragment).filter(F.col("passes"))
    return passing.agg(
        F.count(F.lit(1)).alias("passing"),
        F.approx_count_distinct(text_key(F.col("text")), rsd).cast("double").alias("documents_estimate"),
    )
