"""Exact duplicates: texts that are equal once white space is deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Runs merged into one in each round, as a power of two.
FAN_IN_BITS = 4


def digests(docs: DataFrame, *also: Column) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space), n_chars of the whole text, and ``also``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        *also,
    )


def merge_rounds(runs: int) -> int:
    """Rounds after which so many runs are one; at least one, as runs are not yet combined."""
    return max(1, -(-(runs - 1).bit_length() // FAN_IN_BITS))


def merge_runs(hashed: DataFrame) -> DataFrame:
    """One row per digest: keep_id and group_size.

    Every partition is a run. Sorting and combining it before the exchange
    leaves one row per digest, however many copies it holds. Each round then
    merges sixteen neighbouring runs, and again keeps one row per digest: the
    longest text, then the smallest id. Rounds go on until one run is left, so
    no task ever receives more than sixteen rows of one digest.
    """
    best, size = F.min("best").alias("best"), F.sum("size").alias("size")
    runs = hashed.select(
        "digest",
        F.spark_partition_id().alias("run"),
        F.struct((-F.col("n_chars")).alias("shortness"), "doc_id").alias("best"),
        F.lit(1).cast("long").alias("size"),
    )
    last = runs.agg(F.max("run")).first()[0] or 0
    for _ in range(merge_rounds(last + 1)):
        runs = runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)).groupBy("digest", "run").agg(best, size)
    return runs.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stands for each group of equal texts.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256. Of equal texts the longest stays, then the smallest doc_id.
    A null text counts as empty, so null, empty and blank texts form one
    group. A null doc_id sorts first. Rows that repeat a doc_id are counted
    each, and are all marked as kept if that doc_id stays. Other columns are
    ignored; an empty table gives an empty result.
    """
    hashed = staged(digests(docs), "digests")
    merged = staged(merge_runs(hashed), "merged-digests")
    return hashed.join(merged, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    It is the row that ``exact_duplicates`` names; if several rows of a text
    have that doc_id, the longest of them. Different texts may share an id.
    """
    merged = staged(merge_runs(staged(digests(docs), "digests")), "merged-digests").select(F.col("digest").alias("text_digest"), "keep_id")
    rows = digests(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    named = (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    found = rows.join(merged, named, "left_semi").groupBy("digest").agg(F.max_by("row", "n_chars").alias("row"))
    return found.select("row.*")
