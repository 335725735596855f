"""Text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.staging import staged


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder, as line_no (from 1) and line.

    The files of a folder follow each other by path. Lines are marked where
    they are read; only the first mark and the size of each file block are put
    in order, so a file of any size is numbered in parallel.
    """
    marked = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mark"),
    )
    # Marks depend on how the files are split, so they are fixed once.
    marked = staged(marked, "lines")
    blocks = marked.groupBy("file", "block").agg(F.min("mark").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("mark") - F.col("first") + F.col("before") + 1
    return marked.join(starts, ["file", "block"]).select(number.alias("line_no"), "line")
