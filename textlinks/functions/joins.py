"""Lookup sides of joins, whose size Spark should know when it plans."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged

# A Bloom filter is a table of 64-bit words; a value sets 4 bits of one word.
# At the most it has 2**20 words, which take up 8 MB when broadcast.
VALUES_PER_WORD, MOST_WORDS, BITS = 4, 1 << 20, 4
UNITS = {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40}


def small_side(df: DataFrame) -> DataFrame:
    """``df`` written out and read back, so that joins are planned by its bytes.

    Spark broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``, and
    shuffles both sides beyond it.
    """
    return staged(df, "lookup")


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes below which Spark broadcasts one side of a join by itself; -1 if it never does."""
    number, unit = re.fullmatch(r"(-?\d+)([bkmgt]?)b?", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()).groups()
    return int(number) << UNITS[unit]


def bloom_place(value: Column, words: int) -> tuple[Column, Column]:
    """The word of a value in a Bloom filter, and the bits it sets there."""
    drawn = F.xxhash64(value)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int"))
    bits = bit(0)
    for i in range(1, BITS):
        bits = bits.bitwiseOR(bit(i))
    return F.pmod(F.shiftright(drawn, 6 * BITS), F.lit(words)), bits


def one_row_lookup(entries: DataFrame, content: Column, places: int) -> DataFrame:
    """One row with the array ``_lookup``: for each ``_place`` below ``places``, ``content`` of its entries.

    One row is broadcast as it is. As a hash table, a few rows take up a whole
    page of the driver's memory (often 32 MB) in each query, which adds up where
    a stream looks things up in every batch.
    """
    every = entries.sparkSession.range(0, places, 1, 1).select(F.col("id").cast("int").alias("_place"))
    filled = entries.unionByName(every, allowMissingColumns=True).groupBy("_place").agg(content.alias("_content"))
    return filled.agg(F.sort_array(F.collect_list(F.struct("_place", "_content")))["_content"].alias("_lookup"))


def member_lookup(values: DataFrame, column: str, count: int) -> Callable[[DataFrame], DataFrame]:
    """Keeps the rows of a table whose ``column`` is among the ``count`` values of the same name.

    The values are prepared once, for any number of tables, and broadcast for each.
    """
    places = max(1, count)
    place = F.pmod(F.xxhash64(column), F.lit(places)).cast("int")
    lookup = staged(one_row_lookup(values.select(place.alias("_place"), column), F.collect_list(column), places), "lookup")
    found = F.array_contains(F.get("_lookup", place), F.col(column))
    return lambda rows: rows.crossJoin(F.broadcast(lookup)).where(found).select(*rows.columns)


def likely_members(rows: DataFrame, column: str, values: DataFrame, count: int) -> DataFrame:
    """Rows whose ``column`` is probably among the ``count`` values of the same name.

    None of the others is certain to go, and no member is lost. The filter is
    broadcast, as its size is bounded: past some four million values it lets
    more rows pass.
    """
    words = min(MOST_WORDS, count // VALUES_PER_WORD + 1)
    word, bits = bloom_place(F.col(column), words)
    word = word.cast("int")
    lookup = one_row_lookup(values.select(word.alias("_place"), bits.alias("_bits")), F.coalesce(F.bit_or("_bits"), F.lit(0)), words)
    found = F.get("_lookup", word).bitwiseAND(bits) == bits
    return rows.crossJoin(F.broadcast(lookup)).where(found).select(*rows.columns)
