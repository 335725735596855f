"""Training sequences of power-of-two lengths, each from one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.llm.vocabulary import encode, load, vocabulary_path

LONGEST = 2048
END_OF_DOCUMENT = 1
# Tokens returned to Spark at once.
BATCH_TOKENS = 1 << 20
SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """``n`` as falling powers of two of at most ``longest``: its binary digits."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def power_of_two_sequences(docs: DataFrame, vocabulary: str | None = None, longest: int = LONGEST) -> DataFrame:
    """Cut each document's tokens into sequences of power-of-two length.

    Returns one row per sequence: sequence_id, doc_id, start (tokens of the
    document before it), length, doc_tokens and ids (little-endian unsigned
    32-bit). Sequences of one length form a bucket and batch together without
    padding, and none holds text of two documents. ``longest`` must be a power
    of two.

    A document ends with token 1, so a null or empty text gives one sequence
    of length 1. Repeated rows are packed each. Other columns are ignored; an
    empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(path)
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        rows, held = [], 0
        last, ids = None, None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                # Copies that a mix takes of a document follow each other.
                if text != last:
                    last, ids = text, np.append(encode(encoder, text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, len(ids), ids[start : start + length].tobytes()))
                    start += length
                held += start
                if held >= BATCH_TOKENS:
                    yield as_batch(rows, names)
                    rows, held = [], 0
        if rows:
            yield as_batch(rows, names)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SCHEMA)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, for batches of equal shape."""
    sequences.write.partitionBy("length").parquet(path)
