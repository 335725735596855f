"""Repeated byte strings, found on a Burrows-Wheeler transform."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlinks.functions.staging import staged
from textlinks.llm.repeats import Unit, repeated_runs, span, spans_by_hash, without_spans
from textlinks.llm.windows import BYTE_CODES, Hasher, slices

STRING = Unit(words=False, window=100, gram=32)
# Runs transformed together, about 150 bytes each, and the most runs of one
# anchor that are. Beyond it their strings are grouped by hash.
GROUP_RUNS = 1024
MOST_RUNS = 32768
# A byte that UTF-8 does not use, between texts.
BETWEEN = 255


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` or more bytes that follow, cyclically."""
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.roll(data, -i)
    have = 8
    while True:
        order = np.argsort(key, kind="stable")
        if have >= depth:
            return order
        ranked = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        key = (rank << np.uint64(32)) | np.roll(rank, -have)
        have *= 2


def equal_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions, and for each the number of its interval of equal strings.

    Intervals of the transform start out as those of single bytes. Extending
    their strings backwards by one byte, breadth first, splits them: rows stay
    together if the rows they map to do. So common prefixes of length 1, 2, ...
    are found in turn, up to ``length``. Parted rows are put aside once they
    are many.
    """
    order = suffix_order(data, length)
    transform = np.roll(data, 1)[order]
    # Row of the string that follows the first byte of each row's string.
    after = np.argsort(transform, kind="stable").astype(np.int32)
    first = data[order]
    parted = np.ones(len(data), np.int32)
    parted[1:] = first[1:] != first[:-1]
    together = np.flatnonzero(parted == 0).astype(np.int32)
    above, below = after[together - 1], after[together]
    for _ in range(length - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        split = interval[above] != interval[below]
        parted[together[np.flatnonzero(split)]] = 1
        if 8 * np.count_nonzero(split) > len(split):
            together, above, below = together[~split], above[~split], below[~split]
    return order, np.cumsum(parted, dtype=np.int32)


def later_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of strings in one group of runs that start earlier in another run."""
    rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
    length, texts = STRING.window, rows["bytes"].to_list()
    data = np.frombuffer(b"".join(t + bytes([BETWEEN]) for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes + 1) - sizes - 1
    order, interval = equal_strings(data, length)
    starts = np.repeat(np.arange(len(texts)), sizes + 1)
    whole = np.arange(len(data)) <= (begin + sizes - length)[starts]
    order, interval = order[whole[order]], interval[whole[order]]
    # Texts are in the order of their places, so the least position is first.
    earliest = np.full(int(interval.max(initial=0)) + 1, len(data))
    np.minimum.at(earliest, interval, order)
    again = np.sort(order[order > earliest[interval]])
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > 1) | (starts[again[1:]] != starts[again[:-1]])
    low, high = again[new], again[np.append(new[1:], True)[: len(again)]]
    text = starts[low]
    place = rows["start"].to_numpy()[text] - begin[text]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[text], "low": low + place, "high": high + place + length})


def run_bytes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs with the bytes that their windows cover."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (found,), data, ends in slices(batches, ("runs",)):
            starts = np.concatenate([[0], ends[:-1]])
            sizes = np.diff(found.offsets.to_numpy())
            rows = pa.RecordBatch.from_struct_array(found.flatten())
            low = np.repeat(starts, sizes) + rows["start"].to_numpy()
            high = low + rows["count"].to_numpy() + STRING.window - 1
            text = data.tobytes()
            yield rows.append_column("bytes", pa.array([text[a:b] for a, b in zip(low, high)], pa.binary()))

    own = runs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct(*runs.columns)).alias("runs"))
    found = docs.select("doc_id", "text").join(own.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("runs", "text")
    return found.mapInArrow(read, T.StructType([*runs.schema, T.StructField("bytes", T.BinaryType())]))


def string_hashes(runs: DataFrame) -> DataFrame:
    """The runs with the hash of each of their strings."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for text in batch["bytes"].to_pylist():
                hasher = Hasher(len(text))
                hashes.append(hasher.grams(hasher.prefix(BYTE_CODES[np.frombuffer(text, np.uint8)]), STRING.window).view(np.int64))
            yield batch.drop_columns(["bytes"]).append_column("windows", pa.array(hashes, pa.list_(pa.int64())))

    rows = runs.select("doc_id", "start", "anchor", "bytes")
    return rows.mapInArrow(read, "doc_id long, start long, anchor long, windows array<long>")


def repeated_spans(docs: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Byte spans (doc_id, low, high) of strings that also start earlier."""
    runs = staged(repeated_runs(docs, STRING), "runs")
    same, place = ["anchor", "content"], F.struct("doc_id", "start")
    first = runs.groupBy(*same).agg(F.min(place).alias("first"), F.first("count").alias("count"))
    first = staged(first, "first-runs")
    later = runs.join(first.select(*same, "first"), same).where(place > F.col("first")).select(*span(STRING.window))
    # First runs can still share strings with others that have their anchor.
    shared = staged(first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared-anchors")
    open_runs = staged(first.join(shared, "anchor").select("first.*", "count", "anchor", "n"), "open-runs")
    texts = staged(run_bytes(docs, open_runs), "run-bytes")
    groups = -(-max(1, open_runs.count()) // GROUP_RUNS)
    grouped = texts.where(F.col("n") <= most_runs).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    by_transform = grouped.applyInPandas(later_copies, "doc_id long, low long, high long")
    by_hash = spans_by_hash(string_hashes(texts.where(F.col("n") > most_runs)), ["doc_id", "start"], STRING.window)
    return later.unionByName(by_transform).unionByName(by_hash)


def drop_repeated_strings(docs: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Texts without the strings of 100 bytes that occur before.

    A byte goes if a string of 100 bytes that covers it also starts earlier:
    in a document with a smaller doc_id, or earlier in its own. Overlaps
    count, strings end with their document, and all are judged on the input.
    Returns doc_id, n_units (bytes), n_removed, n_spans, kept (the bytes left)
    and kept_sha256, one row per row of ``docs``.

    A null text is empty. Rows that repeat a doc_id are one document and do
    not remove from each other. A null doc_id neither removes nor loses bytes.
    Other columns are ignored; an empty table gives an empty result.
    """
    return without_spans(docs, repeated_spans(docs.where("doc_id is not null"), most_runs), STRING)
