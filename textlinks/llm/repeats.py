"""Passages that repeat across a corpus: shared steps of the substring operators.

Windows are units (words or bytes) of fixed number. Only windows that may
repeat, by a count-min sketch of their anchors, leave the scan of the texts.
Runs with equal content are then settled at once: all but the first repeat.
What is left to compare are first runs that share an anchor but differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged
from textlinks.llm.windows import BYTE_CODES, anchored_runs, find_words, mix, slices

# Rows of the sketch, and bounds of the cells in each. Beyond the upper bound
# the sketch fills up: more windows are then grouped than need be, none is lost.
ROWS = 2
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 26
BYTES_PER_CELL = 16
SKETCH_BLOCK = 1 << 16

RUNS = "doc_id long, start long, count int, anchor long, content long"


class Unit(NamedTuple):
    """What windows are made of, their length and that of the grams in them."""

    words: bool
    window: int
    gram: int

    def codes(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.words:
            return BYTE_CODES[data], ends
        found = find_words(data, ends)
        return found.code, found.text_ends


def cells_of(anchor: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(anchor + np.uint64(row + 1)) & np.uint64(cells - 1)).astype(np.int64)


def merge_sketches(parts: pd.DataFrame) -> pd.DataFrame:
    """Add the sketches of all partitions for one block of cells."""
    once, twice = np.zeros(SKETCH_BLOCK // 8, np.uint8), np.zeros(SKETCH_BLOCK // 8, np.uint8)
    for a, b in zip(parts["once"], parts["twice"]):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        twice |= b | (once & a)
        once |= a
    return pd.DataFrame({"block": parts["block"].iloc[:1], "twice": [twice.tobytes()]})


def repeated_cells(docs: DataFrame, unit: Unit) -> np.ndarray:
    """Bits of the count-min cells that were counted twice or more, row by row.

    Each partition counts its anchors, up to two, and the sketches are merged
    block by block. Of the result, at most ``ROWS * MOST_CELLS`` bits reach
    the driver.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (n_bytes // BYTES_PER_CELL).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, cells), np.uint8)
        for _, data, ends in slices(batches, ()):
            for *_, runs in anchored_runs(*unit.codes(data, ends), unit.window, unit.gram):
                for row in range(ROWS):
                    cell, n = np.unique(cells_of(runs.anchor, row, cells), return_counts=True)
                    counts[row, cell] = np.minimum(counts[row, cell] + np.minimum(n, 2), 2)
        for block, part in enumerate(counts.reshape(-1, SKETCH_BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": [block], "once": [np.packbits(part > 0).tobytes()], "twice": [np.packbits(part > 1).tobytes()]})

    # A sketch has a fixed size, so few large partitions are cheaper.
    wide = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    parts = wide.mapInArrow(count, "block long, once binary, twice binary")
    out = np.zeros((ROWS * cells // SKETCH_BLOCK, SKETCH_BLOCK // 8), np.uint8)
    for row in parts.groupBy("block").applyInPandas(merge_sketches, "block long, twice binary").toLocalIterator():
        out[row["block"]] = np.frombuffer(row["twice"], np.uint8)
    return out.reshape(ROWS, -1)


def repeated_runs(docs: DataFrame, unit: Unit, hashes: bool = False) -> DataFrame:
    """Runs of windows whose anchor is estimated to occur twice or more.

    ``hashes`` adds the hash of each window of the run. Rows: see ``RUNS``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, unit))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        cells = bits.shape[1] * 8
        for (ids,), data, ends in slices(batches, ("doc_id",)):
            codes, text_ends = unit.codes(data, ends)
            first = np.concatenate([[0], text_ends[:-1]])
            for offset, prefix, hasher, runs in anchored_runs(codes, text_ends, unit.window, unit.gram):
                again = np.ones(len(runs.start), bool)
                for row in range(ROWS):
                    cell = cells_of(runs.anchor, row, cells)
                    again &= (bits[row, cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
                start, count, anchor, content = (x[again] for x in runs)
                text = np.searchsorted(text_ends, start + offset, side="right")
                columns = {
                    "doc_id": ids.take(pa.array(text)),
                    "start": pa.array(start + offset - first[text]),
                    "count": pa.array(count.astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                }
                if hashes:
                    columns["windows"] = window_hashes(prefix, hasher, start, count, unit.window)
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(find, RUNS + ", windows array<long>" * hashes)


def window_hashes(prefix: np.ndarray, hasher, start: np.ndarray, count: np.ndarray, window: int) -> pa.ListArray:
    """Hashes of all windows of each run."""
    ends = np.cumsum(np.append(0, count))
    each = np.repeat(start - ends[:-1], count) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hasher.stretch(prefix, each, each + window).view(np.int64)))


def span(window: int):
    """The units that a run's windows cover, as columns doc_id, low and high."""
    return ["doc_id", F.col("start").alias("low"), (F.col("start") + F.col("count") + window - 1).alias("high")]


def spans_by_hash(windows: DataFrame, place: list[str], window: int) -> DataFrame:
    """Spans of windows that also start at a lesser place, windows grouped by hash.

    ``windows`` has doc_id, start, anchor and windows (hashes) per run;
    ``place`` names the columns that order the starts.
    """
    each = windows.select("doc_id", "anchor", "start", F.posexplode("windows").alias("i", "hash"))
    each = each.select("doc_id", "anchor", "hash", (F.col("start") + F.col("i")).alias("start"))
    here = F.struct(*place)
    least = each.groupBy("anchor", "hash").agg(F.min(here).alias("least"), F.count("*").alias("n")).where("n > 1")
    found = each.join(staged(least, "repeated-windows"), ["anchor", "hash"]).where(here > F.col("least"))
    return found.select("doc_id", F.col("start").alias("low"), (F.col("start") + window).alias("high"))


def without_spans(docs: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """What is left of each text once the spans are removed.

    Returns doc_id, n_units, n_removed, n_spans (maximal removed runs), kept
    (bytes, words joined by one space) and kept_sha256, one row per row of
    ``docs``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, lows, highs), data, ends in slices(batches, ("doc_id", "low", "high")):
            rows = []
            starts = np.concatenate([[0], ends[:-1]])
            for a, b, low, high in zip(starts, ends, lows, highs):
                text = data[a:b]
                words = text.tobytes().split() if unit.words else None
                n = len(words) if unit.words else len(text)
                edge = np.zeros(n + 1, np.int64)
                if low.is_valid:
                    np.add.at(edge, low.values.to_numpy(), 1)
                    np.add.at(edge, high.values.to_numpy(), -1)
                gone = np.cumsum(edge)[:n] > 0
                left = b" ".join([w for w, g in zip(words, gone) if not g]) if unit.words else text[~gone].tobytes()
                begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((n, int(gone.sum()), begins, left, hashlib.sha256(left).hexdigest()))
            names = ["n_units", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows))], ["doc_id", *names])

    each = F.sort_array(F.collect_list(F.struct("low", "high")))
    gathered = spans.groupBy("doc_id").agg(each.alias("spans")).select(F.col("doc_id").alias("id"), F.col("spans.low").alias("low"), F.col("spans.high").alias("high"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(gathered.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left").drop("id")
    return texts.mapInArrow(cut, "doc_id long, n_units long, n_removed long, n_spans long, kept binary, kept_sha256 string")
