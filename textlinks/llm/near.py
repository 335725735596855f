"""Near duplicates: documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.functions.components import least_reachable
from textlinks.functions.staging import staged
from textlinks.llm.windows import BYTE_CODES, Hasher, find_words, mix, slices

SHINGLE_WORDS = 5
# Least similarity of linked documents, in percent.
SIMILAR = 80
# Sketch coordinates, as bands times rows. Two sets of similarity 0.8 miss each
# other in all bands with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
SIZE = BANDS * ROWS
# Sets compared with each other at once.
BLOCK_SETS = 1024
# Sets of a band up to which its pairs are simply listed.
FEW_SETS = 8

EMPTY = np.uint64(2**64 - 1)
FOLDED = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of concatenated texts, and the text of each.

    ASCII capitals count as small. A text with fewer words than a shingle has
    one shingle, all its words.
    """
    found = find_words(data, ends, FOLDED)
    last = found.text_ends
    first = np.concatenate([[0], last[:-1]])
    count = np.where(last > first, np.maximum(last - first - words + 1, 1), 0)
    text = np.repeat(np.arange(len(ends)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    hasher = Hasher(len(found.code))
    shingle = hasher.stretch(hasher.prefix(found.code), start, np.minimum(start + words, last[text]))
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], text[new]


def sketch(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``SIZE`` coordinates per text.

    In each round every shingle falls into one bin by hash, and a bin keeps
    its least value; values of earlier rounds are less than those of later
    ones. After ``SIZE`` rounds, each further round serves one bin alone, so
    every bin fills. A text leaves once its bins are full, mostly after one
    to three rounds. Coordinates of two texts agree as often as their sets
    overlap, with a variance no greater than that of separate hashes.
    """
    out = np.full(texts * SIZE, EMPTY)
    for turn in range(2 * SIZE):
        if not len(text):
            break
        value = mix(shingle + np.uint64(turn * 0x632BE59BD9B4E019 % 2**64))
        place = value >> np.uint64(57) if turn < SIZE else np.uint64(turn - SIZE)
        value = (value & np.uint64(2**56 - 1)) | np.uint64(turn << 56)
        np.minimum.at(out, text * SIZE + place.astype(np.int64), value)
        full = (out.reshape(texts, SIZE) != EMPTY).all(axis=1)
        left = ~full[text]
        shingle, text = shingle[left], text[left]
    return out.reshape(texts, SIZE)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (set_a, set_b) and its band keys."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), data, ends in slices(batches, ("doc_id",)):
            shingle, text = shingle_sets(data, ends, words)
            n = len(ends)
            size = np.bincount(text, minlength=n)
            marks = []
            for salt in (1, 2):
                mark = np.zeros(n, np.uint64)
                np.add.at(mark, text, mix(shingle ^ np.uint64(salt)))
                marks.append(pa.array(mark.view(np.int64)))
            rows = sketch(shingle, text, n)[size > 0].reshape(-1, BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None, :]
            for r in range(ROWS):
                key = mix(key ^ rows[:, :, r])
            ends_of = np.cumsum(np.concatenate([[0], (size > 0) * BANDS]), dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends_of), pa.array(key.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(size), *marks, bands], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(make, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """id and shingles (sorted hashes) of each document."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), data, ends in slices(batches, ("doc_id",)):
            shingle, text = shingle_sets(data, ends, words)
            ends_of = np.searchsorted(text, np.arange(len(ends) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends_of), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, sets], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(make, "id long, shingles array<long>")


def similar(size_a, size_b, both=None):
    """Whether two sets are similar enough, or can be by their sizes alone."""
    both = F.least(size_a, size_b) if both is None else both
    return 100 * both >= SIMILAR * (size_a + size_b - both)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    both = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return pairs.join(left, "a").join(right, "b").where(similar(F.size("set_of_a"), F.size("set_of_b"), both)).select("a", "b")


def links_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs of one block pair that lie in different components so far."""
    sizes, component = rows["size"].to_numpy(), rows["component"].to_numpy()
    member = np.repeat(np.arange(len(rows)), sizes)
    half = np.concatenate(rows["shingles"].to_numpy())
    # Sets are sorted, so hashes of one set with equal halves are neighbours.
    merged = np.bincount(member[1:][(half[1:] == half[:-1]) & (member[1:] == member[:-1])], minlength=len(rows))
    value, column, count = np.unique(half, return_inverse=True, return_counts=True)
    shared = count > 1
    column, member = (np.cumsum(shared) - 1)[column[shared[column]]], member[shared[column]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = (column >= start) & (column < start + 4096)
        table = np.zeros((len(rows), 4096), np.float32)
        table[member[here], column[here] - start] = 1
        common += table @ table.T
    # As many common hashes as may have been merged with others are added.
    common += np.minimum(merged[:, None], merged[None, :])
    close = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)
    a, b = np.nonzero(np.triu(close & (component[:, None] != component[None, :]), 1))
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def remaining_links(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that still meet in a band.

    Every set is compared with all others of its band. Most bands have only a
    few sets, whose pairs are listed, each once for all bands. The sets of
    others meet in pairs of blocks of bounded size, and only links leave a
    block. Sets are compared there by the upper half of each hash. What is
    found either way is confirmed on full sets.
    """
    known = components.select(F.col("vertex").alias("id"), "component")
    now = members.select("band", "id", "size").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    now = staged(now, "band-components")
    open_bands = now.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("long")
    open_bands = staged(open_bands.where("least < most").select("band", "n", blocks.alias("blocks")), "open-bands")
    few = now.join(open_bands.where(F.col("n") <= FEW_SETS), "band").groupBy("band").agg(F.collect_list(F.struct("id", "size", "component")).alias("sets"))
    pairs = few.select("sets", F.explode("sets").alias("a")).select("a", F.explode("sets").alias("b"))
    pairs = pairs.where("a.id < b.id and a.component != b.component").where(similar(F.col("a.size"), F.col("b.size")))
    placed = (
        now.join(open_bands.where(F.col("n") > FEW_SETS), "band")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component")
    )
    short = sets.select("id", F.size("shingles").alias("size"), F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("shingles"))
    found = placed.join(short, "id").groupBy("band", "low", "high").applyInPandas(links_in_block, "a long, b long")
    found = found.unionByName(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    return confirmed(staged(found.distinct(), "late-pairs"), sets)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents connected by near-equal texts.

    Documents are linked if their sets of word shingles have a similarity of
    0.8 or more. Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the least doc_id it is connected to, itself included) and
    kept (whether it is that document).

    Equal sets are first merged, so copies cost nothing further. Each band
    then links its sets to one of them, drawn by hash, which connects most of
    a group without forming its pairs. Where components still meet in a band,
    all sets of the band are compared in blocks.

    A document without words, or with a null text, is linked with nothing.
    Rows that repeat a doc_id are one document. Rows with a null doc_id and
    other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketched = staged(sketches(docs, shingle_words), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    classes = staged(classes, "distinct-sets")
    banded = classes.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    centre = F.min(F.struct(F.xxhash64("id", "band"), "id", "size")).alias("centre")
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), centre).where("n > 1")
    members = staged(banded.join(staged(shared.select("band", "centre.*").toDF("band", "draw", "centre", "centre_size"), "bands"), "band"), "members")
    needed = members.select(F.col("id").alias("needed")).distinct()
    texts = docs.join(needed, docs["doc_id"] == F.col("needed"), "left_semi")
    sets = staged(full_sets(texts, shingle_words).dropDuplicates(["id"]), "shingle-sets")
    stars = members.where(F.col("id") != F.col("centre")).where(similar(F.col("size"), F.col("centre_size")))
    stars = stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = staged(confirmed(staged(stars, "star-pairs"), sets), "star-links")
    late = staged(remaining_links(members, least_reachable(links), sets), "late-links")
    components = least_reachable(links.unionByName(late))
    merged = classes.join(components, F.col("id") == F.col("vertex"), "left").select(*same, F.coalesce("component", "id").alias("component"))
    own = F.coalesce("component", "doc_id")
    return sketched.join(staged(merged, "set-components"), same, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    The least doc_id of a group stays; a null one counts as the greatest. Rows
    are compared under keys of their own, so ids may be null, or shared by
    different texts. Of texts without words, one stays for each doc_id, and
    all that have none.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    # Keys depend on how the rows are split, so they are fixed once.
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed-documents")
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), **options)
    groups = found.select(F.col("doc_id").alias("key"), "n_shingles", "component_id").join(keyed.select("key", F.col("row.doc_id").alias("doc_id")), "key")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    group = [F.when(~by_id, F.col("component_id")).alias("component"), F.when(by_id, F.col("doc_id")).alias("wordless")]
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    kept = groups.groupBy(*group).agg(least.alias("least")).select(F.col("least.key").alias("key"))
    return keyed.join(staged(kept, "kept-keys"), "key", "left_semi").select("row.*")
