"""Spelling variants: words one letter apart, found on bit sets over the vocabulary."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged

# Letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8 bytes.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
# A byte that surely parts words, where long texts are cut.
GAP = re.compile(rb"[\x00-@\[-`{-\x7f]")
TEXT_BYTES = 1 << 20
MOST_COUNTED = 1 << 18

LEAST_LETTERS, LEAST_COUNT = 6, 5
# How much more common a word must be than its variant.
AHEAD = 5
# Words indexed together, and queries that run side by side.
INDEX_WORDS, QUERIES = 4096, 512


def stretches(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte that end between words."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + TEXT_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: how often each run of letters occurs, A-Z as small letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                for part in stretches(text.as_py() or b""):
                    found.update(LETTERS.findall(part.lower()))
                if len(found) > MOST_COUNTED:
                    yield flush()
                    found.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def half_keys(words: DataFrame) -> DataFrame:
    """Rows that bring near words together: word, n, front, short and half.

    Words one letter apart share their first or their last half, counted on
    the shorter one. So each word is listed under both halves, once as the
    shorter (or equal) and once as the longer word.
    """
    size = F.length("word")
    short = F.explode(F.array(size, size - 1)).alias("short")
    listed = words.select("word", "n", short).withColumn("front", F.explode(F.array(F.lit(True), F.lit(False))))
    half = (F.col("short") / 2).cast("int")
    return listed.withColumn("half", F.when(F.col("front"), F.substr("word", F.lit(1), half)).otherwise(F.substr("word", F.length("word") - half + 1, half)))


def letter_sets(letters: np.ndarray, sizes: np.ndarray, codes: int) -> np.ndarray:
    """Bit sets by position and letter: the words that have this letter there."""
    words, width = letters.shape
    out = np.zeros((width, codes, -(-words // 64) * 64), np.uint8)
    row, place = np.nonzero(np.arange(width)[None, :] < sizes[:, None])
    out[place, letters[row, place], row] = 1
    return np.packbits(out, axis=2, bitorder="little").view(np.uint64)


def pack(chosen: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(chosen) // 64) * 64, np.uint8)
    padded[: len(chosen)] = chosen
    return np.packbits(padded, bitorder="little").view(np.uint64)


def near_sets(queries: np.ndarray, sets: np.ndarray, equal: np.ndarray, longer: np.ndarray, shorter: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """For queries of one length, the words one letter apart, and those that share the first ``half`` letters.

    Sets of words without an error and with one are carried along the query
    together. An error replaces a letter, or moves the rest of the word one
    position on (it has a letter more) or back (it has one less).
    """
    exact = np.full((len(queries), sets.shape[2]), ~np.uint64(0))
    replaced, more, less = (np.zeros_like(exact) for _ in range(3))
    front = exact
    for i in range(queries.shape[1]):
        here = sets[i, queries[:, i]]
        replaced = (replaced & here) | (exact & ~here)
        more = (more | exact) & sets[i + 1, queries[:, i]] if i + 1 < len(sets) else np.zeros_like(more)
        less = (less & sets[i - 1, queries[:, i]]) | exact if i else exact
        exact = exact & here
        if i + 1 == half:
            front = exact
    return (replaced & equal) | ((more | exact) & longer) | (less & shorter), front


def nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a group: how many others are near, and the most common one."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, short, front = rows["word"].to_list(), int(rows["short"].iloc[0]), bool(rows["front"].iloc[0])
    sizes = rows["word"].str.len().to_numpy()
    points = np.frombuffer("".join(w.ljust(short + 1, "\0") for w in words).encode("utf-32-le"), np.uint32)
    used, letters = np.unique(points, return_inverse=True)
    letters = letters.reshape(len(words), short + 1)
    sets = letter_sets(letters, sizes, len(used))
    block = rows["block"].to_numpy()
    apart = rows["low"].iloc[0] != rows["high"].iloc[0]
    none, out = np.zeros(sets.shape[2], np.uint64), []
    for size in (short, short + 1):
        for own in np.unique(block):
            asked = np.flatnonzero((sizes == size) & (block == own))
            # Two blocks are compared with each other here, not within themselves.
            allowed = block != own if apart else np.ones(len(words), bool)
            equal, longer = (pack(allowed & (sizes == s)) if size == short else none for s in (short, short + 1))
            shorter = pack(allowed & (sizes == short)) if size > short else none
            for start in range(0, len(asked), QUERIES):
                some = asked[start : start + QUERIES]
                near, same_front = near_sets(letters[some, :size], sets, equal, longer, shorter, short // 2)
                # Words that share both halves are counted under the first.
                near &= same_front if front else ~same_front
                count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
                hit = np.flatnonzero(count)
                # Words lie in falling order, so the first bit is the most common.
                place = (near[hit] != 0).argmax(axis=1)
                bits = near[hit, place]
                first = place * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                out.append(pd.DataFrame({"word": rows["word"].to_numpy()[some[hit]], "n_near": count[hit], "best": rows["word"].to_numpy()[first], "best_n": rows["n"].to_numpy()[first]}))
    return pd.concat(out, ignore_index=True)


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and the most common near word (best, best_n), for words that have any.

    Words that share a half are gathered in groups of bounded size. A half that
    very many words share is cut into blocks, which meet in pairs.
    """
    keyed = half_keys(words)
    same = ["front", "short", "part"]
    parts = F.greatest(F.lit(1), F.ceil(F.col("listed") / INDEX_WORDS))
    lengths = words.groupBy(F.length("word").alias("size")).count()
    listed = lengths.select(F.explode(F.array("size", F.col("size") - 1)).alias("short"), "count").groupBy("short").agg(F.sum("count").alias("listed"))
    keyed = staged(keyed.join(staged(listed, "lengths"), "short").withColumn("part", F.pmod(F.xxhash64("half"), parts)).drop("listed"), "halves")
    full = keyed.groupBy(*same).agg(F.ceil(F.count("*") / (2 * INDEX_WORDS)).alias("blocks"))
    placed = keyed.join(staged(full, "groups"), same).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("word", "n", *same, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = placed.groupBy(*same, "low", "high").applyInPandas(nearest, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct(-F.col("best_n"), "best", "best_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.best", "best.best_n")


def roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of each chain of forms; the distance followed doubles each round.

    Each form is more common than its word, so chains end.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = staged(moved, "roots")
        steps = moved.drop("moved")
        if not moved.where("moved").head(1):
            return steps


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ahead: int = AHEAD) -> DataFrame:
    """The vocabulary of all texts, each word with the word that it misspells.

    Words are runs of letters (A-Z, a-z, U+00C0 to U+00FF), A-Z lower-cased,
    of at least ``least_letters`` letters that occur ``least_count`` times or
    more. Words are near if one letter more, less or replaced parts them. A
    word's form is the near word that occurs most (the least on ties), if it
    does so ``ahead`` times as often; its root is what following forms ends at.

    Returns one row per word: word, form (or null), root, n (occurrences),
    n_near and form_n. Null and empty texts have no words, repeated rows count
    each, other columns are ignored, and an empty table gives an empty result.
    ``least_letters`` has to be 3 or more, so that halves are not empty.
    """
    words = staged(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    near = staged(near_words(words), "near-words")
    known = words.join(near, "word", "left")
    leads = F.col("best_n") >= ahead * F.col("n")
    known = known.select("word", F.when(leads, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best_n")).alias("form_n"))
    known = staged(known, "known-words")
    ends = roots(known.where("form is not null"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
