"""Language identification from averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Documents of each language in the training sample, about.
SAMPLE_DOCS = 500
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
GRAMS = (3, 4)
# Share of right answers that the rejection threshold may turn away.
REJECTED = 0.01
# Bytes handled at once; longer texts are read in overlapping blocks.
BLOCK = 1 << 20

# Bytes as letters: ASCII letters in lower case, others of UTF-8 unchanged, the
# rest blank.
LETTER = np.array([b | 32 if 64 < b & ~32 < 91 else b if b > 127 else 0 for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Languages, and for each subword bucket its share of each one's logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


def subwords(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of the grams at each byte of concatenated texts, block by block.

    A gram may start or end with a blank, which marks the edge of a word.
    Grams with a blank inside, or of two texts, get bucket 0.
    """
    for a in range(0, len(data), BLOCK):
        part = LETTER[data[a : a + BLOCK + max(GRAMS) - 1]]
        near = ends[(ends > a) & (ends < a + len(part))] - a
        for size in GRAMS:
            n = min(len(part) - size + 1, BLOCK)
            if n <= 0:
                continue
            code, whole = part[:n] + np.uint32(size), np.ones(n, bool)
            for k in range(1, size):
                code = (code * np.uint32(0x01000193)) ^ part[k : n + k]
                if k < size - 1:
                    whole &= part[k : n + k] != 0
                before = near - k
                whole[before[(before >= 0) & (before < n)]] = False
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield a, np.where(whole, (code >> np.uint32(17)) % np.uint32(BUCKETS - 1) + np.uint32(1), 0)


def logits(data: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """Logits of each text: the mean over its subwords, plus the bias."""
    totals = np.zeros((len(ends), len(model.languages) + 1))
    table = np.column_stack([model.weights, np.ones(BUCKETS)]).astype(np.float32)
    table[0] = 0
    for a, buckets in subwords(data, ends):
        first, last = np.searchsorted(ends, [a, a + len(buckets) - 1], side="right")
        cuts = np.concatenate([[0], ends[first:last] - a])
        # Texts without bytes end where the next one starts and have no sum.
        filled = np.flatnonzero(np.diff(np.append(cuts, len(buckets))))
        totals[first + filled] += np.add.reduceat(table[buckets], cuts[filled], axis=0)
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1) + model.bias


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def as_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(t) for t in encoded], dtype=np.int64)


def fit(texts: list[str], labels: list[str], seed: int = 0) -> Model:
    """Train on labelled texts by stochastic gradient descent.

    One text in five is set aside. On these the scores are calibrated, by one
    temperature, and the threshold is set that turns away the least certain
    right answers.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 0.0)
    target = np.array([languages.index(x) for x in labels])
    bags = []
    for text in texts:
        found = np.concatenate([b for _, b in subwords(*as_bytes([text]))] or [np.zeros(0, np.uint32)])
        bucket, count = np.unique(found[found > 0], return_counts=True)
        bags.append((bucket, count / max(1, count.sum())))
    chance = np.random.default_rng(seed)
    embedding = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = chance.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    aside = np.arange(len(texts)) % 5 == 4
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in chance.permutation(np.flatnonzero(~aside)):
            bucket, share = bags[i]
            hidden = share @ embedding[bucket]
            error = softmax(hidden @ output + bias)
            error[target[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Shares are small; the embedding of a subword moves by its own.
            embedding[bucket] -= rate * 20 * np.outer(share, back)
    weights = embedding @ output
    if not aside.any():
        return Model(languages, weights, bias, 0.0)
    raw = logits(*as_bytes([t for t, x in zip(texts, aside) if x]), Model(languages, weights, bias, 0.0))
    truth = np.arange(len(raw)), target[aside]
    loss = lambda heat: -np.log(softmax(raw * heat)[truth] + 1e-12).mean()
    heat = min(np.geomspace(0.1, 10, 41), key=loss)
    scores = softmax(raw * heat)
    right = scores.argmax(axis=1) == truth[1]
    threshold = float(np.quantile(scores.max(axis=1)[right], REJECTED)) if right.any() else 0.0
    return Model(languages, weights * heat, bias * heat, threshold)


def training_sample(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """About ``SAMPLE_DOCS`` whole texts of each language, or all if it has fewer.

    They are chosen by a hash of doc_id.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(draw < share[F.col("lang")]).select("lang", "text", "doc_id")
    rows = sorted(chosen.collect(), key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The most likely language of every whole text.

    Returns one row per row of ``docs``: doc_id, lang_pred, score (the
    calibrated probability) and accepted (whether it reaches the model's
    threshold). A text that is null or has no letter is ``und`` with score 0
    and not accepted. Repeated rows count each. Other columns are ignored; an
    empty table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].cast(pa.large_string()).fill_null("")
            _, offsets, values = text.buffers()
            ends = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(values or b"", np.uint8)[ends[0] : ends[-1]] if len(text) else np.zeros(0, np.uint8)
            scores = softmax(logits(data, ends[1:] - ends[0], model))
            best = scores.argmax(axis=1)
            names = pa.array([model.languages[i] for i in best], pa.string())
            columns = [batch["doc_id"], batch["lettered"], names, pa.array(scores.max(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), lettered.alias("lettered"), "text")
    found = rows.mapInArrow(predict, "doc_id long, lettered boolean, lang_pred string, score double")
    score = F.when(F.col("lettered"), F.col("score")).otherwise(0.0)
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (F.col("lettered") & (score >= model.threshold)).alias("accepted"),
    )
