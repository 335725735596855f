"""Whitening of embeddings by shifted Cholesky QR over distributed Gram passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged

# Entries become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# The first pass is shifted, the second and third bring rounding errors down.
PASSES = 3
ROWS_AT_ONCE = 4096


class Whitening(NamedTuple):
    """A fitted transform: rows fitted, column sums, axes, eigenvalues, their shares, and the error left."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_entries(vectors: DataFrame, column: str, *keep: str) -> DataFrame:
    """``keep`` and x, the entries as whole numbers, of the usable vectors.

    Null vectors, and those with null or non-finite entries, are left out; so
    are vectors whose length is not the most common one (the longest on ties).
    """
    entry = lambda c: c.cast("double")
    odd = lambda c: c.isNull() | F.isnan(entry(c)) | (F.abs(entry(c)) == float("inf"))
    usable = vectors.where(F.col(column).isNotNull() & ~F.coalesce(F.exists(column, odd), F.lit(False)))
    lengths = usable.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length")))
    whole = F.transform(column, lambda c: F.floor(entry(c) * SCALE).cast("long") + OFFSET)
    return usable.where(F.size(column) == (lengths.first()[0] or 0)).select(*keep, whole.alias("x"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part["x"].flatten().to_numpy().reshape(part.num_rows, -1)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.zeros_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of a matrix made from each, added up row by row on the executors."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in blocks(batches):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total))})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "entries": [np.sum(np.stack(rows["entries"].to_list()), axis=0)]})

    schema = f"row int, entries array<{kind}>"
    found = fit.select("x").mapInArrow(make, schema).groupBy("row").applyInPandas(add, schema)
    return np.array([r["entries"] for r in sorted(found.collect(), key=lambda r: r["row"])])


def triangular_factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, shifted at first or where the Gram matrix is singular."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The principal axes of the distinct vectors x, or None if they do not vary.

    Rows are centred exactly (n * x - sums is a whole number) before they are
    multiplied. Each pass adds up the Gram matrix of the rows solved against
    all factors so far, and factors it. The product of the factors is R in
    rows = QR, whose singular values and vectors are those of the rows. Only
    sums and Gram matrices, of one row per dimension, reach the driver.
    """
    fit = staged(whole.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return None
    sums = summed(fit, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    if not len(sums):
        return None
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = (n * x - sums) / n
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows.T @ rows

    for turn in range(PASSES):
        factors.append(triangular_factor(summed(fit, gram, "double"), n, turn == 0))
    product = factors[0]
    for factor in factors[1:]:
        product = factor @ product
    _, scale, axes = np.linalg.svd(product)
    variances = scale**2 / n
    real = int(np.sum(scale > scale[0] * len(scale) * 1e-10))
    # A fixed sign: the entry of greatest size is positive.
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    axes, kept = axes[: min(components, real)], variances[: min(components, real)]
    scaled = lambda x: (n * x - sums) / n @ axes.T / np.sqrt(kept)
    mean = summed(fit, lambda x: scaled(x).sum(axis=0, keepdims=True), "double")[0] / n
    spread = summed(fit, lambda x: (scaled(x) - mean).T @ (scaled(x) - mean), "double") / n
    return Whitening(n, sums, axes, kept, kept / variances.sum(), float(np.abs(spread - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated coordinates of unit variance for each vector.

    Returns one row per usable vector and component (numbered from 1 by
    falling variance): the key, component, n (distinct vectors fitted),
    deviation (exact squared distance from the mean, times n squared; null
    beyond 64 bits), whitened, explained (the component's share of the total
    variance) and identity_error (how far the fitted vectors' covariance is
    from the identity). See ``whole_entries`` for the vectors left out.

    Copies of a vector count once in the fit, and each gets its rows. A null
    key is kept. Where vectors vary in fewer directions than ``components``,
    only those are returned, so equal vectors, or an empty table, give an
    empty result. Other columns are ignored.
    """
    whole = staged(whole_entries(vectors, column, key), "whole-vectors")
    model = fit_whitening(whole, components)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, {schema}"
    if model is None:
        return whole.sparkSession.createDataFrame([], schema)
    count = len(model.axes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches):
            apart = model.n * x - model.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 - 2.0**40
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            whitened = apart / model.n @ model.axes.T / np.sqrt(model.variances)
            columns = [
                part[key].take(pa.array(each)),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                np.full(len(each), model.n),
                deviation.take(pa.array(each)),
                whitened.reshape(-1),
                np.tile(model.explained, len(x)),
                np.full(len(each), model.identity_error),
            ]
            names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return whole.mapInArrow(apply, schema)
