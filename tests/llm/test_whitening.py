"""Whitening, against the covariance computed at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from textlinks.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


@pytest.fixture(scope="module")
def vectors() -> list[list[float] | None]:
    """Correlated vectors with copies, a constant entry, and unusable ones."""
    chance = np.random.default_rng(3)
    good = chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6)) + 2
    good[:, 4] = 0.25
    rows = good.astype(np.float32).tolist()
    return [*rows, *rows[:1] * 150, None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0], []]


def test_whitening_equals_direct_computation(spark, vectors):
    rows = [(i if i else None, v, 3, "x") for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x = np.floor(64 * np.array(vectors[:300], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    e, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    e, axes = e[::-1], axes[:, ::-1]
    assert len(got) == 450 * 5 and {r["component"] for r in got} == {1, 2, 3, 4, 5}
    whole = [int(s) for s in fit.sum(axis=0)]
    for r in got:
        i, k = r["vec_id"] or 0, r["component"] - 1
        own = x[i if i < 300 else 0]
        assert r["n"] == len(fit) and r["deviation"] == sum((len(fit) * int(a) - s) ** 2 for a, s in zip(own, whole))
        want = (own - fit.mean(axis=0)) @ axes[:, k] / math.sqrt(e[k])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-6)
        assert r["explained"] == pytest.approx(e[k] / e.sum(), rel=1e-6) and r["identity_error"] < 1e-6


def test_vectors_that_do_not_vary(spark):
    for rows in ([], [(1, [1.0, 2.0], 1, "x")] * 3, [(1, None, 1, "x")], [(1, [], 1, "x"), (2, [], 1, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
