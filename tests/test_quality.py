"""Line and record checks compared with the expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from textlinks.operators import corpus, quality
from textlinks.plans import expected_sql as ref
from textlinks.plans import tables

from .conftest import assert_same, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gazetteer_lines(spark, folder):
    d = tables_dir(folder)
    df = quality.validate_gazetteer_lines(tables.table(spark, d, "gazetteer_lines"))
    assert_same(df, duck(d), ref.VALIDATE_GAZETTEER_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_edges(spark, folder):
    d = tables_dir(folder)
    df = quality.validate_saved_edges(tables.table(spark, d, "saved_edges"), tables.attributes(spark, d))
    assert_same(df, duck(d), ref.VALIDATE_SAVED_EDGES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjacency_lines(spark, folder):
    d = tables_dir(folder)
    df = quality.validate_adjacency_lines(tables.table(spark, d, "adjacency_lines"))
    assert_same(df, duck(d), ref.VALIDATE_ADJACENCY_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wet_records(spark, folder):
    d = tables_dir(folder)
    df = corpus.validate_wet_records(tables.table(spark, d, "wet_records"))
    assert_same(df, duck(d), ref.VALIDATE_WET_RECORDS)


def test_quarantine_tables_are_written(spark):
    d = tables_dir("sf0.01")
    got = tables.validate_adjacency_lines(spark, d)
    assert got.count() == quality.validate_adjacency_lines(tables.table(spark, d, "adjacency_lines")).count()
