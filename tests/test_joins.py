"""Dictionary matches beyond the broadcast limit, and pairs of very large entity sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlinks.functions import joins
from textlinks.operators import entities, graph


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_dictionaries_shuffle_only_likely_matches(spark, no_broadcast):
    rows = spark.range(100_000).select(F.concat(F.lit("w"), "id").alias("entity"), "id")
    names = rows.where("id % 50 = 0").select("entity")
    likely = joins.likely_members(rows, "entity", names, 2000)
    assert likely.join(names, "entity", "left_semi").count() == 2000 and likely.count() < 8000
    assert sorted(r["id"] for r in entities.in_dictionary(rows, names).collect()) == list(range(0, 100_000, 50))
    empty = names.where("false")
    assert entities.in_dictionary(rows, empty).count() == 0 and entities.in_dictionary(rows.where("false"), names).count() == 0


def test_a_prepared_dictionary_finds_the_same_rows(spark, request):
    rows = spark.range(3000).select(F.when(F.col("id") > 0, F.concat(F.lit("w"), "id")).alias("entity"), "id")
    names = rows.where("id % 7 = 0").select("entity").union(spark.createDataFrame([("w7",), ("other",)], "entity string"))
    small = entities.dictionary_lookup(names)
    none = entities.dictionary_lookup(names.where("false"))
    request.getfixturevalue("no_broadcast")
    for found in [small, entities.dictionary_lookup(names)]:
        assert sorted(r["id"] for r in entities.in_dictionary(rows, found).collect()) == list(range(7, 3000, 7))
    assert entities.in_dictionary(rows, none).count() == 0


def test_matches_do_not_depend_on_the_broadcast_limit(spark, no_broadcast):
    pieces = spark.createDataFrame([("s", i, f"Alba, brel {i} x{i}") for i in range(50)], "segment string, piece_no long, text string")
    names = spark.createDataFrame([("alba",), ("x7",), ("x7",), ("none",), (None,)], "entity string")
    got = {tuple(r)[1:] for r in entities.match_dictionary(pieces, names).collect()}
    assert got == {*((i, "alba") for i in range(50)), (7, "x7")}


@pytest.mark.parametrize("value,size", [("-1", -1), ("10MB", 10 << 20), ("10485760b", 10 << 20), ("2g", 2 << 30), ("77", 77)])
def test_broadcast_limit(spark, no_broadcast, value, size):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
    assert joins.broadcast_limit(spark) == size


def test_pairs_of_a_large_set_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_ENTITIES", 10)
    names = [f"n{i:03d}" for i in range(95)]
    rows = [("a", names, 95), ("b", names, 95), ("c", names[:2], 2), ("d", names[:1], 1), ("e", [], 0)]
    sets = spark.createDataFrame(rows, "doc_key string, entities array<string>, n_entities int")
    got = {(r["src"], r["dst"]): r["doc_count"] for r in graph.cooccurrence_edges(sets).collect()}
    assert got == {(a, b): 2 + (b == "n001") for i, a in enumerate(names) for b in names[i + 1 :]}
    blocks = graph.set_blocks(sets.where("doc_key = 'a'"))
    assert blocks.count() == 55 and blocks.where("size(first) > 10 or size(second) > 10").count() == 0
    assert graph.document_entity_pairs(sets).count() == 2 * 95 * 94 // 2 + 1
