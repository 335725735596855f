"""Region outlines and point-in-polygon against a plain even-odd test."""

from __future__ import annotations

import json

import pytest

from textlinks.plans import tables

from .conftest import tables_dir


def inside_ring(x, y, ring):
    hit = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            hit = not hit
    return hit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assignment_matches_plain_test(spark, folder):
    d = tables_dir(folder)
    regions = {r.region_id: r for r in tables.scan_geojson(spark, d).collect()}
    got = {r.city: r.region_id for r in tables.vertex_region_assignment(spark, d).collect()}
    attrs = [r for r in tables.attributes(spark, d).collect() if r.lat is not None and r.lng is not None]
    assert len(got) == len(attrs)
    for a in attrs:
        found = sorted(
            rid
            for rid, reg in regions.items()
            for poly in reg.polygons
            if inside_ring(a.lng, a.lat, poly[0]) and not any(inside_ring(a.lng, a.lat, h) for h in poly[1:])
        )
        assert got[a.city] == (found[0] if found else None), a.city


def test_region_weights_sum_to_graph_weight(spark):
    d = tables_dir("sf0.01")
    total = sum(r.weight for r in tables.undirected_graph(spark, d).collect())
    assert sum(r.weight for r in tables.region_pair_weights(spark, d).collect()) == total
