"""What the crawl says about places, against SQL and plain computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from textlinks.operators import places
from textlinks.plans import expected_sql as ref
from textlinks.plans import tables

from .conftest import assert_same, duck, tables_dir

CASES = [
    ("emerging_links", ref.EMERGING_LINKS),
    ("resolve_repeated_names", ref.RESOLVE_REPEATED_NAMES),
    ("place_keywords", ref.PLACE_KEYWORDS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same(getattr(tables, name)(spark, d), duck(d), sql)


def test_home_regions_equal_a_plain_count(spark):
    d = tables_dir("odd")
    region = {r.city: (r.region_id, r.region_name) for r in tables.vertex_region_assignment(spark, d).collect() if r.region_id is not None}
    named = defaultdict(set)
    for r in tables.mentions(spark, d).collect():
        if r.entity in region:
            named[r.host, r.doc_key].add(region[r.entity])
    counts, documents = defaultdict(Counter), Counter(host for host, _ in named)
    for (host, _), found in named.items():
        counts[host].update(found)
    want = {}
    for host, each in counts.items():
        (number, name), n = min(each.items(), key=lambda item: (-item[1], item[0][0]))
        want[host] = (number, name, documents[host], n, n / documents[host])
    got = {r[0]: tuple(r[1:]) for r in tables.host_home_regions(spark, d).collect()}
    assert got == want and got


def test_surprise_is_what_least_squares_leaves(spark):
    d = tables_dir("sf0.01")
    at = {r.city: r for r in tables.attributes(spark, d).collect()}
    want, rows = {}, []
    for e in tables.cooccurrence_edges(spark, d).collect():
        a, b = at.get(e.src), at.get(e.dst)
        if not (a and b) or None in (a.lat, a.lng, b.lat, b.lng) or not ((a.population or 0) > 0 and (b.population or 0) > 0):
            continue
        p, q = ((math.radians(x.lat), math.radians(x.lng)) for x in (a, b))
        u, v = (np.array([math.cos(m) * math.cos(n), math.cos(m) * math.sin(n), math.sin(m)]) for m, n in (p, q))
        km = 6371 * math.atan2(float(np.linalg.norm(np.cross(u, v))), float(u @ v))
        if km >= 0.001:
            rows.append((e.src, e.dst, e.doc_count, km, math.log(a.population * b.population)))
    x = np.array([[1, r[4], math.log(r[3])] for r in rows])
    y = np.log([r[2] for r in rows])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    want = {r[:2]: (r[2], r[3], math.exp(f), z - f) for r, f, z in zip(rows, fitted, y)}
    got = {(r.src, r.dst): (r.doc_count, r.km, r.expected, r.surprise) for r in tables.unexpected_links(spark, d).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6) for k in want)


def test_slopes_of_regressors_with_one_signal():
    both = {"xx": 4.0, "yy": 1.0, "xy": 2.0, "xz": 8.0, "yz": 4.0}
    assert places.fit_plane(both) == (2.0, 0.0)
    assert places.fit_plane(dict.fromkeys(both)) == (0.0, 0.0)
