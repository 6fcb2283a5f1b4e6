"""Facility components and distance pairs against brute-force Python versions."""

from __future__ import annotations

import math
import os

import pytest

from gridledger.functions.values import EARTH_RADIUS_KM
from gridledger.operators import components, spatial
from gridledger.plans.data import FacilityData


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _brute_pairs(points, km):
    out = {}
    for i, a in points.items():
        for j, b in points.items():
            if i < j and _haversine(a, b) <= km:
                out[(i, j)] = _haversine(a, b)
    return out


def _pairs(df):
    return {(r["facility_id_a"], r["facility_id_b"]): r["distance_km"] for r in df.collect()}


def test_pairs_on_made_up_points(spark):
    # Made-up coordinates: a cluster, the antimeridian, high latitude, a null.
    pts = [(1, -33.80, 151.20), (2, -33.83, 151.22), (3, -33.80, 151.26), (4, -33.90, 151.20),
           (5, 10.0, 179.99), (6, 10.0, -179.99), (7, 80.0, 10.0), (8, 80.0, 10.2), (9, 80.0, 10.3),
           (10, None, 151.2), (11, -33.80, 151.20)]
    df = spark.createDataFrame(pts, "facility_id long, latitude double, longitude double")
    got = _pairs(spatial.nearby_facility_pairs(df))
    want = _brute_pairs({i: (a, b) for i, a, b in pts if a is not None}, 5.0)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)
    assert (5, 6) in got and (1, 11) in got and (7, 8) in got


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_pairs_match_brute_force(spark, data_dir, table_set):
    d = FacilityData.from_path(spark, os.path.join(data_dir, table_set))
    loc = d.fact_location
    pts = {r["facility_id"]: (r["latitude"], r["longitude"]) for r in loc.collect()
           if r["latitude"] is not None and r["longitude"] is not None}
    got = _pairs(spatial.nearby_facility_pairs(loc))
    want = _brute_pairs(pts, 5.0)
    assert got.keys() == want.keys()


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    hubs = {}
    for key, state, canonical, code in rows:
        if not key:
            continue
        node = (key, state)
        parent.setdefault(node, node)
        if canonical:
            hubs.setdefault(("name", state, canonical), []).append(node)
        if code is not None:
            hubs.setdefault(("station", code), []).append(node)
    for members in hubs.values():
        for m in members[1:]:
            union(members[0], m)
    size = {}
    for n in parent:
        size[find(n)] = size.get(find(n), 0) + 1
    return {n: (find(n)[0], find(n)[1], size[find(n)]) for n in parent}


def test_components_on_made_up_rows(spark):
    # Made-up facility keys: a chain through names and a station, a key in two states, an empty key.
    rows = [("a", "NSW", "x", None), ("b", "NSW", "x", "S1"), ("c", "VIC", "y", "S1"), ("d", "VIC", "y", None),
            ("e", "QLD", "", None), ("a", "VIC", "z", None), ("", "NSW", "x", "S1"), (None, "NSW", "x", None)]
    df = spark.createDataFrame(rows, "facility_name_key string, state string, facility_name_canonical string, "
                                     "matched_accreditation_code string")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in components.facility_identity_components(df).collect()}
    assert got == _brute_components(rows)
    assert got[("d", "VIC")] == ("a", "NSW", 4)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_components_match_brute_force(spark, data_dir, table_set):
    cons = FacilityData.from_path(spark, os.path.join(data_dir, table_set)).consolidated
    rows = [tuple(r) for r in cons.select("facility_name_key", "state", "facility_name_canonical",
                                          "matched_accreditation_code").collect()]
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in components.facility_identity_components(cons).collect()}
    assert got == _brute_components(rows)
