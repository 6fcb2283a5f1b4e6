"""Inputs that are easily lost or misread: missing labels, poles, long chains, odd bodies and attributes."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridledger.operators import components, geocode, keys, spatial


def test_rows_of_a_null_group_are_numbered(spark):
    rows = spark.createDataFrame([(None, 0), (None, 1), (2020, 0)], "year int, line long")
    found = keys.ids_by_blocks(rows, ["year"], "line", "id").collect()
    assert sorted((r.id, r.year, r.line) for r in found) == [(1, None, 0), (2, None, 1), (3, 2020, 0)]


def test_pairs_near_a_pole(spark):
    points = spark.createDataFrame([(1, -89.99, 0.0), (2, -89.99, 120.0), (3, -89.99, 240.0)], "facility_id long, latitude double, longitude double")
    assert {(r[0], r[1]) for r in spatial.nearby_facility_pairs(points).collect()} == {(1, 2), (1, 3), (2, 3)}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.linked_labels(chain).collect()
    assert len(found) == 301 and {r.label for r in found} == {0}


def test_bodies_that_are_no_answer(spark):
    # made-up responses: an array, an object, an array with text behind it
    bodies = ['[{"lat": "1", "lon": "2"}]', '{"lat": "1", "lon": "2"}', '[{"lat": "1", "lon": "2"}] and more', "[]", None]
    rows = spark.createDataFrame([(str(n), "fallback", 200, b, None) for n, b in enumerate(bodies)],
                                 "query string, provider string, http_status int, body string, fetched_at timestamp")
    found = {r["query"]: r.is_hit for r in geocode.decode_response_rows(rows).collect()}
    assert found == {"0": True, "1": False, "2": False, "3": False, "4": False}
