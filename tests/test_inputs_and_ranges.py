"""The list of input files, the search for coordinates and runs over chosen years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger.operators import geocode
from gridledger.operators.panel import EmptyPeriodRange
from gridledger.plans import jobs

PAGES = "page_id long, url string, fetched_at timestamp_ntz, html string"


def test_search_stops_at_the_first_hit(spark):
    # Made-up facilities: a fallback hit on query 1 comes before a primary hit on query 2.
    queries = spark.createDataFrame(
        [("A", "NSW", 1, "a1"), ("A", "NSW", 2, "a2"), ("B", None, 1, "b1"), ("B", None, 2, "b2"), ("C", "WA", 1, "a2")],
        "facility_name string, state string, query_rank int, query string")
    decoded = spark.createDataFrame(
        [("a1", "fallback", True, 1.0, 2.0), ("a2", "primary", True, 3.0, 4.0), ("b1", "primary", False, None, None)],
        "query string, provider string, hit boolean, latitude double, longitude double")
    got = {r.facility_name: tuple(r)[2:] for r in geocode.locate_facilities(queries, decoded).collect()}
    assert got == {"A": (1.0, 2.0, 1, "fallback", 2, 1), "B": (None, None, None, None, 4, 3), "C": (3.0, 4.0, 1, "primary", 1, 0)}


def test_run_over_chosen_years(spark, tables, tmp_path):
    out = jobs.Outputs(str(tmp_path / "run"), "y_curated", "y_geocoded", "y_warehouse")
    with pytest.raises(EmptyPeriodRange):
        jobs.run_years(spark, tables, out, 2021, 2021, verbose=False)
    assert not (tmp_path / "run").exists()
    spans = {r.table_name: tuple(r)[1:] for r in jobs.run_years(spark, tables, out, 2018, 2020, verbose=False).collect()}
    assert len(spans) == 18
    assert {y for _, *years in spans.values() for y in years} == {2019, 2020, None}
    assert spans["consolidated_facility_year"] == spans["facility_geocoded"] == spans["nger_facilities"]
    coverage = spark.table("y_curated.abs_measure_coverage")
    assert coverage.filter(F.col("last_available_year") > 2020).count() == 0
