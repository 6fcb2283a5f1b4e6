"""Address queries that try the matched station's name first."""

from __future__ import annotations

from gridledger.operators import geocode


def test_the_latest_station_is_tried_first(spark):
    # made-up consolidated rows
    rows = [("Alder Plant", "NSW", 2019, "Old Station"), ("Alder Plant", "NSW", 2021, "West Alder Station"), ("Alder Plant", "NSW", None, "Aa"),
            ("Alder Plant", "NSW", 2022, None), ("Brook", None, 2020, None), (None, "NSW", 2020, "Zz")]
    facilities = geocode.facilities_with_stations(spark.createDataFrame(
        rows, "facility_name string, state string, reporting_year_end int, matched_power_station_name string"))
    assert {tuple(r) for r in facilities.collect()} == {("Alder Plant", "NSW", "West Alder Station"), ("Brook", None, None)}
    queries = geocode.geocode_queries(facilities, "station_name")
    texts = [r.query for r in queries.filter("facility_name = 'Alder Plant'").orderBy("query_rank").collect()]
    assert texts[0] == "West Alder Station, New South Wales, Australia" and texts[1].lower() == "west alder, new south wales, australia"
    assert texts[2] == "Alder Plant, New South Wales, Australia" and len(texts) == 5

    located = spark.createDataFrame([("Alder Plant", "NSW", 3), ("Brook", None, 1)], "facility_name string, state string, resolved_query_rank int")
    found = geocode.with_station_queries(located, facilities).orderBy("facility_name").collect()
    assert [(r.station_name, r.resolved_query) for r in found] == [("West Alder Station", texts[2]), (None, "Brook, Australia")]
