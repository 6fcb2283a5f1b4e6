"""Every matching tier and status, and the star schema built on them, on a few made-up rows with results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gridledger import vocab
from gridledger.plans.data import FacilityData

HEAD = ["Facility name", "Type", "State", "Reporting entity", "Primary fuel", "Electricity production (MWh)", "Total emissions (t CO2-e)"]
REPORTS = [
    ["Alpha Solar Farm", "F", "NSW", "One Energy", "Solar", "100", "1"], ["Beta Wind Pty Ltd - Wind - VIC", "F", "VIC", "One Energy", "Wind", "200", "2"],
    ["Gamma Solar Farm", "F", "NSW", "Two Power", "Solar", "300", "3"], ["Delta Farm", "F", "NSW", "Two Power", "Wind", "400", "4"],
    ["Echo Hydro", "F", "NSW", "ONE ENERGY", "Hydro", "500", "5"], ["Foxtrot", "F", "NSW", "Two Power", "Solar", "600", "6"],
    ["Golf", "F", "VIC", "Two Power", "Black coal", "700", "7000"]]
STATIONS = [
    ("S1", "ALPHA solar-farm", "NSW", "10", "Solar", "1/2/2015", "Unsuspended"), ("S2", "Alpha Solar Farm", "NSW", "99", "Solar", "1/2/2015", "Suspended"),
    ("S3", "Beta Wind", "VIC", "20", "Wind", "1/2/2015", "Unsuspended"), ("S4", "Gamma Project", "NSW", "30", "Solar", None, "Unsuspended"),
    ("S5", "Gamma Energy", "NSW", "50", "Wind", None, "Unsuspended"), ("S6", "Delta Farm", "NSW", "40", "Solar", None, "Unsuspended"),
    ("S7", "Echo Hydro", "NSW", "60", "Hydro", "3/4/2022", "Unsuspended"), ("S8", "Foxtrot", "VIC", "70", "Solar", None, "Unsuspended")]


@pytest.fixture(scope="module")
def data(spark):
    landed = dt.datetime(2021, 1, 1)
    cells = [("nger_electricity_2019-20_1.csv", n, line, landed) for n, line in enumerate([HEAD, *REPORTS])]
    cells += [("nger_electricity_2020-21_1.csv", 0, HEAD, landed), ("nger_electricity_2020-21_1.csv", 1, ["Alpha Solar FARM", *REPORTS[0][1:5], "150", "-"], landed)]
    stations = [(code, name, state, None, mw, fuel, start, status, None, None) for code, name, state, mw, fuel, start, status in STATIONS]
    answer = '{"results":[{"geometry":{"location":{"lat":-33.5,"lng":150.25}}}],"status":"OK"}'
    years = ", ".join(f"y{y} string" for y in range(2011, 2025))
    measure = min(vocab.MEASURE_NAMES)
    return FacilityData(spark, {
        "report_cells": spark.createDataFrame(cells, "source_file string, row_no long, cells array<string>, received_at timestamp"),
        "station_register": spark.createDataFrame(stations, (
            "accreditation_code string, power_station_name string, state string, postcode string, installed_capacity string, fuel_source_s string, "
            "accreditation_start_date string, suspension_status string, baseline_mwh string, comment string")),
        "indicator_files": spark.createDataFrame(
            [("abs_ste_1_nsw.csv", 1, measure, "p", "d", *["1,000" if y == 2020 else None for y in range(2011, 2025)])],
            f"source_file string, row_no long, measure_code string, parent_description string, description string, {years}"),
        "geocode_responses": spark.createDataFrame(
            [("Alpha Solar Farm, New South Wales, Australia", "primary", 200, answer, landed)],
            "query string, provider string, http_status int, body string, fetched_at timestamp"),
    }, 2019, 2021)


def test_tiers_and_statuses(data):
    found = {(r.facility_name, r.reporting_year_end): (r.facility_match_method, r.facility_match_status, r.candidate_accreditation_code,
                                                       r.matched_accreditation_code) for r in data.consolidated.collect()}
    assert found == {
        ("Alpha Solar Farm", 2020): ("exact_name_state", "matched", "S1", "S1"),  # the suspended listing is larger
        ("Alpha Solar FARM", 2021): ("exact_name_state", "matched", "S1", "S1"),
        ("Beta Wind Pty Ltd - Wind - VIC", 2020): ("canonical_name_state", "matched", "S3", "S3"),
        ("Gamma Solar Farm", 2020): ("core_name_state_fuel", "matched", "S4", "S4"),
        ("Delta Farm", 2020): ("exact_name_state", "rejected_fuel_family_mismatch", "S6", None),
        ("Echo Hydro", 2020): ("exact_name_state", "rejected_future_accreditation", "S7", None),
        ("Foxtrot", 2020): ("unmatched", "unmatched_eligible", None, None),
        ("Golf", 2020): ("outside_cer_scope_nonrenewable", "outside_cer_scope_nonrenewable", None, None)}


def test_star_schema(data):
    entities = {r.reporting_entity_id: (r.reporting_entity_key, r.reporting_entity) for r in data.dim_reporting_entity.collect()}
    assert entities == {1: ("one energy", "ONE ENERGY"), 2: ("two power", "Two Power")}
    facilities = {r.facility_id: (r.facility_name_key, r.state, r.facility_name) for r in data.dim_facility.collect()}
    assert [facilities[n] for n in sorted(facilities)] == [
        ("alpha solar farm", "NSW", "Alpha Solar FARM"), ("beta wind pty ltd wind vic", "VIC", "Beta Wind Pty Ltd - Wind - VIC"),
        ("delta farm", "NSW", "Delta Farm"), ("echo hydro", "NSW", "Echo Hydro"), ("foxtrot", "NSW", "Foxtrot"),
        ("gamma solar farm", "NSW", "Gamma Solar Farm"), ("golf", "VIC", "Golf")]
    stations = {r.power_station_id: r.accreditation_code for r in data.dim_power_station.collect()}
    assert stations == {n: f"S{n}" for n in range(1, 9)}
    assert {(r.facility_id, r.power_station_id) for r in data.bridge.collect()} == {(1, 1), (2, 3), (6, 4)}

    states = {r.state_id: r.state for r in data.dim_state.collect()}
    periods = {r.reporting_period_id: r.reporting_period for r in data.dim_reporting_period.collect()}
    facts = {(facilities[r.facility_id][0], entities[r.reporting_entity_id][0], states[r.state_id], periods[r.reporting_period_id]): (
        r.nger_row_id, r.electricity_production_mwh, r.total_emissions_t_co2_e) for r in data.fact_nger.collect()}
    assert len(facts) == 8 and facts["alpha solar farm", "one energy", "NSW", "2020-21"] == (8, 150.0, None)
    assert facts["golf", "two power", "VIC", "2019-20"] == (7, 700.0, 7000.0)
    measures = [(states[r.state_id], r.abs_reference_year, r.value) for r in data.fact_abs.collect() if r.value is not None]
    assert measures == [("NSW", 2020, 1000.0)]

    places = {r.facility_id: (r.latitude, r.longitude, r.matched_accreditation_code) for r in data.fact_location.collect()}
    assert places[1] == (-33.5, 150.25, "S1") and places[7] == (None, None, None) and len(places) == 7
    dashboard = {(r.state, r.reporting_period): (r.facility_count, r.reporting_entity_count, r.electricity_production_mwh, r.total_emissions_t_co2_e)
                 for r in data.dashboard.collect()}
    # entities are told apart by their exact spelling here
    assert dashboard["NSW", "2019-20"] == (5, 3, 1900.0, 19.0) and dashboard["VIC", "2019-20"] == (2, 2, 900.0, 7002.0)
    shown = {(r.facility_name, r.reporting_period): (r.latitude, r.matched_is_renewable_power_station) for r in data.emissions_map.collect()}
    assert shown["Alpha Solar FARM", "2019-20"] == (-33.5, True) and shown["Delta Farm", "2019-20"] == (None, False) and len(shown) == 8


def test_the_register_is_cleaned_once(data):
    assert data.stations.inputFiles()  # a written copy, which every matching tier reads
