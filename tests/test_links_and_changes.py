"""Portfolios, capacity factors, change drivers and delivery vintages against values worked out by hand.

All facilities, stations and files here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridledger.operators import portfolio, restatements
from gridledger.plans import queries

LINKED = ("reporting_entity_key string, reporting_period string, reporting_year_start int, facility_name_key string, state string, "
          "electricity_production_mwh double, matched_accreditation_code string, matched_fuel_family string, "
          "matched_installed_capacity_mw double, facility_match_found boolean")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture
def linked(spark):
    a = ("acme", "2019-20", 2019, "hill", "NSW", 8784.0, "S1", "solar", 2.0, True)
    return spark.createDataFrame([
        a, a,                                                                      # a repeated row
        ("acme", "2019-20", 2019, "hill two", "NSW", None, "S1", "solar", 3.0, True),
        ("acme", "2019-20", 2019, "lake", "VIC", 5.0, "S2", "solar", None, True),
        ("acme", None, None, "lake", "VIC", 5.0, "S2", "solar", None, True),
        ("bolt", "2020-21", 2020, "hill", "NSW", 90000.0, "S1", "solar", 2.0, True),
        ("", "2020-21", 2020, "pond", "NSW", -1.0, "S3", "wind", 0.0, True),
        ("bolt", "2020-21", 2020, "rock", "NSW", 1.0, "S4", "wind", 9.0, False)], LINKED)


def test_portfolio_counts_each_station_once(linked):
    assert _rows(portfolio.entity_station_portfolio(linked), "reporting_entity_key", F.col("reporting_period").desc()) == [
        ("acme", "2019-20", "solar", 2, 3, 3.0), ("acme", None, "solar", 1, 1, 0.0), ("bolt", "2020-21", "solar", 1, 1, 2.0)]


def test_capacity_factor_knows_leap_years(linked):
    assert _rows(portfolio.station_capacity_factor(linked), "matched_accreditation_code", "reporting_period") == [
        ("S1", "2019-20", 2, 17568.0, 3.0, 17568.0 / (3 * 8784), False),
        ("S1", "2020-21", 1, 90000.0, 2.0, 90000.0 / (2 * 8760), True),
        ("S2", "2019-20", 1, 5.0, None, None, False), ("S3", "2020-21", 1, -1.0, 0.0, None, False)]


def test_change_splits_into_its_drivers(spark):
    reports = spark.createDataFrame([
        ("stays", "NSW", 2019, 10.0, 10.0), ("stays", "NSW", 2020, 40.0, 20.0),
        ("idle", "NSW", 2019, 5.0, 0.0), ("idle", "NSW", 2020, 3.0, None),
        ("leaves", "NSW", 2019, 7.0, 1.0), ("enters", "NSW", 2020, 6.0, 1.0),
        ("", "NSW", 2021, 1.0, 1.0), ("gap", "NSW", 2022, 1.0, 1.0), ("stays", "VIC", None, 1.0, 1.0)],
        "facility_name_key string, state string, reporting_year_start int, total_emissions_t_co2_e double, electricity_production_mwh double")
    assert _rows(restatements.emissions_change_drivers(reports), "state") == [
        ("NSW", 2020, 27.0, 6.0, -7.0, 15.0, 15.0, -2.0)]


def test_vintages_keep_what_was_known(spark):
    def delivery(file, year, *emissions):
        lines = [["facility_name", "state", "total_emissions_t_co2_e"], *[["Hill", "NSW", e] for e in emissions]]
        return [(file, n, cells, datetime(year, 5, 1)) for n, cells in enumerate(lines)]

    cells = spark.createDataFrame(
        delivery("r_2019-20.csv", 2020, "10") + delivery("r_2019-20.csv", 2023, "12", "1") + delivery("r_2020-21.csv", 2021, "5"),
        "source_file string, row_no long, cells array<string>, received_at timestamp_ntz")
    assert _rows(restatements.panel_vintages(cells), "vintage_year", "reporting_period") == [
        (2020, "NSW", "2019-20", 1, 0.0, 10.0, None),
        (2021, "NSW", "2019-20", 1, 0.0, 10.0, 10.0), (2021, "NSW", "2020-21", 1, 0.0, 5.0, None),
        (2023, "NSW", "2019-20", 2, 0.0, 13.0, 10.0), (2023, "NSW", "2020-21", 1, 0.0, 5.0, 5.0)]


def test_last_vintage_equals_the_rollup(spark, tables):
    panel = queries.panel_vintages(spark, tables)
    last = panel.agg(F.max("vintage_year")).first()[0]
    known = {r[:2]: r[2] for r in _rows(panel.where(F.col("vintage_year") == last).select(
        "state", "reporting_period", "total_emissions_t_co2_e"), "state")}
    now = {r[:2]: r[2] for r in _rows(queries.state_year_rollup(spark, tables).select(
        "state", "reporting_period", "total_emissions_t_co2_e"), "state")}
    assert known == pytest.approx(now)
