"""Delimited file reading and the streaming upsert steps on small made-up inputs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from gridledger.streaming import geocode_cache, reports


def _lines(spark, rows):
    return spark.createDataFrame(rows, reports.DELIVERY_SCHEMA)


HEAD = ["Facility name", "State", "Reporting entity", "Total emissions (t CO2-e)"]


def test_redelivery_replaces_and_late_delivery_is_ignored(spark, tmp_path):
    tables = reports.ReportTables(str(tmp_path / "tables"), buckets=4)
    t1, t2, t0 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 1)
    f = "nger_electricity_2019-20_made_up.csv"
    first = [(f, 0, HEAD, t1), (f, 1, ["A", "NSW", "E", "10"], t1), (f, 2, ["B", "VIC", "E", "5"], t1)]
    reports.apply_batch(tables, _lines(spark, first), 0)
    assert reports.read_reports(spark, tables).count() == 2
    # A later delivery of the same file with one line fewer, sent twice (a repeated row).
    second = [(f, 0, HEAD, t2), (f, 1, ["A", "NSW", "E", "12"], t2), (f, 1, ["A", "NSW", "E", "12"], t2)]
    reports.apply_batch(tables, _lines(spark, second), 1)
    reports.apply_batch(tables, _lines(spark, second), 1)  # a replayed micro-batch changes nothing
    late = [(f, 0, HEAD, t0), (f, 1, ["Z", "QLD", "E", "99"], t0)]
    reports.apply_batch(tables, _lines(spark, late), 2)
    got = reports.read_reports(spark, tables).collect()
    assert [(r["facility_name"], r["state"], r["total_emissions_t_co2_e"]) for r in got] == [("A", "NSW", 12.0)]
    rollup = {(r["state"], r["reporting_period"]): r["total_emissions_t_co2_e"]
              for r in reports.read_rollup(spark, tables).collect()}
    assert rollup == {("NSW", "2019-20"): 12.0}


def test_batch_writes_only_files_whose_latest_delivery_it_brings(spark, tmp_path):
    tables = reports.ReportTables(str(tmp_path / "tables"), buckets=1)
    t0, t1 = dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1)
    a, b = "nger_electricity_2019-20_made_up.csv", "nger_electricity_2020-21_made_up.csv"

    def files():
        return {p for kind in ("deliveries", "reports") for p in (tmp_path / "tables" / kind).rglob("part-*")}

    reports.apply_batch(tables, _lines(spark, [(a, 0, HEAD, t1), (a, 1, ["A", "NSW", "E", "10"], t1)]), 0)
    first = files()
    reports.apply_batch(tables, _lines(spark, [(b, 0, HEAD, t1), (b, 1, ["B", "VIC", "E", "5"], t1), (a, 0, HEAD, t0)]), 1)
    second = files()
    assert first and first < second
    # the rest of a delivery that began in an earlier batch, without its header
    reports.apply_batch(tables, _lines(spark, [(b, 2, ["C", "VIC", "E", "7"], t1)]), 2)
    assert first < files()
    assert sorted(r["facility_name"] for r in reports.read_reports(spark, tables).collect()) == ["A", "B", "C"]
    assert {r["state"]: r["total_emissions_t_co2_e"] for r in reports.read_rollup(spark, tables).collect()} == {"NSW": 10.0, "VIC": 12.0}


def test_delivery_without_state_header_gives_no_rows(spark, tmp_path):
    tables = reports.ReportTables(str(tmp_path / "tables"), buckets=4)
    t1 = dt.datetime(2024, 1, 1)
    f = "nger_electricity_2019-20_made_up.csv"
    bad = [(f, 0, ["Facility name", "Reporting entity"], t1), (f, 1, ["A", "E"], t1)]
    reports.apply_batch(tables, _lines(spark, bad), 0)
    assert reports.read_reports(spark, tables).count() == 0


def test_geocode_cache_keeps_newest_hit(spark, tmp_path):
    table = geocode_cache.cache_table(str(tmp_path / "cache"), buckets=4)
    schema = "query string, provider string, http_status int, body string, fetched_at timestamp_ntz"
    # Made-up geocoder bodies in the fallback provider's list format.
    new = [("q1", "fallback", 200, '[{"lat": "-33.1", "lon": "151.2"}]', dt.datetime(2024, 3, 1))]
    old = [("q1", "fallback", 200, '[{"lat": "-30.0", "lon": "150.0"}]', dt.datetime(2024, 1, 1)),
           ("q1", "fallback", 500, "", dt.datetime(2024, 4, 1))]
    geocode_cache.apply_batch(table, spark.createDataFrame(new, schema))
    geocode_cache.apply_batch(table, spark.createDataFrame(old, schema))
    rows = geocode_cache.read_cache(spark, table).collect()
    assert [(r["query"], r["hit"], r["latitude"], r["longitude"]) for r in rows] == [("q1", True, -33.1, 151.2)]


def test_lowest_lines_of_each_delivery(spark):
    from gridledger.sources.report_files import top_lines

    rows = [("a", n) for n in (5, 0, 3, 3, 100, 7, 1)] + [("b", n) for n in (40, 41)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "source_file string, row_no long, received_at int")
    found = top_lines(df, 3)
    assert sorted({(r.source_file, r.row_no) for r in found.collect()}) == [("a", 0), ("a", 1), ("a", 3), ("b", 40), ("b", 41)]


def test_header_is_that_of_the_latest_delivery(spark):
    from gridledger.sources import report_files

    # made-up files: re-delivered with a new order, a title above a workbook's header, no line 0, no header at all
    lines = [("a.csv", 0, ["State", "Facility name"], 1), ("a.csv", 1, ["NSW", "Old"], 1), ("a.csv", 0, ["Facility name", "State"], 2),
             ("a.csv", 0, ["Facility name", "State"], 2), ("b.xlsx", 2, ["Title"], 1), ("b.xlsx", 7, ["x", "Facility name", "Controlling corporation", "State"], 1),
             ("c.csv", 3, ["Facility name", "State"], 1), ("d.xlsx", 4, ["nothing"], 1), ("d.xlsx", 5, None, 1)]
    cells = spark.createDataFrame(lines, "source_file string, row_no long, cells array<string>, received_at int")
    found = {r.source_file: r for r in report_files.position_table(report_files.header_rows(cells)).collect()}
    assert {f: (r.received_at, r.header_row_no, r.p_facility_name, r.p_state, r.p_reporting_entity) for f, r in found.items()} == {
        "a.csv": (2, 0, 0, 1, None), "b.xlsx": (1, 7, 1, 3, 2), "c.csv": (1, None, None, None, None), "d.xlsx": (1, 4, None, None, None)}
