"""Reports in workbooks: the right sheet, sparse cells and the same rows as from other files."""

from __future__ import annotations

from gridledger.plans import jobs

HEAD = ["Facility name", "Type", "State", None, "Total emissions (t CO2-e)"]


def _row(file, sheet, line, texts):
    return file, sheet, f"tab {sheet}", line, [(n, t) for n, t in enumerate(texts) if t is not None]


def test_load_workbook_reports(spark, tmp_path):
    # made-up workbooks: a notes sheet first, a superseded copy behind, blank and repeated rows, a stray cell, a late header
    file = "nger_electricity_2019-20_w1.xlsx"
    rows = [_row(file, 1, 0, ["Notes on State and facilities"]), _row(file, 2, 0, ["Title"]), _row(file, 2, 1, HEAD),
            _row(file, 2, 2, ["Solar One", "F", "nsw ", "", "1,200"]), _row(file, 2, 2, ["Solar One", "F", "nsw ", "", "1,200"]),
            _row(file, 2, 3, []), _row(file, 2, 4, ["", None, ""]), _row(file, 2, 5, ["Corporate Total", "C", "VIC", None, "9"]),
            (file, 2, "tab 2", 6, [(4, "7"), (0, "Wind Two"), (0, "not this"), (1, "F"), (None, "lost")]), _row(file, 3, 0, HEAD),
            _row(file, 3, 1, ["Solar One", "F", "NSW", None, "1"]), _row("late.xlsx", 1, 10, HEAD), _row("late.xlsx", 1, 11, ["A", "F", "WA"]),
            _row("stateless.xlsx", 1, 0, ["Facility name", "Reporting entity"]), _row("stateless.xlsx", 1, 1, ["A", "B"])]
    kinds = "source_file string, sheet_no int, sheet_name string, row_no long, cells array<struct<column_no: int, text: string>>"
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/workbook_rows.parquet")
    out = jobs.Outputs(f"{tmp_path}/out", "workbook_test")
    found = jobs.load_workbook_reports(spark, str(tmp_path), out, verbose=False).collect()
    got = sorted((r.source_file, r.row_no, r.reporting_year_end, r.facility_name, r.state, r.total_emissions_t_co2_e) for r in found)
    assert got == [(file, 2, 2020, "Solar One", "NSW", 1200.0), (file, 6, 2020, "Wind Two", "NAN", 7.0)]
    quarantined = spark.table("workbook_test.workbook_quarantine").collect()
    assert sorted(r.source_file for r in quarantined) == ["late.xlsx", "stateless.xlsx"]
    export = spark.read.option("header", True).csv(f"{out.exports}/workbook_test/workbook_reports")
    assert export.columns == spark.table("workbook_test.workbook_reports").columns and export.count() == 2


def test_reports_without_a_period_are_never_the_latest(spark):
    from gridledger.operators import analytics, warehouse

    # made-up reports of one facility, the first from a file whose name holds no period
    names = ["facility_name_canonical", "facility_name_core", "type", "grid_connected", "grid", "primary_fuel", "primary_fuel_family"]
    reports = spark.createDataFrame([(1, "Old", None, None, 10.0), (2, "Middle", 2020, "2019-20", 20.0), (3, "New", 2021, "2020-21", 50.0)],
                                    "nger_row_id long, facility_name string, reporting_year_end int, reporting_period string, total_emissions_t_co2_e double")
    reports = reports.selectExpr("*", "'k' as facility_name_key", "'NSW' as state", *[f"'x' as {n}" for n in names])
    assert [r.facility_name for r in warehouse.dim_facility(reports).collect()] == ["New"]
    changes = {r.reporting_period: (r.previous_period, r.change) for r in analytics.facility_year_over_year(reports).collect()}
    assert changes == {None: (None, None), "2019-20": (None, None), "2020-21": ("2019-20", 30.0)}
