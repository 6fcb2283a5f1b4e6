"""The warehouse reconciliation on rows written by hand."""

from __future__ import annotations

import pytest

from gridledger.operators import reconciliation as R


def test_every_missing_row_has_its_first_reason(spark):
    # made-up reports: row 6 is missing without a reason, row 1 stands in the fact twice
    period = ("2015-16", 2015, 2016, 2016)
    rows = [(1, "NSW", "f", "e", *period, 10.0), (2, "NSW", "", None, *period, 1.0), (3, "NSW", "f", "", *period, None),
            (4, "VIC", "f", "e", None, None, None, None, 2.0), (5, "NSW", None, "e", *period, 4.0), (6, "WA", "f", "e", *period, None)]
    reports = spark.createDataFrame(rows, "nger_row_id long, state string, facility_name_key string, reporting_entity_key string, reporting_period string,"
                                    "reporting_year_start int, reporting_year_end int, abs_reference_year int, total_emissions_t_co2_e double")
    dashboard = spark.createDataFrame([("NSW", "2015-16", 15.0)], "state string, reporting_period string, total_emissions_t_co2_e double")
    found = R.reconcile_warehouse(reports, spark.createDataFrame([(1,), (1,)], "nger_row_id long"), dashboard)
    assert {tuple(r) for r in found.collect()} == {
        ("NSW", "2015-16", 4, 1, 2, 1, 0, 15.0, 10.0, 15.0, 0, 1), ("VIC", None, 1, 0, 0, 0, 1, 2.0, 0.0, None, 0, 0),
        ("WA", "2015-16", 1, 0, 0, 0, 0, 0.0, 0.0, None, 1, 0)}
    R.require_reconciled(found.filter("state = 'VIC'"))
    with pytest.raises(R.UnreconciledWarehouse):
        R.require_reconciled(found)
