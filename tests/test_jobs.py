"""The three batch jobs end to end on the smallest table set."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from gridledger.plans import jobs
from gridledger.sources import staging


@pytest.fixture(scope="module")
def outputs(spark, tables, tmp_path_factory):
    out = jobs.Outputs(root=str(tmp_path_factory.mktemp("jobs")), curated_db="t_curated",
                       geocoded_db="t_geocoded", warehouse_db="t_warehouse")
    counts = {r["table_name"]: r["row_count"] for r in jobs.run_all(spark, tables, out, verbose=False).collect()}
    return out, counts


def test_every_report_row_survives_linkage(spark, outputs):
    out, _ = outputs
    reports = spark.table(f"{out.curated_db}.nger_facilities").count()
    assert spark.table(f"{out.curated_db}.consolidated_facility_year").count() == reports
    assert spark.table(f"{out.curated_db}.facility_geocoded").count() == reports


def test_warehouse_tables_and_views(spark, outputs):
    out, counts = outputs
    assert set(counts) == set(jobs.WAREHOUSE_TABLES)
    assert all(n > 0 for n in counts.values())
    dash = spark.table(f"{out.warehouse_db}.vw_state_year_dashboard")
    assert dash.count() == spark.table(f"{out.curated_db}.integrated_state_year").count()
    assert spark.table(f"{out.warehouse_db}.vw_facility_emissions_map").count() == counts["fact_nger_facility_year"]


def test_surrogate_keys_are_unique(spark, outputs):
    out, _ = outputs
    for table, key in [("dim_state", "state_id"), ("dim_facility", "facility_id"),
                       ("dim_power_station", "power_station_id"), ("dim_reporting_period", "reporting_period_id")]:
        df = spark.table(f"{out.warehouse_db}.{table}")
        assert df.select(key).distinct().count() == df.count()


def test_csv_exports_have_headers(outputs):
    out, _ = outputs
    folder = os.path.join(out.exports, out.curated_db, "integrated_state_year")
    parts = [p for p in os.listdir(folder) if p.endswith(".csv")]
    with open(os.path.join(folder, sorted(parts)[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("state,") or "state" in fh.readline()


def test_rerun_replaces_tables(spark, tables, outputs):
    out, counts = outputs
    again = {r["table_name"]: r["row_count"] for r in jobs.run_all(spark, tables, out, verbose=False).collect()}
    assert again == counts


def test_warehouse_needs_curated_inputs(spark, tmp_path):
    with pytest.raises(jobs.MissingInputs):
        jobs.build_warehouse(spark, jobs.Outputs(root=str(tmp_path), curated_db="t_absent"), verbose=False)


def test_staging_views_read_exports_back(spark, outputs):
    out, _ = outputs
    names = list(jobs.CURATED_EXPORT_ORDER)
    schemas = {n: spark.table(f"{out.curated_db}.{n}").schema for n in names}
    views = staging.staging_views(spark, f"{out.exports}/{out.curated_db}", schemas)
    assert views == [f"stg_{n}" for n in names]
    for n in names:
        table = spark.table(f"{out.curated_db}.{n}")
        assert spark.table(f"stg_{n}").exceptAll(table).count() == 0, n
        assert table.exceptAll(spark.table(f"stg_{n}")).count() == 0, n


def test_staging_views_report_every_missing_export(spark, tmp_path):
    with pytest.raises(staging.MissingExports, match="a, b"):
        schema = StructType([StructField("x", StringType())])
        staging.staging_views(spark, str(tmp_path), {"a": schema, "b": schema})
