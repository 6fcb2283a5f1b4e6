"""Accounts for every report row and tonne that the warehouse's facility fact lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.panel import PERIOD_COLUMNS

REASONS = ("rows_without_facility", "rows_without_entity", "rows_without_period")


class UnreconciledWarehouse(ValueError):
    """Raised when a missing row has no reason, or a row stands in the fact twice."""


def reconcile_warehouse(reports: DataFrame, fact: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Report rows, fact rows and emissions per state and reporting period, null ones included.

    A row that is not in the fact counts under its first reason only.
    unexplained_rows have none; repeated_rows stand in the fact more than once.
    ``dashboard`` is the labelled state-by-period summary.
    """
    def empty(name: str):
        return F.coalesce(F.col(name) == "", F.lit(True))

    loaded = fact.groupBy("nger_row_id").agg(F.count(F.lit(1)).alias("copies"))
    no_period = F.greatest(*[F.col(c).isNull() for c in PERIOD_COLUMNS])
    outcome = (F.when(F.col("copies").isNotNull(), "fact_rows").when(empty("facility_name_key"), REASONS[0])
               .when(empty("reporting_entity_key"), REASONS[1]).when(no_period, REASONS[2]).otherwise("unexplained_rows"))
    emissions, in_fact = F.col("total_emissions_t_co2_e"), F.col("outcome") == "fact_rows"
    groups = reports.join(loaded, "nger_row_id", "left").withColumn("outcome", outcome).groupBy("state", "reporting_period").agg(
        F.count(F.lit(1)).alias("report_rows"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("fact_rows", *REASONS)],
        F.coalesce(F.sum(emissions), F.lit(0.0)).alias("report_emissions"),
        F.coalesce(F.sum(F.when(in_fact, emissions)), F.lit(0.0)).alias("fact_emissions"),
        F.count_if(F.col("outcome") == "unexplained_rows").alias("unexplained_rows"), F.count_if(F.col("copies") > 1).alias("repeated_rows"))
    summary = dashboard.select("state", "reporting_period", F.col("total_emissions_t_co2_e").alias("summary_emissions"))
    return groups.join(summary, ["state", "reporting_period"], "left").select(
        "state", "reporting_period", "report_rows", "fact_rows", *REASONS, "report_emissions", "fact_emissions", "summary_emissions",
        "unexplained_rows", "repeated_rows")


def require_reconciled(found: DataFrame) -> None:
    """List the groups with unexplained or repeated rows, and raise if there are any."""
    faults = found.filter((F.col("unexplained_rows") > 0) | (F.col("repeated_rows") > 0)).select(
        "state", "reporting_period", "unexplained_rows", "repeated_rows").collect()  # at most one row a state and period
    for r in faults:
        print(f"{r.state} {r.reporting_period}: {r.unexplained_rows} rows missing without a reason, {r.repeated_rows} repeated")
    if faults:
        raise UnreconciledWarehouse(f"the facility fact does not match its reports in {len(faults)} groups")
