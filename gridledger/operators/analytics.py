"""Emission and generation breakdowns by entity, fuel family and facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import vocab


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c)


def _nonempty(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def entity_period_emissions(reports: DataFrame) -> DataFrame:
    g = reports.filter(_nonempty("reporting_entity_key")).groupBy("reporting_entity_key", "reporting_period").agg(
        F.count(F.lit(1)).alias("facility_rows"), _zero_sum("electricity_production_mwh"),
        _zero_sum("total_emissions_t_co2_e"))
    return g.select("reporting_entity_key", "reporting_period", F.col("facility_rows").cast("long"),
                    "electricity_production_mwh", "total_emissions_t_co2_e")


def fuel_family_state_year(reports: DataFrame) -> DataFrame:
    g = reports.groupBy("state", "reporting_period", "primary_fuel_family").agg(
        F.count(F.lit(1)).alias("facility_rows"), _zero_sum("electricity_production_mwh"),
        _zero_sum("total_emissions_t_co2_e"))
    return g.select("state", "reporting_period", "primary_fuel_family", F.col("facility_rows").cast("long"),
                    "electricity_production_mwh", "total_emissions_t_co2_e")


def renewable_share_state_year(reports: DataFrame, families=vocab.MATCHABLE_FUEL_FAMILIES) -> DataFrame:
    renewable = F.when(F.col("primary_fuel_family").isin(*families), F.col("electricity_production_mwh"))
    g = reports.groupBy("state", "reporting_period").agg(
        F.coalesce(F.sum(renewable), F.lit(0.0)).alias("renewable_mwh"),
        F.coalesce(F.sum("electricity_production_mwh"), F.lit(0.0)).alias("total_mwh"))
    return g.select("state", "reporting_period", F.col("renewable_mwh").cast("double"),
                    F.col("total_mwh").cast("double"),
                    F.try_divide(F.col("renewable_mwh"), F.col("total_mwh")).alias("renewable_share"))


def facility_year_over_year(reports: DataFrame) -> DataFrame:
    """Per facility key, state and period: emissions and the change from the previous period.

    After the group-by a facility has at most one row per period, so the window
    partitions are bounded by the number of periods.  Reports without a period
    neither have a previous one nor are one.
    """
    g = reports.filter(_nonempty("facility_name_key")).groupBy(
        "facility_name_key", "state", "reporting_period").agg(
        F.sum("total_emissions_t_co2_e").alias("total_emissions_t_co2_e"),
        F.max("reporting_year_end").alias("_end"))
    w = Window.partitionBy("facility_name_key", "state", F.col("_end").isNull()).orderBy("_end")
    out = g.withColumns({"previous_period": F.lag("reporting_period").over(w),
                         "previous_emissions": F.lag("total_emissions_t_co2_e").over(w)})
    return out.select("facility_name_key", "state", "reporting_period", "total_emissions_t_co2_e",
                      "previous_period", "previous_emissions",
                      (F.col("total_emissions_t_co2_e") - F.col("previous_emissions")).alias("change"))


def approx_distinct_facilities(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct facility keys per state and period."""
    key = F.when(_nonempty("facility_name_key"), F.col("facility_name_key"))
    g = reports.groupBy("state", "reporting_period").agg(
        F.count(F.lit(1)).alias("report_rows"), F.approx_count_distinct(key, rsd).alias("approx_facilities"))
    return g.select("state", "reporting_period", F.col("report_rows").cast("long"),
                    F.col("approx_facilities").cast("long"))


def approx_intensity_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of facility intensity."""
    x = "emission_intensity_t_co2_e_mwh"
    g = reports.filter(F.col(x).isNotNull()).groupBy("primary_fuel_family", "reporting_period").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx(x, [0.5, 0.9], accuracy).alias("q"))
    return g.select("primary_fuel_family", "reporting_period", F.col("value_count").cast("long"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
