"""State-by-period panel: emissions rollup, cumulative capacity, indicators, ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.text import strip_ws
from gridledger.functions.values import ratio

PERIOD_COLUMNS = ["reporting_period", "reporting_year_start", "reporting_year_end", "abs_reference_year"]
ROLLUP_SUMS = (
    "electricity_production_mwh",
    "electricity_production_gj",
    "total_scope_1_emissions_t_co2_e",
    "total_scope_2_emissions_t_co2_e",
    "total_emissions_t_co2_e",
)


class EmptyPeriodRange(ValueError):
    """Raised when the end year is not after the start year."""


def period_calendar(spark: SparkSession, start_year: int = vocab.DEFAULT_START_YEAR,
                    end_year: int = vocab.DEFAULT_END_YEAR) -> DataFrame:
    """One reporting period per year in [start_year, end_year), labelled 'YYYY-YY'."""
    if end_year <= start_year:
        raise EmptyPeriodRange(f"end year {end_year} must be after start year {start_year}")
    r = spark.range(start_year, end_year).select(F.col("id").cast("int").alias("reporting_year_start"))
    return r.select(
        F.format_string("%d-%02d", F.col("reporting_year_start"), (F.col("reporting_year_start") + 1) % 100)
        .alias("reporting_period"),
        "reporting_year_start",
        (F.col("reporting_year_start") + 1).alias("reporting_year_end"),
        (F.col("reporting_year_start") + 1).alias("abs_reference_year"),
    )


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c)


def state_year_rollup(reports: DataFrame) -> DataFrame:
    """Per state and period: distinct facility and entity texts, five sums, intensity."""
    g = reports.groupBy("state", *PERIOD_COLUMNS).agg(
        F.count_distinct("facility_name").alias("facility_count"),
        F.count_distinct("reporting_entity").alias("reporting_entity_count"),
        *[_zero_sum(c) for c in ROLLUP_SUMS],
    )
    return g.select(
        "state", *PERIOD_COLUMNS,
        F.col("facility_count").cast("long"), F.col("reporting_entity_count").cast("long"),
        *ROLLUP_SUMS,
        ratio(F.col("total_emissions_t_co2_e"), F.col("electricity_production_mwh"))
        .alias("emissions_intensity_t_co2_e_per_mwh"),
    )


def cumulative_capacity(stations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per state, as of each period's end year: unsuspended stations and their capacity.

    The register is first reduced to (state, year) totals -- each station name
    counted at its earliest qualifying year -- so the range join against the
    calendar only ever sees states x years rows.
    """
    q = stations.filter(
        (F.lower(strip_ws(F.col("suspension_status"))) == "unsuspended")
        & F.col("accreditation_start_year").isNotNull()
    ).select("state", "power_station_name", "installed_capacity",
             F.col("accreditation_start_year").alias("year"))
    first_named = (q.filter(F.col("power_station_name").isNotNull())
                   .groupBy("state", "power_station_name").agg(F.min("year").alias("year"))
                   .groupBy("state", "year").agg(F.count(F.lit(1)).alias("new_names")))
    capacity = q.groupBy("state", "year").agg(F.sum("installed_capacity").alias("capacity"),
                                              F.count(F.lit(1)).alias("rows"))
    per_year = capacity.join(first_named, ["state", "year"], "full")
    # The calendar has one row per requested period: a fixed, small table.
    joined = per_year.join(calendar, F.col("year") <= F.col("reporting_year_end"))
    g = joined.groupBy("state", *PERIOD_COLUMNS).agg(
        F.coalesce(F.sum("new_names"), F.lit(0)).cast("long").alias("cumulative_renewable_power_station_count"),
        F.coalesce(F.sum("capacity"), F.lit(0.0)).cast("double").alias("cumulative_renewable_capacity_mw"),
    )
    return g.select("state", *PERIOD_COLUMNS, "cumulative_renewable_power_station_count",
                    "cumulative_renewable_capacity_mw")


INTEGRATED_COLUMNS = (
    ["state"] + PERIOD_COLUMNS
    + ["facility_count", "reporting_entity_count"] + list(ROLLUP_SUMS)
    + ["emissions_intensity_t_co2_e_per_mwh", "cumulative_renewable_power_station_count",
       "cumulative_renewable_capacity_mw"]
    + list(vocab.MEASURE_COLUMNS)
    + ["renewable_capacity_mw_per_1000_businesses", "electricity_mwh_per_income_earner",
       "emissions_t_co2_e_per_income_earner"]
)


def integrated_state_year(rollup: DataFrame, capacity: DataFrame, wide: DataFrame) -> DataFrame:
    """Rollup rows with capacity and indicators on (state, year), plus three ratios."""
    cap = capacity.select("state", "abs_reference_year", "cumulative_renewable_power_station_count",
                          "cumulative_renewable_capacity_mw")
    # Both sides are state x year aggregates: bounded by states and years.
    j = rollup.join(cap, ["state", "abs_reference_year"], "left").join(
        wide, ["state", "abs_reference_year"], "left")
    j = j.withColumns({
        "renewable_capacity_mw_per_1000_businesses":
            ratio(F.col("cumulative_renewable_capacity_mw"), F.col("total_businesses_count")) * 1000,
        "electricity_mwh_per_income_earner":
            ratio(F.col("electricity_production_mwh"), F.col("employee_income_earners_count")),
        "emissions_t_co2_e_per_income_earner":
            ratio(F.col("total_emissions_t_co2_e"), F.col("employee_income_earners_count")),
    })
    return j.select(*INTEGRATED_COLUMNS)
