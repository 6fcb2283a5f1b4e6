"""Star schema over the curated tables: dimensions, bridge, facts and views.

Small dimensions (states, periods, measures) have a bound fixed by the
vocabularies and are numbered with one global window.  Dimensions that grow with the data (entities, facilities, stations)
are numbered with range partitions and prefix offsets and joined by shuffle
(adaptive execution broadcasts whatever proves small).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.values import point_wkt
from gridledger.operators.cleaning import STATION_COLUMNS
from gridledger.operators.keys import best_row_per_key, ids_for_bounded, ids_for_large
from gridledger.operators.panel import INTEGRATED_COLUMNS, PERIOD_COLUMNS

_NUMERIC = list(vocab.REPORT_NUMERIC_COLUMNS)


def _nonempty(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def dim_state(reports: DataFrame, stations: DataFrame, indicators: DataFrame, integrated: DataFrame) -> DataFrame:
    states = (reports.select("state").unionByName(stations.select("state"))
              .unionByName(indicators.select("state")).unionByName(integrated.select("state"))
              .filter(F.col("state").isNotNull()).distinct())
    return ids_for_bounded(states, [F.col("state")], "state_id").select("state_id", "state")


def dim_reporting_period(reports: DataFrame, geocoded: DataFrame, integrated: DataFrame) -> DataFrame:
    periods = (reports.select(*PERIOD_COLUMNS).unionByName(geocoded.select(*PERIOD_COLUMNS))
               .unionByName(integrated.select(*PERIOD_COLUMNS)).distinct())
    order = [F.col("reporting_year_start"), F.col("reporting_year_end"), F.col("reporting_period")]
    return ids_for_bounded(periods, order, "reporting_period_id").select("reporting_period_id", *PERIOD_COLUMNS)


def dim_abs_measure(indicators: DataFrame, coverage: DataFrame) -> DataFrame:
    """Distinct indicator measures left-joined to coverage on the code alone (fan-out kept)."""
    m = indicators.select("measure_code", "measure_name", "parent_description", "description").distinct()
    cov = coverage.select(F.col("measure_code").alias("_code"), F.col("description").alias("_cov_description"),
                          "first_available_year", "last_available_year", "available_year_count",
                          "state_count", "expected_year_count", "coverage_ratio")
    j = m.join(cov, F.col("measure_code") == F.col("_code"), "left")
    order = [F.col("measure_code").asc_nulls_last(), F.col("description").asc_nulls_last(),
             F.col("_cov_description").asc_nulls_last()]
    j = ids_for_bounded(j, order, "measure_id")
    return j.select("measure_id", "measure_code", "measure_name", "parent_description", "description",
                    "first_available_year", "last_available_year", "available_year_count", "state_count",
                    "expected_year_count", "coverage_ratio")


def dim_reporting_entity(reports: DataFrame) -> DataFrame:
    rows = reports.filter(F.col("reporting_entity").isNotNull() & _nonempty("reporting_entity_key"))
    g = rows.groupBy("reporting_entity_key").agg(F.min("reporting_entity").alias("reporting_entity"))
    return ids_for_large(g, [F.col("reporting_entity_key")], "reporting_entity_id").select(
        "reporting_entity_id", "reporting_entity_key", "reporting_entity")


FACILITY_COLUMNS = ["facility_name_key", "facility_name_canonical", "facility_name_core", "facility_name",
                    "state", "type", "grid_connected", "grid", "primary_fuel", "primary_fuel_family"]


def dim_facility(reports: DataFrame) -> DataFrame:
    """One row per (name key, state) from its latest report, then least name, then least row id."""
    rows = reports.filter(F.col("facility_name").isNotNull() & _nonempty("facility_name_key"))
    latest = [F.col("reporting_year_end").isNull(), -F.col("reporting_year_end")]  # a report without a period comes last
    order = [*latest, F.col("facility_name"), F.col("nger_row_id")]
    cols = [c for c in FACILITY_COLUMNS if c not in ("facility_name_key", "state")]
    best = best_row_per_key(rows, ["facility_name_key", "state"], order, cols)
    ided = ids_for_large(best, [F.col("facility_name_key"), F.col("state")], "facility_id")
    return ided.select("facility_id", *FACILITY_COLUMNS)


def dim_power_station(stations: DataFrame) -> DataFrame:
    order = [F.col("accreditation_code").asc_nulls_last(), F.col("power_station_name").asc_nulls_last(),
             F.col("installed_capacity").asc_nulls_last()]
    return ids_for_large(stations, order, "power_station_id").select("power_station_id", *STATION_COLUMNS)


def bridge_facility_power_station(geocoded: DataFrame, dim_fac: DataFrame, dim_station: DataFrame) -> DataFrame:
    g = geocoded.filter(F.col("matched_accreditation_code").isNotNull()).select(
        "facility_name_key", "state", "matched_accreditation_code", "facility_match_method",
        "facility_match_status", "facility_match_found", "matched_is_renewable_power_station")
    j = g.join(dim_fac.select("facility_id", "facility_name_key", "state"), ["facility_name_key", "state"])
    j = j.join(dim_station.select("power_station_id", F.col("accreditation_code").alias("matched_accreditation_code")),
               "matched_accreditation_code")
    return j.select("facility_id", "power_station_id", "facility_match_method", "facility_match_status",
                    "facility_match_found", "matched_is_renewable_power_station").distinct()


def fact_nger_facility_year(reports: DataFrame, dim_fac: DataFrame, dim_entity: DataFrame,
                            dim_st: DataFrame, dim_period: DataFrame) -> DataFrame:
    j = reports.join(dim_fac.select("facility_id", "facility_name_key", "state"), ["facility_name_key", "state"])
    j = j.join(dim_entity.select("reporting_entity_id", "reporting_entity_key"), "reporting_entity_key")
    j = j.join(dim_st, "state").join(dim_period, PERIOD_COLUMNS)
    return j.select("nger_row_id", "facility_id", "reporting_entity_id", "state_id", "reporting_period_id",
                    *_NUMERIC, "important_notes", "source_file")


def fact_facility_location(geocoded: DataFrame, dim_fac: DataFrame, dim_st: DataFrame,
                           with_geometry: bool = True) -> DataFrame:
    j = geocoded.join(dim_fac.select("facility_id", "facility_name_key", "state"), ["facility_name_key", "state"])
    j = j.join(dim_st, "state")
    g = j.groupBy("facility_id", "state_id").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.max("facility_match_method").alias("facility_match_method"),
        F.max("facility_match_status").alias("facility_match_status"),
        F.max("matched_accreditation_code").alias("matched_accreditation_code"),
        F.bool_or("matched_is_renewable_power_station").alias("matched_is_renewable_power_station"))
    geom = point_wkt(F.col("longitude"), F.col("latitude")) if with_geometry else F.lit(None).cast("string")
    return g.select("facility_id", "state_id", "latitude", "longitude", geom.alias("geom_point"),
                    "facility_match_method", "facility_match_status", "matched_accreditation_code",
                    "matched_is_renewable_power_station")


def fact_abs_state_measure(indicators: DataFrame, dim_measure: DataFrame, dim_st: DataFrame) -> DataFrame:
    j = indicators.join(dim_measure.select("measure_id", "measure_code"), "measure_code")
    j = j.join(dim_st, "state")
    return j.select("measure_id", "state_id", "abs_reference_year", "value", "source_file")


SUMMARY_MEASURES = INTEGRATED_COLUMNS[INTEGRATED_COLUMNS.index("facility_count"):]


def fact_state_year_summary(integrated: DataFrame, dim_st: DataFrame, dim_period: DataFrame) -> DataFrame:
    j = integrated.join(dim_st, "state").join(dim_period, PERIOD_COLUMNS)
    return j.select("state_id", "reporting_period_id", *SUMMARY_MEASURES)


DASHBOARD_COLUMNS = ["state", *PERIOD_COLUMNS, "facility_count", "reporting_entity_count",
                     "electricity_production_mwh", "total_emissions_t_co2_e",
                     "emissions_intensity_t_co2_e_per_mwh", "cumulative_renewable_capacity_mw",
                     "business_entries_count", "business_exits_count", "mean_employee_income_aud",
                     "total_businesses_count"]


MAP_COLUMNS = ["facility_name", "state", "reporting_period", "electricity_production_mwh",
               "total_emissions_t_co2_e", "latitude", "longitude", "matched_is_renewable_power_station"]


# Each view's columns and fact, and what further tables add to it: kind of join, keys and columns.
VIEWS = {
    "vw_state_year_dashboard": (DASHBOARD_COLUMNS, "fact_state_year_summary", {
        "dim_state": ("INNER", ["state_id"], ["state"]),
        "dim_reporting_period": ("INNER", ["reporting_period_id"], PERIOD_COLUMNS)}),
    "vw_facility_emissions_map": (MAP_COLUMNS, "fact_nger_facility_year", {
        "dim_state": ("INNER", ["state_id"], ["state"]),
        "dim_reporting_period": ("INNER", ["reporting_period_id"], ["reporting_period"]),
        "dim_facility": ("INNER", ["facility_id"], ["facility_name"]),
        "fact_facility_location": ("LEFT", ["facility_id", "state_id"],
                                   ["latitude", "longitude", "matched_is_renewable_power_station"])}),
}


def view_sql(name: str, source: Callable[[str], str]) -> str:
    """A view's statement; source gives the name under which each table can be read."""
    columns, fact, others = VIEWS[name]
    joins = [f"{kind} JOIN (SELECT {', '.join([*keys, *added])} FROM {source(table)}) USING ({', '.join(keys)})"
             for table, (kind, keys, added) in others.items()]
    return f"SELECT {', '.join(columns)} FROM {source(fact)} {' '.join(joins)}"


def _view(name: str, *tables: DataFrame) -> DataFrame:
    _, fact, others = VIEWS[name]
    found = dict(zip([fact, *others], tables))
    return tables[0].sparkSession.sql(view_sql(name, lambda table: f"{{{table}}}"), **found)


def vw_state_year_dashboard(summary: DataFrame, dim_st: DataFrame, dim_period: DataFrame) -> DataFrame:
    return _view("vw_state_year_dashboard", summary, dim_st, dim_period)


def vw_facility_emissions_map(fact: DataFrame, dim_fac: DataFrame, dim_st: DataFrame, dim_period: DataFrame,
                              location: DataFrame) -> DataFrame:
    return _view("vw_facility_emissions_map", fact, dim_st, dim_period, dim_fac, location)


def dashboard_preview(dashboard: DataFrame, n: int = 20) -> DataFrame:
    """The first n dashboard rows by state, start year and period, ranked 1..n."""
    order = [F.col("state").asc_nulls_last(), F.col("reporting_year_start").asc_nulls_last(),
             F.col("reporting_period").asc_nulls_last()]
    top = dashboard.orderBy(*order).limit(n)
    return ids_for_bounded(top, order, "preview_rank").select(
        F.col("preview_rank").cast("int"), *DASHBOARD_COLUMNS)


def top_emitters(emissions_map: DataFrame, n: int = 20) -> DataFrame:
    """The n located facility-years with the highest total emissions, ranked 1..n."""
    located = emissions_map.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    order = [F.col("total_emissions_t_co2_e").desc_nulls_last(), F.col("facility_name").asc_nulls_last(),
             F.col("state").asc_nulls_last(), F.col("reporting_period").asc_nulls_last(),
             F.col("electricity_production_mwh").asc_nulls_last(), F.col("latitude").asc_nulls_last(),
             F.col("longitude").asc_nulls_last(), F.col("matched_is_renewable_power_station").asc_nulls_last()]
    top = located.orderBy(*order).limit(n)
    return ids_for_bounded(top, order, "emitter_rank").select(F.col("emitter_rank").cast("int"), *MAP_COLUMNS)
