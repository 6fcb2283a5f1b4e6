"""Named report queries: each takes (spark, path to the raw tables) and returns a DataFrame.

These are the entry points a user runs directly; the batch jobs in
``gridledger.plans.jobs`` compose the same operators and also write outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import (
    analytics, cleaning, components, geocode, linkage, ownership, portfolio, quality, reconciliation, restatements, similar_names, spatial,
    warehouse,
)
from gridledger.plans import jobs
from gridledger.plans.data import FacilityData, read_tables
from gridledger.session import materialize
from gridledger.sources import report_files


def _data(spark: SparkSession, path: str) -> FacilityData:
    return FacilityData.from_path(spark, path)


def _read_once(spark: SparkSession, path: str) -> FacilityData:
    """For plans that read the reports once and need no row ids: nothing is written in between."""
    return FacilityData.from_path(spark, path, keep=(), numbered=False)


def _linked_once(spark: SparkSession, path: str) -> FacilityData:
    """For plans that read the consolidated table once; matching itself reads the reports twice."""
    return FacilityData.from_path(spark, path, keep=("reports", "stations"))


# -- report files ----------------------------------------------------------
def header_row_detect(spark: SparkSession, path: str) -> DataFrame:
    return report_files.report_header_detect(_data(spark, path).table("report_cells"))


def normalize_headers(spark: SparkSession, path: str) -> DataFrame:
    return report_files.report_header_names(_data(spark, path).table("report_cells"))


def harmonize_columns(spark: SparkSession, path: str) -> DataFrame:
    return report_files.report_column_mapping(_data(spark, path).table("report_cells"))


def clean_numeric(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_numeric_table(_data(spark, path).table("report_cells"))


# -- cleaning --------------------------------------------------------------
def name_keys(spark: SparkSession, path: str) -> DataFrame:
    d = _data(spark, path)
    reports = cleaning.clean_facility_reports(d.table("report_cells"), with_row_id=False)
    return cleaning.name_key_table(reports, d.stations)


def fuel_family_map(spark: SparkSession, path: str) -> DataFrame:
    d = _data(spark, path)
    reports = cleaning.clean_facility_reports(d.table("report_cells"), with_row_id=False)
    return cleaning.fuel_family_table(reports, d.stations)


def parse_accreditation_dates(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.accreditation_dates(_data(spark, path).table("station_register"))


def clean_facility_reports(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).reports


def clean_station_register(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).stations


def clean_indicators(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).indicators


def indicator_state_year_wide(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).wide


def measure_coverage(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).coverage


# -- linkage ---------------------------------------------------------------
def station_lookup(spark: SparkSession, path: str) -> DataFrame:
    return linkage.station_lookup_table(_data(spark, path).stations)


def cascade_match(spark: SparkSession, path: str) -> DataFrame:
    d = FacilityData.from_path(spark, path, keep=("reports", "stations"), report_columns=linkage.CASCADE_COLUMNS)
    return linkage.cascade_match(d.reports, d.stations)


def consolidated_facility_year(spark: SparkSession, path: str) -> DataFrame:
    return _linked_once(spark, path).consolidated


def match_review_queue(spark: SparkSession, path: str) -> DataFrame:
    return linkage.match_review_queue(_linked_once(spark, path).consolidated)


def match_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return linkage.match_status_counts(_linked_once(spark, path).consolidated)


def match_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    return linkage.match_tier_summary(_linked_once(spark, path).consolidated)


def unmatched_stations(spark: SparkSession, path: str) -> DataFrame:
    d = _data(spark, path)
    return linkage.unmatched_stations(d.stations, d.consolidated)


def station_key_collisions(spark: SparkSession, path: str) -> DataFrame:
    return linkage.station_key_collisions(_data(spark, path).stations)


# -- panel -----------------------------------------------------------------
def state_year_rollup(spark: SparkSession, path: str) -> DataFrame:
    return _read_once(spark, path).rollup


def cumulative_capacity(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).capacity


def integrated_state_year(spark: SparkSession, path: str) -> DataFrame:
    return _read_once(spark, path).integrated


# -- geocoding -------------------------------------------------------------
def distinct_facilities(spark: SparkSession, path: str) -> DataFrame:
    return _read_once(spark, path).facilities


def scrub_place_name(spark: SparkSession, path: str) -> DataFrame:
    return geocode.scrubbed_names(_read_once(spark, path).facilities)


def geocode_queries(spark: SparkSession, path: str) -> DataFrame:
    return _read_once(spark, path).queries


def geocode_response_decode(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).decoded


def geocode_resolve(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).resolved


def facility_geocoded(spark: SparkSession, path: str) -> DataFrame:
    return _linked_once(spark, path).geocoded


def geocode_miss_report(spark: SparkSession, path: str) -> DataFrame:
    return geocode.geocode_miss_report(_data(spark, path).resolved)


def join_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    d = _data(spark, path)
    return geocode.join_reconciliation(d.consolidated, d.geocoded)


def queries_to_fetch(spark: SparkSession, path: str) -> DataFrame:
    d = _data(spark, path)
    return geocode.queries_to_fetch(d.queries, d.resolved, d.table("geocode_responses"))


def geocode_coverage_by_state(spark: SparkSession, path: str) -> DataFrame:
    return geocode.geocode_coverage_by_state(_data(spark, path).resolved)


# -- warehouse -------------------------------------------------------------
def dim_state(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dim_state


def dim_reporting_period(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dim_reporting_period


def dim_abs_measure(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dim_abs_measure


def dim_reporting_entity(spark: SparkSession, path: str) -> DataFrame:
    return _read_once(spark, path).dim_reporting_entity


def dim_facility(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dim_facility


def dim_power_station(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dim_power_station


def bridge_facility_power_station(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).bridge


def fact_nger_facility_year(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).fact_nger


def fact_facility_location(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).fact_location


def fact_abs_state_measure(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).fact_abs


def fact_state_year_summary(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).fact_summary


def vw_state_year_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return _data(spark, path).dashboard


def vw_facility_emissions_map(spark: SparkSession, path: str) -> DataFrame:
    return _linked_once(spark, path).emissions_map


def dashboard_preview(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.dashboard_preview(_data(spark, path).dashboard)


def top_emitters(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.top_emitters(_linked_once(spark, path).emissions_map)


# -- quality reports -------------------------------------------------------
def duplicate_line_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_line_report(_data(spark, path).table("report_cells"))


def late_resubmission_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.late_resubmission_report(_data(spark, path).table("report_cells"))


def numeric_parse_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.numeric_parse_audit(_data(spark, path).table("report_cells"))


def report_file_validation(spark: SparkSession, path: str) -> DataFrame:
    return quality.report_file_validation(_data(spark, path).table("report_cells"))


def indicator_year_gaps(spark: SparkSession, path: str) -> DataFrame:
    return quality.indicator_year_gaps(_data(spark, path).indicators)


def facility_name_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.facility_name_variants(_read_once(spark, path).reports)


def state_intensity_rank(spark: SparkSession, path: str) -> DataFrame:
    return quality.state_intensity_rank(_read_once(spark, path).rollup)


# -- breakdowns ------------------------------------------------------------
def entity_period_emissions(spark: SparkSession, path: str) -> DataFrame:
    return analytics.entity_period_emissions(_read_once(spark, path).reports)


def fuel_family_state_year(spark: SparkSession, path: str) -> DataFrame:
    return analytics.fuel_family_state_year(_read_once(spark, path).reports)


def renewable_share_state_year(spark: SparkSession, path: str) -> DataFrame:
    return analytics.renewable_share_state_year(_read_once(spark, path).reports)


def facility_year_over_year(spark: SparkSession, path: str) -> DataFrame:
    return analytics.facility_year_over_year(_read_once(spark, path).reports)


def approx_distinct_facilities(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_distinct_facilities(_read_once(spark, path).reports)


def approx_intensity_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_intensity_quantiles(_read_once(spark, path).reports)


def emissions_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    return restatements.emissions_change_drivers(_read_once(spark, path).reports)


def panel_vintages(spark: SparkSession, path: str) -> DataFrame:
    return restatements.panel_vintages(_data(spark, path).table("report_cells"))


def entity_station_portfolio(spark: SparkSession, path: str) -> DataFrame:
    return portfolio.entity_station_portfolio(_data(spark, path).consolidated)


def station_capacity_factor(spark: SparkSession, path: str) -> DataFrame:
    return portfolio.station_capacity_factor(_linked_once(spark, path).consolidated)


# -- jobs ------------------------------------------------------------------
def clean_and_integrate(spark: SparkSession, path: str) -> DataFrame:
    """Run the main job into the session's warehouse folder; returns output row counts."""
    return jobs.clean_and_integrate(spark, path, jobs.Outputs.for_session(spark))


def load_workbook_reports(spark: SparkSession, path: str) -> DataFrame:
    """Find and clean the report in every delivered workbook; returns the cleaned lines."""
    return jobs.load_workbook_reports(spark, path, jobs.Outputs.for_session(spark, "workbooks"))


def build_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Run the three jobs into the session's warehouse folder; returns warehouse row counts."""
    return jobs.run_all(spark, path, jobs.Outputs.for_session(spark))


def geocode_facilities(spark: SparkSession, path: str) -> DataFrame:
    """Locate every facility from the stored responses and their backfill, and publish the coordinates."""
    out = jobs.Outputs.for_session(spark, "backfilled")
    jobs.clean_and_integrate(spark, path, out)
    return jobs.geocode_facilities(spark, path, out, ("geocode_responses", "geocode_backfill"))


def geocode_by_station_name(spark: SparkSession, path: str) -> DataFrame:
    """Locate every facility by its matched station's name first, then by its own."""
    out = jobs.Outputs.for_session(spark, "by_station")
    jobs.clean_and_integrate(spark, path, out)
    found = jobs.geocode_facilities(spark, path, out, ("geocode_responses", "geocode_backfill"), by_station_name=True)
    return found.select("facility_name", "state", "station_name", "latitude", "longitude", "resolved_query", "resolved_query_rank",
                        "resolved_provider")


def run_year_range(spark: SparkSession, path: str) -> DataFrame:
    """Run the three jobs over the periods 2017-18 to 2020-21; returns each table's rows and years."""
    return jobs.run_years(spark, path, jobs.Outputs.for_session(spark, "years_2017_2021"), 2017, 2021)


# -- identity and proximity ------------------------------------------------
def facility_identity_components(spark: SparkSession, path: str) -> DataFrame:
    return components.facility_identity_components(_data(spark, path).consolidated)


def nearby_facility_pairs(spark: SparkSession, path: str) -> DataFrame:
    places = _linked_once(spark, path).fact_location.select("facility_id", "latitude", "longitude")
    return spatial.nearby_facility_pairs(materialize(places, "places"))  # each place is looked for and looked at


def score_match_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The probability that each pair in review is one site, learnt from verdicts before 2026."""
    return jobs.score_match_reviews(spark, path, jobs.Outputs.for_session(spark, "reviews"))


def similar_station_names(spark: SparkSession, path: str) -> DataFrame:
    """Stations with the most similar names for each renewable facility without a validated station."""
    d = FacilityData.from_path(spark, path, keep=("reports", "stations"), numbered=False)
    linked = linkage.attach_candidates(d.reports, d.stations).withColumn("facility_match_status", linkage.match_status())
    return similar_names.similar_station_names(linked, d.stations)


def facility_operator_history(spark: SparkSession, path: str) -> DataFrame:
    """Runs of years in which each reporting entity operated a facility."""
    return ownership.facility_operator_history(_read_once(spark, path).reports)


def reconcile_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Check that every report row is in the facility fact or has a reason not to be; raises otherwise."""
    d = _data(spark, path)
    found = materialize(reconciliation.reconcile_warehouse(d.reports, d.fact_nger, d.dashboard), "reconciled")
    reconciliation.require_reconciled(found)
    return found.drop("unexplained_rows", "repeated_rows")
