"""The three batch jobs: clean and integrate, geocode, build the warehouse.

Each job reads its inputs, writes named Parquet-backed tables (and headed CSV
exports), and returns a small (table_name, row_count) DataFrame.  Stages hand
over written tables, not in-memory frames, so a later stage never re-derives an
earlier one and lost executors only cost the stage that was running.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.operators import cleaning, geocode, linkage, panel, suggestions, warehouse
from gridledger.plans import sinks
from gridledger.plans.data import FacilityData, read_tables
from gridledger.sources import web, workbooks


@dataclass(frozen=True)
class Outputs:
    """Where a job writes: table root folder, CSV export folder and namespaces."""

    root: str
    curated_db: str = "facility_curated"
    geocoded_db: str = "facility_geocoded"
    warehouse_db: str = "facility_warehouse"

    @property
    def exports(self) -> str:
        return f"{self.root.rstrip('/')}/exports"

    @classmethod
    def for_session(cls, spark: SparkSession, prefix: str = "facility") -> "Outputs":
        """A run's own folder in the session's warehouse, so that runs side by side don't meet.

        Runs over different inputs or years need namespaces of their own as well,
        which ``prefix`` begins.
        """
        return cls(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/run-{uuid.uuid4().hex}",
                   f"{prefix}_curated", f"{prefix}_geocoded", f"{prefix}_warehouse")


class MissingPeriodFiles(ValueError):
    """Raised when a reporting period of the calendar has no delivered report file."""


class MissingInputs(FileNotFoundError):
    """Raised, listing all of them, when curated inputs of the warehouse are missing."""


CURATED_EXPORT_ORDER = {
    "nger_facilities": ["reporting_year_end", "state", "reporting_entity", "facility_name", "nger_row_id"],
    "cer_power_stations": ["state", "power_station_name", "accreditation_code"],
    "abs_state_measures": ["state", "measure_code", "abs_reference_year"],
    "abs_measure_coverage": ["measure_code"],
    "consolidated_facility_year": ["reporting_year_end", "state", "reporting_entity", "facility_name",
                                   "nger_row_id"],
    "integrated_state_year": ["reporting_year_end", "state"],
}


def _require_periods(reports_files: DataFrame, calendar: DataFrame) -> None:
    labels = reports_files.select(
        F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1).alias("reporting_period")).distinct()
    missing = [r[0] for r in calendar.join(labels, "reporting_period", "left_anti").collect()]
    if missing:
        raise MissingPeriodFiles("no report file for periods: " + ", ".join(sorted(missing)))


def clean_and_integrate(spark: SparkSession, tables_path: str, out: Outputs,
                        start_year: int | None = None, end_year: int | None = None, verbose: bool = True) -> DataFrame:
    """Clean reports, register and indicators, link facilities, build the panel; write six outputs.

    With a start or end year, only reports of the periods between them take part.
    Without, all do, those of files that name no period included.
    """
    chosen = start_year is not None or end_year is not None
    start_year = vocab.DEFAULT_START_YEAR if start_year is None else start_year
    end_year = vocab.DEFAULT_END_YEAR if end_year is None else end_year
    calendar = panel.period_calendar(spark, start_year, end_year)  # fails on an empty range
    data = FacilityData(spark, read_tables(spark, tables_path), start_year, end_year, keep=())
    cells = data.table("report_cells")
    cleaning.require_report_files(cells)
    _require_periods(cells.select("source_file").distinct(), calendar)

    db, root = out.curated_db, out.root
    quarantined = sinks.write_table(cleaning.quarantined_report_files(cells), db, "report_quarantine", root)
    if verbose:
        print(f"quarantined report files: {quarantined.count()}")
        quarantined.show(20, truncate=False)
    in_range = F.col("reporting_year_start").between(start_year, end_year - 1)
    reports = sinks.write_table(data.reports.filter(in_range) if chosen else data.reports, db, "nger_facilities", root)
    stations = sinks.write_table(data.stations, db, "cer_power_stations", root)
    indicators_long = sinks.write_table(data.indicators_long, db, "abs_state_measures_with_rows", root)
    indicators = sinks.write_table(indicators_long.drop("row_no"), db, "abs_state_measures", root)
    coverage = sinks.write_table(cleaning.measure_coverage(indicators_long, start_year, end_year), db,
                                 "abs_measure_coverage", root)
    wide = cleaning.indicator_state_year_wide(indicators_long)
    sinks.write_table(linkage.consolidated_facility_year(reports, stations, wide), db,
                      "consolidated_facility_year", root)
    rollup = panel.state_year_rollup(reports)
    capacity = panel.cumulative_capacity(stations, calendar)
    sinks.write_table(panel.integrated_state_year(rollup, capacity, wide), db, "integrated_state_year", root)
    del indicators, coverage

    names = list(CURATED_EXPORT_ORDER)
    for n in names:
        sinks.write_csv(spark.table(f"{db}.{n}"), f"{out.exports}/{db}/{n}", CURATED_EXPORT_ORDER[n])
    counts = sinks.row_counts(spark, db, names)
    if verbose:
        for r in counts.collect():
            print(f"{r['table_name']}: {r['row_count']} rows")
    return counts


def load_workbook_reports(spark: SparkSession, tables_path: str, out: Outputs, verbose: bool = True) -> DataFrame:
    """Clean the reports in delivered workbooks into table workbook_reports and its CSV export; returns the table.

    Table workbook_quarantine lists the workbooks in which no report with a
    facility_name and a state column was found.
    """
    rows = FacilityData(spark, read_tables(spark, tables_path, ("workbook_rows",))).table("workbook_rows")
    db, root = out.curated_db, out.root
    sheets = sinks.write_table(workbooks.report_sheets(rows), db, "workbook_sheets", root)
    lines = sinks.write_table(workbooks.report_lines(rows, sheets), db, "workbook_lines", root)
    unusable = cleaning.quarantined_report_files(lines).select("source_file")
    quarantined = sinks.write_table(sheets.filter(F.col("sheet_no").isNull()).select("source_file").union(unusable),
                                    db, "workbook_quarantine", root)
    reports = sinks.write_table(cleaning.clean_facility_reports(lines, with_row_id=False), db, "workbook_reports", root)
    sinks.write_csv(reports, f"{out.exports}/{db}/workbook_reports", ["source_file", "row_no"])
    if verbose:
        print(f"quarantined workbooks: {quarantined.count()}")
        quarantined.show(20, truncate=False)
    return reports


def geocode_facilities(spark: SparkSession, tables_path: str, out: Outputs,
                       response_tables: tuple[str, ...] = ("geocode_responses",), verbose: bool = True,
                       by_station_name: bool = False) -> DataFrame:
    """Attach coordinates to consolidated rows, report misses, publish the geocoded namespace.

    The responses of all ``response_tables`` count alike.  Returns each facility's
    coordinates and how far its search went.  With by_station_name a facility's
    matched station name is tried before its own, and the query and provider
    pairs that lack a response are written to geocode_queries_to_fetch.
    """
    db, root = out.curated_db, out.root
    consolidated = spark.table(f"{db}.consolidated_facility_year")
    stored = FacilityData(spark, read_tables(spark, tables_path, response_tables))
    responses = reduce(DataFrame.unionByName, map(stored.table, response_tables))
    facilities = (geocode.facilities_with_stations if by_station_name else geocode.distinct_facilities)(consolidated)
    queries = geocode.geocode_queries(facilities, "station_name" if by_station_name else None)
    located = geocode.locate_facilities(queries, geocode.decode_responses(responses))
    if by_station_name:
        located = geocode.with_station_queries(located, facilities)
    resolved = sinks.write_table(located, db, "facility_coordinates", root)
    if by_station_name:
        sinks.write_table(geocode.queries_to_fetch(queries, resolved, responses), db, "geocode_queries_to_fetch", root)
    geocoded = sinks.write_table(geocode.attach_coordinates(consolidated, resolved), db, "facility_geocoded", root)
    miss = geocode.geocode_miss_report(resolved).collect()[0]
    recon = geocode.join_reconciliation(consolidated, geocoded).collect()[0]
    if verbose:
        print(f"geocode misses: {miss['missing_count']} of {miss['total_count']} ({miss['missing_pct']}%)")
        for r in geocode.geocode_failures(resolved).collect():
            print(f"  no coordinates: {r['facility_name']} ({r['state']})")
        print(f"rows before {recon['rows_before']}, after {recon['rows_after']}, "
              f"without coordinates {recon['rows_without_coordinates']}")
    sinks.write_csv(geocoded, f"{out.exports}/{db}/facility_geocoded",
                    CURATED_EXPORT_ORDER["consolidated_facility_year"])
    # Second namespace: the five other curated tables, plus the geocoded rows in place of the consolidated ones.
    for n in ("nger_facilities", "cer_power_stations", "abs_state_measures", "abs_measure_coverage",
              "integrated_state_year"):
        sinks.publish_table(spark, (db, n), (out.geocoded_db, n))
    sinks.publish_table(spark, (db, "facility_geocoded"), (out.geocoded_db, "consolidated_facility_year"))
    return resolved


CURATED_INPUTS = ("nger_facilities", "cer_power_stations", "abs_state_measures", "abs_measure_coverage",
                  "facility_geocoded", "integrated_state_year")
WAREHOUSE_TABLES = ("dim_state", "dim_reporting_period", "dim_abs_measure", "dim_reporting_entity",
                    "dim_facility", "dim_power_station", "bridge_facility_power_station",
                    "fact_nger_facility_year", "fact_facility_location", "fact_abs_state_measure",
                    "fact_state_year_summary")


def build_warehouse(spark: SparkSession, out: Outputs, verbose: bool = True) -> DataFrame:
    """Dimensions, bridge, facts and two views from the curated tables; returns row counts."""
    src, db, root = out.curated_db, out.warehouse_db, out.root
    missing = [n for n in CURATED_INPUTS if not spark.catalog.tableExists(f"{src}.{n}")]
    if missing:
        raise MissingInputs("missing curated inputs: " + ", ".join(missing))
    t = {n: spark.table(f"{src}.{n}") for n in CURATED_INPUTS}
    reports, stations, indicators = t["nger_facilities"], t["cer_power_stations"], t["abs_state_measures"]
    geocoded, integrated = t["facility_geocoded"], t["integrated_state_year"]

    w = {}
    w["dim_state"] = warehouse.dim_state(reports, stations, indicators, integrated)
    w["dim_reporting_period"] = warehouse.dim_reporting_period(reports, geocoded, integrated)
    w["dim_abs_measure"] = warehouse.dim_abs_measure(indicators, t["abs_measure_coverage"])
    w["dim_reporting_entity"] = warehouse.dim_reporting_entity(reports)
    w["dim_facility"] = warehouse.dim_facility(reports)
    w["dim_power_station"] = warehouse.dim_power_station(stations)
    d = {n: sinks.write_table(df, db, n, root) for n, df in w.items()}  # dimensions first
    facts = {
        "bridge_facility_power_station": warehouse.bridge_facility_power_station(
            geocoded, d["dim_facility"], d["dim_power_station"]),
        "fact_nger_facility_year": warehouse.fact_nger_facility_year(
            reports, d["dim_facility"], d["dim_reporting_entity"], d["dim_state"], d["dim_reporting_period"]),
        "fact_facility_location": warehouse.fact_facility_location(geocoded, d["dim_facility"], d["dim_state"]),
        "fact_abs_state_measure": warehouse.fact_abs_state_measure(indicators, d["dim_abs_measure"],
                                                                   d["dim_state"]),
        "fact_state_year_summary": warehouse.fact_state_year_summary(integrated, d["dim_state"],
                                                                     d["dim_reporting_period"]),
    }
    for n, df in facts.items():
        sinks.write_table(df, db, n, root)
    create_views(spark, db)
    if verbose:
        warehouse.dashboard_preview(spark.table(f"{db}.vw_state_year_dashboard")).show(20, truncate=False)
        warehouse.top_emitters(spark.table(f"{db}.vw_facility_emissions_map")).show(20, truncate=False)
    return sinks.row_counts(spark, db, list(WAREHOUSE_TABLES))


def create_views(spark: SparkSession, db: str) -> None:
    """Store the warehouse's views over its tables."""
    for name in warehouse.VIEWS:
        sinks.create_view(spark, db, name, warehouse.view_sql(name, lambda table: f"{db}.{table}"))


def run_all(spark: SparkSession, tables_path: str, out: Outputs | None = None, verbose: bool = True,
            start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """All three jobs in order, over a range of reporting years if one is given; returns the warehouse row counts."""
    out = out or Outputs.for_session(spark)
    clean_and_integrate(spark, tables_path, out, start_year, end_year, verbose=verbose)
    geocode_facilities(spark, tables_path, out, verbose=verbose)
    return build_warehouse(spark, out, verbose=verbose)


def run_years(spark: SparkSession, tables_path: str, out: Outputs, start_year: int | None, end_year: int | None,
              verbose: bool = True) -> DataFrame:
    """All three jobs over the reporting periods from start_year to end_year, where given; returns each table's rows and years."""
    run_all(spark, tables_path, out, verbose, start_year, end_year)
    curated = [(out.curated_db, name) for name in (*CURATED_EXPORT_ORDER, "facility_geocoded")]
    return sinks.year_spans(spark, curated + [(out.warehouse_db, name) for name in WAREHOUSE_TABLES])


def list_inputs(spark: SparkSession, tables_path: str, out: Outputs, start_year: int = vocab.DEFAULT_START_YEAR,
                end_year: int = vocab.DEFAULT_END_YEAR) -> DataFrame:
    """Write the list of all input files with their links, then fail if any has none."""
    pages = FacilityData(spark, read_tables(spark, tables_path, ("web_pages", "input_pages")))
    listed = web.input_manifest(pages.table("web_pages"), pages.table("input_pages"), start_year, end_year)
    return web.require_complete(sinks.write_table(listed, out.curated_db, "input_manifest", out.root), "input_name")


def score_match_reviews(spark: SparkSession, tables_path: str, out: Outputs, learn_before: str = "2026-01-01",
                        verbose: bool = True) -> DataFrame:
    """Score every pair in review by a model learnt from the verdicts given before a day.

    The model is kept in models/site_pairs of the output folder, where
    ``suggestions.score`` can use it for later pairs.  Verdicts from that day on
    only measure the error, which is printed.
    """
    reviews = read_tables(spark, tables_path, ("match_reviews",))["match_reviews"]
    early = F.col("reviewed_at") < F.lit(learn_before).cast("timestamp")
    path = f"{out.root.rstrip('/')}/models/site_pairs"
    suggestions.fit(suggestions.reviewed_pairs(reviews.filter(early))).write().save(path)
    model = PipelineModel.load(path)
    if verbose:
        later = suggestions.pairs_to_score(reviews.filter(~early & F.col("verdict").isin("same", "different")))
        if not later.isEmpty():
            errors = suggestions.review_errors(suggestions.score(later, model))
            print(f"later reviews: {errors['ranked_right']:.3f} of pairs ranked right, mean score off by {errors['mean_error']:.3f}")
    scored = suggestions.score(suggestions.pairs_to_score(reviews), model)
    return scored.select("review_id", F.col("score").alias("same_site_probability"))
