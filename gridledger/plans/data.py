"""The curated data model as lazily built, shared DataFrames.

``FacilityData`` holds the raw input tables and derives every curated table on
first use, so a job or report builds each intermediate once per plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridledger import vocab
from gridledger.operators import cleaning, geocode, linkage, panel, warehouse
from gridledger.session import has_checkpoint_dir, materialize

RAW_TABLES = ("report_cells", "station_register", "indicator_files", "geocode_responses", "web_pages")


def read_tables(spark: SparkSession, path: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read <path>/<name>.parquet for each raw table name that exists."""
    out = {}
    for n in names:
        try:
            out[n] = spark.read.parquet(f"{path.rstrip('/')}/{n}.parquet")
        except AnalysisException:
            continue
    return out


class FacilityData:
    """Raw tables plus every curated table derived from them.

    With a shared checkpoint folder configured, the tables named in ``keep`` are
    written there on first use.  By default these are the cleaned reports and
    stations and the consolidated table: most plans read them several times, and
    re-deriving them would repeat the header detection, the reading of names, the
    de-duplication and the matching shuffles.  A
    plan that reads a table once should leave it out.  ``numbered=False`` spares
    the reports their row ids.  ``report_columns`` names the columns of the reports
    that a plan reads, so that the others are neither cleaned nor written.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 start_year: int = vocab.DEFAULT_START_YEAR, end_year: int = vocab.DEFAULT_END_YEAR,
                 keep: tuple[str, ...] = ("reports", "stations", "consolidated"), numbered: bool = True,
                 report_columns: tuple[str, ...] | None = None):
        self.spark = spark
        self.tables = tables
        self.start_year = start_year
        self.end_year = end_year
        self.keep = keep
        self.numbered = numbered
        self.report_columns = report_columns

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if name in self.keep and has_checkpoint_dir(self.spark):
            return materialize(df, name)
        return df

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, **kw) -> "FacilityData":
        return cls(spark, read_tables(spark, path), **kw)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(f"input table {name} is missing")
        return self.tables[name]

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return panel.period_calendar(self.spark, self.start_year, self.end_year)

    @cached_property
    def reports(self) -> DataFrame:
        cleaned = cleaning.clean_facility_reports(self.table("report_cells"), self.numbered)
        return self._keep(cleaned.select(*self.report_columns) if self.report_columns else cleaned, "reports")

    @cached_property
    def stations(self) -> DataFrame:
        return self._keep(cleaning.clean_station_register(self.table("station_register")), "stations")

    @cached_property
    def indicators_long(self) -> DataFrame:
        """Long indicators including the source row_no (used to pick first values)."""
        return cleaning.clean_indicators(self.table("indicator_files"), self.start_year, self.end_year)

    @cached_property
    def indicators(self) -> DataFrame:
        return self.indicators_long.drop("row_no")

    @cached_property
    def wide(self) -> DataFrame:
        return cleaning.indicator_state_year_wide(self.indicators_long)

    @cached_property
    def coverage(self) -> DataFrame:
        return cleaning.measure_coverage(self.indicators_long, self.start_year, self.end_year)

    # -- linkage and panel ------------------------------------------------
    @cached_property
    def consolidated(self) -> DataFrame:
        return self._keep(linkage.consolidated_facility_year(self.reports, self.stations, self.wide), "consolidated")

    @cached_property
    def rollup(self) -> DataFrame:
        return panel.state_year_rollup(self.reports)

    @cached_property
    def capacity(self) -> DataFrame:
        return panel.cumulative_capacity(self.stations, self.calendar)

    @cached_property
    def integrated(self) -> DataFrame:
        return panel.integrated_state_year(self.rollup, self.capacity, self.wide)

    # -- geocoding --------------------------------------------------------
    @cached_property
    def facilities(self) -> DataFrame:
        return geocode.distinct_facilities(self.reports)

    @cached_property
    def queries(self) -> DataFrame:
        return geocode.geocode_queries(self.facilities)

    @cached_property
    def decoded(self) -> DataFrame:
        return geocode.decode_responses(self.table("geocode_responses"))

    @cached_property
    def resolved(self) -> DataFrame:
        return geocode.geocode_resolve(self.facilities, self.queries, self.decoded)

    @cached_property
    def geocoded(self) -> DataFrame:
        return geocode.attach_coordinates(self.consolidated, self.resolved)

    # -- warehouse --------------------------------------------------------
    @cached_property
    def dim_state(self) -> DataFrame:
        return warehouse.dim_state(self.reports, self.stations, self.indicators, self.integrated)

    @cached_property
    def dim_reporting_period(self) -> DataFrame:
        return warehouse.dim_reporting_period(self.reports, self.reports, self.integrated)  # matching adds no period

    @cached_property
    def dim_abs_measure(self) -> DataFrame:
        return warehouse.dim_abs_measure(self.indicators, self.coverage)

    @cached_property
    def dim_reporting_entity(self) -> DataFrame:
        return warehouse.dim_reporting_entity(self.reports)

    @cached_property
    def dim_facility(self) -> DataFrame:
        return warehouse.dim_facility(self.reports)

    @cached_property
    def dim_power_station(self) -> DataFrame:
        return warehouse.dim_power_station(self.stations)

    @cached_property
    def bridge(self) -> DataFrame:
        return warehouse.bridge_facility_power_station(self.geocoded, self.dim_facility, self.dim_power_station)

    @cached_property
    def fact_nger(self) -> DataFrame:
        return warehouse.fact_nger_facility_year(self.reports, self.dim_facility, self.dim_reporting_entity,
                                                 self.dim_state, self.dim_reporting_period)

    @cached_property
    def fact_location(self) -> DataFrame:
        return warehouse.fact_facility_location(self.geocoded, self.dim_facility, self.dim_state)

    @cached_property
    def fact_abs(self) -> DataFrame:
        return warehouse.fact_abs_state_measure(self.indicators, self.dim_abs_measure, self.dim_state)

    @cached_property
    def fact_summary(self) -> DataFrame:
        return warehouse.fact_state_year_summary(self.integrated, self.dim_state, self.dim_reporting_period)

    @cached_property
    def dashboard(self) -> DataFrame:
        return warehouse.vw_state_year_dashboard(self.fact_summary, self.dim_state, self.dim_reporting_period)

    @cached_property
    def emissions_map(self) -> DataFrame:
        return warehouse.vw_facility_emissions_map(self.fact_nger, self.dim_facility, self.dim_state,
                                                   self.dim_reporting_period, self.fact_location)
