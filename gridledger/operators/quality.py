"""Data-quality reports over deliveries, headers, numbers and indicators."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.text import null_if_missing
from gridledger.functions.values import parse_number, period_from_file_name
from gridledger.operators import cleaning
from gridledger.sources import report_files


def duplicate_line_report(report_cells: DataFrame) -> DataFrame:
    """Deliveries in which some row_no occurs on more than one row."""
    per_line = report_cells.groupBy("source_file", "received_at", "row_no").agg(F.count(F.lit(1)).alias("n"))
    dup = per_line.filter(F.col("n") > 1)
    return dup.groupBy("source_file", "received_at").agg(
        F.count(F.lit(1)).alias("duplicated_lines"), F.sum(F.col("n") - 1).cast("long").alias("extra_rows"))


def late_resubmission_report(report_cells: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, first/last arrival and lines changed between them."""
    deliveries = report_cells.groupBy("source_file").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    multi = deliveries.filter(F.col("deliveries") >= 2)
    lines = report_cells.join(multi.select("source_file", "first_received_at", "last_received_at"), "source_file")
    first = (lines.filter(F.col("received_at") == F.col("first_received_at"))
             .dropDuplicates(["source_file", "row_no"]).select("source_file", "row_no", F.col("cells").alias("a")))
    last = (lines.filter(F.col("received_at") == F.col("last_received_at"))
            .dropDuplicates(["source_file", "row_no"]).select("source_file", "row_no", F.col("cells").alias("b")))
    diff = first.join(last, ["source_file", "row_no"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    changed = diff.groupBy("source_file").agg(F.count(F.lit(1)).alias("changed_lines"))
    return multi.join(changed, "source_file", "left").select(
        "source_file", F.col("deliveries").cast("long"), "first_received_at", "last_received_at",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("long").alias("changed_lines"))


def numeric_parse_audit(report_cells: DataFrame) -> DataFrame:
    """Per file and numeric column in its header: non-missing, parsed and rejected cells."""
    cells = cleaning.report_numeric_cells(report_cells)
    counts = cells.groupBy("source_file", "column_name").agg(
        F.count(null_if_missing(F.col("raw_text"))).alias("non_missing_cells"),
        F.count(parse_number(F.col("raw_text"))).alias("parsed_cells"))
    mapping = report_files.report_column_mapping(report_cells).filter(
        F.col("column_name").isin(*vocab.REPORT_NUMERIC_COLUMNS)).select("source_file", "column_name")
    j = mapping.join(counts, ["source_file", "column_name"], "left")
    nm = F.coalesce(F.col("non_missing_cells"), F.lit(0)).cast("long")
    ps = F.coalesce(F.col("parsed_cells"), F.lit(0)).cast("long")
    return j.select("source_file", "column_name", nm.alias("non_missing_cells"), ps.alias("parsed_cells"),
                    (nm - ps).alias("rejected_cells"))


def report_file_validation(report_cells: DataFrame) -> DataFrame:
    """Per file: period label, header line, key columns found and validity."""
    period = period_from_file_name(F.col("source_file"), strict=True)["reporting_period"]
    numeric = sum((F.col(f"p_{c}").isNotNull().cast("int") for c in vocab.REPORT_NUMERIC_COLUMNS), F.lit(0))
    has_fn = F.col("p_facility_name").isNotNull()
    has_state = F.col("p_state").isNotNull()
    return cleaning.report_positions(report_cells).select(
        "source_file", period.alias("reporting_period"), F.col("header_row_no").cast("long"),
        has_fn.alias("has_facility_name"), has_state.alias("has_state"),
        F.col("p_reporting_entity").isNotNull().alias("has_reporting_entity"),
        numeric.cast("int").alias("numeric_columns"),
        (period.isNotNull() & has_fn & has_state).alias("valid"),
    )


def indicator_year_gaps(indicators: DataFrame, start_year: int = vocab.DEFAULT_START_YEAR,
                        end_year: int = vocab.DEFAULT_END_YEAR) -> DataFrame:
    """Expected (state, measure, year) cells with no indicator value."""
    grid = list(itertools.product(sorted(vocab.INDICATOR_STATE_CODES.values()), sorted(vocab.MEASURE_NAMES),
                                  range(start_year + 1, end_year + 1)))
    expected = indicators.sparkSession.createDataFrame(
        grid, "state string, measure_code string, abs_reference_year int")
    have = indicators.select("state", "measure_code", "abs_reference_year").distinct()
    return expected.join(have, ["state", "measure_code", "abs_reference_year"], "left_anti")


def facility_name_variants(reports: DataFrame) -> DataFrame:
    rows = reports.filter(F.col("facility_name_key").isNotNull() & (F.col("facility_name_key") != ""))
    g = rows.groupBy("facility_name_key", "state").agg(
        F.count_distinct("facility_name").alias("spelling_count"), F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("reporting_period").alias("period_count"),
        F.min("reporting_year_end").alias("first_year_end"), F.max("reporting_year_end").alias("last_year_end"))
    return g.select("facility_name_key", "state", F.col("spelling_count").cast("long"),
                    F.col("row_count").cast("long"), F.col("period_count").cast("long"),
                    F.col("first_year_end").cast("int"), F.col("last_year_end").cast("int"))


def state_intensity_rank(rollup: DataFrame) -> DataFrame:
    """Dense rank of states by intensity within each period, cleanest first."""
    r = rollup.filter(F.col("emissions_intensity_t_co2_e_per_mwh").isNotNull() & (F.col("state") != "NAN"))
    w = Window.partitionBy("reporting_period").orderBy("emissions_intensity_t_co2_e_per_mwh")
    return r.select("reporting_period", "state", "emissions_intensity_t_co2_e_per_mwh",
                    F.dense_rank().over(w).cast("int").alias("intensity_rank"))
