"""Curated tables: facility reports, the station register and state indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.text import (
    canonical_from_tokens, canonical_tokens_from_prefix, core_from_tokens, fuel_family, name_canonical, name_core,
    name_key, name_key_from_prefix, name_prefix, null_if_missing, state_code, strip_ws,
)
from gridledger.functions.values import parse_dayfirst_date, parse_number, period_from_file_name
from gridledger.operators.keys import ids_by_blocks
from gridledger.session import has_checkpoint_dir, materialize
from gridledger.sources import report_files

REPORT_SCHEMA_ORDER = (
    ["nger_row_id", "source_file", "reporting_period", "reporting_year_start", "reporting_year_end",
     "abs_reference_year"]
    + list(vocab.REPORT_COLUMNS)
    + ["facility_name_key", "facility_name_canonical", "facility_name_core", "reporting_entity_key",
       "primary_fuel_family"]
)
_PERIOD = ["reporting_period", "reporting_year_start", "reporting_year_end", "abs_reference_year"]


class NoReportFiles(ValueError):
    """Raised when a job is given no facility report file at all."""


def report_positions(report_cells: DataFrame) -> DataFrame:
    """Each file's latest delivery and the positions of its columns."""
    return report_files.position_table(report_files.header_rows(report_cells))


def quarantine_condition():
    """A file is quarantined when its header has no facility_name or no state column."""
    return F.col("p_facility_name").isNull() | F.col("p_state").isNull()


def _clean_report_columns(rows: DataFrame) -> DataFrame:
    text = {c: null_if_missing(F.col(f"raw_{c}")) for c in vocab.REPORT_COLUMNS}
    # One expression for all numeric cells: Java leaves the very long method that one each would make uncompiled.
    numbers = F.transform(F.array(*[F.col(f"raw_{c}") for c in vocab.REPORT_NUMERIC_COLUMNS]), parse_number)
    rows = rows.withColumn("_numbers", numbers)
    cols = [F.col("source_file"), F.col("row_no"), *_PERIOD]
    for c in vocab.REPORT_COLUMNS:
        if c == "state":
            cols.append(state_code(F.col("raw_state")).alias("state"))
        elif c in vocab.REPORT_NUMERIC_COLUMNS:
            cols.append(F.get("_numbers", F.lit(vocab.REPORT_NUMERIC_COLUMNS.index(c))).alias(c))
        else:
            cols.append(text[c].alias(c))
    # The name prefix and canonical tokens are computed once, in their own projection,
    # so the three name keys do not each repeat the regular expressions.
    staged = rows.select(*cols, name_prefix(text["facility_name"]).alias("_prefix"),
                         F.lower(strip_ws(text["reporting_entity"])).alias("reporting_entity_key"),
                         fuel_family(text["primary_fuel"]).alias("primary_fuel_family"))
    staged = staged.withColumn("_tokens", canonical_tokens_from_prefix(F.col("_prefix")))
    return staged.select(
        *[c for c in staged.columns if c not in ("_prefix", "_tokens", "reporting_entity_key", "primary_fuel_family")],
        name_key_from_prefix(F.col("_prefix")).alias("facility_name_key"),
        canonical_from_tokens(F.col("_tokens")).alias("facility_name_canonical"),
        core_from_tokens(F.col("_tokens")).alias("facility_name_core"),
        "reporting_entity_key", "primary_fuel_family")


def clean_facility_reports(report_cells: DataFrame, with_row_id: bool = True, copies: bool = True) -> DataFrame:
    """One cleaned row per kept data line of every file's latest delivery.

    Files without a facility_name or state column are quarantined; files with a
    type column keep rows whose type is exactly 'F'.  nger_row_id numbers rows
    1..n by reporting_year_start, source_file and row_no.  ``copies=False`` says
    that report_cells holds every line once, which spares a shuffle without row ids.
    """
    positions = report_positions(report_cells)
    if has_checkpoint_dir(report_cells.sparkSession):
        # once written, Spark knows that one row a file is small, and leaves the lines where they are for the join
        positions = materialize(positions, "positions")
    positions = positions.filter(~quarantine_condition())
    # the period is in the file's name, so it is found once a file
    rows = report_files.data_lines(report_cells, positions.withColumns(period_from_file_name(F.col("source_file"))))
    rows = rows.filter(F.col("p_type").isNull() | (F.col("raw_type") == F.lit("F")))
    cleaned = _clean_report_columns(rows)
    if not with_row_id:
        return cleaned.dropDuplicates(["source_file", "row_no"]) if copies else cleaned
    numbered = ids_by_blocks(cleaned, ["reporting_year_start", "source_file"], "row_no", "nger_row_id",
                             drop_copies=True)
    return numbered.select(*REPORT_SCHEMA_ORDER)


def quarantined_report_files(report_cells: DataFrame) -> DataFrame:
    """Files whose header lacks facility_name or state, with the reason."""
    return report_positions(report_cells).filter(quarantine_condition()).select(
        "source_file",
        F.col("header_row_no").cast("long"),
        F.col("p_facility_name").isNotNull().alias("has_facility_name"),
        F.col("p_state").isNotNull().alias("has_state"),
    )


def require_report_files(report_cells: DataFrame) -> None:
    """Fail fast when no report file is present."""
    if report_cells.select("source_file").limit(1).count() == 0:
        raise NoReportFiles("no facility report file is present")


def report_numeric_cells(report_cells: DataFrame) -> DataFrame:
    """Raw numeric cells (source_file, row_no, column_name, raw_text) of data lines.

    Latest delivery, one copy per line, positions from each file's own header;
    no type filter.  Columns absent from a header give no cells.
    """
    rows = report_files.data_lines(report_cells, report_positions(report_cells)).dropDuplicates(["source_file", "row_no"])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("raw_text"),
                 F.col(f"p_{c}").isNotNull().alias("present"))
        for c in vocab.REPORT_NUMERIC_COLUMNS
    ])).alias("x")
    return rows.select("source_file", "row_no", stacked).select(
        "source_file", "row_no", "x.column_name", "x.raw_text", "x.present").filter(F.col("present")).drop("present")


def clean_numeric_table(report_cells: DataFrame) -> DataFrame:
    """Every distinct numeric cell text of the reports with its parsed value."""
    cells = report_numeric_cells(report_cells).select("raw_text").distinct()
    return cells.select("raw_text", parse_number(F.col("raw_text")).alias("value"))


STATION_COLUMNS = (
    "accreditation_code", "power_station_name", "state", "postcode", "installed_capacity",
    "fuel_source_s", "accreditation_start_date", "suspension_status", "baseline_mwh", "comment",
    "accreditation_start_year", "power_station_name_key", "power_station_name_canonical",
    "power_station_name_core", "fuel_family",
)


def clean_station_register(station_register: DataFrame) -> DataFrame:
    """One cleaned row per register row (exact repeats stay)."""
    t = {c: null_if_missing(F.col(c)) for c in station_register.columns}
    start = parse_dayfirst_date(F.col("accreditation_start_date"))
    # as for reports, what the name keys share is computed once, in projections of its own
    staged = station_register.withColumn("_prefix", name_prefix(t["power_station_name"]))
    staged = staged.withColumn("_tokens", canonical_tokens_from_prefix(F.col("_prefix")))
    return staged.select(
        t["accreditation_code"].alias("accreditation_code"),
        t["power_station_name"].alias("power_station_name"),
        state_code(F.col("state")).alias("state"),
        t["postcode"].alias("postcode"),
        parse_number(F.col("installed_capacity")).alias("installed_capacity"),
        t["fuel_source_s"].alias("fuel_source_s"),
        start.alias("accreditation_start_date"),
        strip_ws(t["suspension_status"]).alias("suspension_status"),
        parse_number(F.col("baseline_mwh")).alias("baseline_mwh"),
        t["comment"].alias("comment"),
        F.year(start).alias("accreditation_start_year"),
        name_key_from_prefix(F.col("_prefix")).alias("power_station_name_key"),
        canonical_from_tokens(F.col("_tokens")).alias("power_station_name_canonical"),
        core_from_tokens(F.col("_tokens")).alias("power_station_name_core"),
        fuel_family(t["fuel_source_s"]).alias("fuel_family"),
    )


def accreditation_dates(station_register: DataFrame) -> DataFrame:
    """Every distinct accreditation start date text with its parsed date and year."""
    raw = station_register.select(F.col("accreditation_start_date").alias("raw_date")).distinct()
    d = parse_dayfirst_date(F.col("raw_date"))
    return raw.select("raw_date", d.alias("start_date"), F.year(d).alias("start_year"))


def _map_literal(mapping: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


class MissingYearColumns(ValueError):
    """Raised when an indicator table has no year column inside the requested range."""


def clean_indicators(indicator_files: DataFrame, start_year: int = vocab.DEFAULT_START_YEAR,
                     end_year: int = vocab.DEFAULT_END_YEAR,
                     measures: dict = vocab.MEASURE_NAMES) -> DataFrame:
    """Long table: one row per kept measure row and in-range year with a parsed value."""
    years = [y for y in range(start_year + 1, end_year + 1) if f"y{y}" in indicator_files.columns]
    if not years:
        raise MissingYearColumns(f"no year column between {start_year + 1} and {end_year}")
    ids = ["source_file", "row_no", "measure_code", "parent_description", "description"]
    kept = indicator_files.filter(F.col("measure_code").isin(*measures.keys()))
    long = kept.unpivot(ids, [f"y{y}" for y in years], "year_col", "raw_value")
    code = F.regexp_extract(F.col("source_file"), r"abs_ste_([0-9]+)_", 1)
    state = F.coalesce(F.try_element_at(_map_literal(vocab.INDICATOR_STATE_CODES), code), F.lit(None))
    out = long.select(
        "measure_code", "parent_description", "description",
        F.substring(F.col("year_col"), 2, 4).cast("int").alias("abs_reference_year"),
        parse_number(F.col("raw_value")).alias("value"),
        state.alias("state"),
        F.try_element_at(_map_literal(measures), F.col("measure_code")).alias("measure_name"),
        "source_file",
        "row_no",
    )
    return out.filter(F.col("value").isNotNull())


def indicator_state_year_wide(indicators_long: DataFrame, measures: dict = vocab.MEASURE_NAMES) -> DataFrame:
    """One row per (state, year), one column per measure; the smallest row_no wins."""
    names = sorted(measures.values())
    wide = indicators_long.groupBy("state", "abs_reference_year").pivot("measure_name", names).agg(
        F.min_by("value", "row_no"))
    return wide.select("state", "abs_reference_year", *[F.col(n).cast("double").alias(n) for n in names])


def measure_coverage(indicators_long: DataFrame, start_year: int = vocab.DEFAULT_START_YEAR,
                     end_year: int = vocab.DEFAULT_END_YEAR) -> DataFrame:
    """Per measure: first/last year, distinct years and states, coverage of expected years."""
    expected = end_year - start_year
    g = indicators_long.groupBy("measure_code", "measure_name", "parent_description", "description").agg(
        F.min("abs_reference_year").alias("first_available_year"),
        F.max("abs_reference_year").alias("last_available_year"),
        F.count_distinct("abs_reference_year").alias("available_year_count"),
        F.count_distinct("state").alias("state_count"),
    )
    return g.select(
        "measure_code", "measure_name", "parent_description", "description",
        F.col("first_available_year").cast("int"), F.col("last_available_year").cast("int"),
        F.col("available_year_count").cast("long"), F.col("state_count").cast("long"),
        F.lit(expected).cast("int").alias("expected_year_count"),
        (F.col("available_year_count") / F.lit(float(expected))).alias("coverage_ratio"),
    )


def name_key_table(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Every distinct facility or station name with its three match keys."""
    names = reports.select(F.col("facility_name").alias("name")).unionByName(
        stations.select(F.col("power_station_name").alias("name"))).filter(F.col("name").isNotNull()).distinct()
    return names.select("name", name_key(F.col("name")).alias("name_key"),
                        name_canonical(F.col("name")).alias("name_canonical"),
                        name_core(F.col("name")).alias("name_core"))


def fuel_family_table(report_fuels: DataFrame, station_fuels: DataFrame) -> DataFrame:
    """Every distinct fuel text (null as one row) with its fuel family."""
    texts = report_fuels.select(F.col("primary_fuel").alias("fuel_text")).unionByName(
        station_fuels.select(F.col("fuel_source_s").alias("fuel_text"))).distinct()
    return texts.select("fuel_text", fuel_family(F.col("fuel_text")).alias("fuel_family"))
