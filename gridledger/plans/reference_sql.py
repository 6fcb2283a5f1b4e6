"""DuckDB SQL stating what the core queries return, over the raw tables as views.

The tests run these statements over the same Parquet tables and compare them
with the Spark plans.  The texts are assembled from small expression helpers so
each rule (missing tokens, numbers, name keys, fuel families) is written once.
"""

from __future__ import annotations

from gridledger import vocab

WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(words) -> str:
    return "(" + ", ".join(_q(w) for w in words) + ")"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def missing(x: str) -> str:
    return f"(CASE WHEN {x} IN {_in(vocab.MISSING_TOKENS)} THEN NULL ELSE {x} END)"


def number(x: str) -> str:
    t = strip(f"replace({missing(x)}, ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def state(x: str) -> str:
    return f"coalesce(upper({strip(missing(x))}), 'NAN')"


def _prefix(x: str) -> str:
    return f"regexp_replace(replace(lower({strip(x)}), '&', ' and '), '\\bmt\\b\\.?', 'mount', 'g')"


def key(x: str) -> str:
    return f"trim(regexp_replace({_prefix(x)}, '[^a-z0-9]+', ' ', 'g'))"


def _tokens(x: str) -> str:
    t = _prefix(x)
    fuels = "|".join(vocab.SUFFIX_FUEL_WORDS)
    states = "|".join(vocab.STATE_NAME_TOKENS)
    legal = "|".join(vocab.LEGAL_NAME_TOKENS)
    t = f"regexp_replace({t}, '{WS}+-{WS}+({fuels})[^\\n]*$', '')"
    t = f"regexp_replace({t}, '{WS}+-{WS}+({states})$', '')"
    t = f"regexp_replace({t}, '\\b({legal})\\b', ' ', 'g')"
    t = f"string_split(regexp_replace({t}, '[^a-z0-9]+', ' ', 'g'), ' ')"
    return f"list_filter({t}, lambda w: w <> '' AND w NOT IN {_in(vocab.STATE_NAME_TOKENS)})"


def canonical(x: str) -> str:
    return f"array_to_string({_tokens(x)}, ' ')"


def core(x: str) -> str:
    drop = vocab.LEGAL_NAME_TOKENS + vocab.GENERIC_FACILITY_TOKENS
    return f"array_to_string(list_filter({_tokens(x)}, lambda w: w NOT IN {_in(drop)}), ' ')"


def fuel(x: str) -> str:
    t = f"lower({strip(x)})"
    parts = [f"WHEN {t} IS NULL OR {t} = '' OR {t} = 'nan' THEN 'unknown'"]
    for fam, words in vocab.FUEL_FAMILY_RULES:
        cond = " OR ".join(f"contains({t}, {_q(w)})" for w in words)
        parts.append(f"WHEN {cond} THEN {_q(fam)}")
    return "(CASE " + " ".join(parts) + " ELSE 'other' END)"


def _header_name(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[^a-z0-9]+', '_', 'g'), '_')"


def _candidates() -> str:
    rows = []
    for target in vocab.REPORT_COLUMNS:
        rows.append(f"({_q(target)}, {_q(target)}, 0)")
        for i, alias in enumerate(vocab.REPORT_COLUMN_ALIASES.get(target, ()), start=1):
            rows.append(f"({_q(target)}, {_q(alias)}, {i})")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") v(column_name, source_header, priority)"


_POS = ", ".join(f"max(position) FILTER (WHERE column_name = {_q(c)}) AS p_{c}" for c in vocab.REPORT_COLUMNS)

REPORT_CTES = f"""
latest AS (SELECT source_file, max(received_at) AS received_at FROM report_cells GROUP BY source_file),
lines AS (
  SELECT DISTINCT ON (r.source_file, r.row_no) r.source_file, r.row_no, r.cells
  FROM report_cells r JOIN latest l ON r.source_file = l.source_file AND r.received_at = l.received_at),
ranked AS (
  SELECT source_file, row_no, cells, dense_rank() OVER (PARTITION BY source_file ORDER BY row_no) AS rk,
         list_transform(cells, lambda c: {_header_name('c')}) AS names
  FROM lines),
heads AS (
  SELECT source_file,
    CASE WHEN lower(source_file) LIKE '%.xlsx' THEN coalesce(
      min(row_no) FILTER (WHERE rk <= 10 AND list_contains(names, 'facility_name')
                          AND (list_contains(names, 'reporting_entity') OR list_contains(names, 'state'))),
      min(row_no))
    ELSE 0 END AS header_row_no
  FROM ranked GROUP BY source_file
  HAVING lower(source_file) LIKE '%.xlsx' OR bool_or(row_no = 0)),
hcells AS (
  SELECT r.source_file, unnest(r.names) AS name, generate_subscripts(r.names, 1) - 1 AS position
  FROM ranked r JOIN heads h ON r.source_file = h.source_file AND r.row_no = h.header_row_no),
firstpos AS (
  SELECT source_file, name, min(position) AS position FROM hcells
  WHERE name IS NOT NULL AND name <> '' GROUP BY source_file, name),
cands AS ({_candidates()}),
mapping AS (
  SELECT f.source_file, c.column_name, arg_min(f.name, c.priority) AS source_header,
         arg_min(f.position, c.priority) AS position
  FROM firstpos f JOIN cands c ON f.name = c.source_header GROUP BY f.source_file, c.column_name),
pos AS (SELECT source_file, {_POS} FROM mapping GROUP BY source_file),
kept AS (
  SELECT l.source_file, l.row_no, l.cells, p.*
  FROM lines l JOIN heads h ON l.source_file = h.source_file JOIN pos p ON p.source_file = l.source_file
  WHERE l.row_no > h.header_row_no AND p.p_facility_name IS NOT NULL AND p.p_state IS NOT NULL
    AND (p.p_type IS NULL OR l.cells[p.p_type + 1] = 'F')),
rawcols AS (
  SELECT source_file, row_no,
    {", ".join(f"cells[p_{c} + 1] AS raw_{c}" for c in vocab.REPORT_COLUMNS)}
  FROM kept),
reports AS (
  SELECT
    CAST(row_number() OVER (ORDER BY CAST(substr(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})', 1), 1, 4) AS INT),
                                     source_file, row_no) AS BIGINT) AS nger_row_id,
    source_file,
    regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS reporting_period,
    CAST(regexp_extract(source_file, '([0-9]{{4}})-[0-9]{{2}}', 1) AS INT) AS reporting_year_start,
    CAST(regexp_extract(source_file, '([0-9]{{4}})-[0-9]{{2}}', 1) AS INT) + 1 AS reporting_year_end,
    CAST(regexp_extract(source_file, '([0-9]{{4}})-[0-9]{{2}}', 1) AS INT) + 1 AS abs_reference_year,
    {missing('raw_reporting_entity')} AS reporting_entity,
    {missing('raw_facility_name')} AS facility_name,
    {missing('raw_type')} AS type,
    {state('raw_state')} AS state,
    {", ".join(f"{number('raw_' + c)} AS {c}" for c in vocab.REPORT_NUMERIC_COLUMNS)},
    {", ".join(f"{missing('raw_' + c)} AS {c}" for c in vocab.REPORT_TRAILING_COLUMNS)},
    {key(missing('raw_facility_name'))} AS facility_name_key,
    {canonical(missing('raw_facility_name'))} AS facility_name_canonical,
    {core(missing('raw_facility_name'))} AS facility_name_core,
    lower({strip(missing('raw_reporting_entity'))}) AS reporting_entity_key,
    {fuel(missing('raw_primary_fuel'))} AS primary_fuel_family
  FROM rawcols)
"""

_STATION_CTE = f"""
stations AS (
  SELECT
    {missing('accreditation_code')} AS accreditation_code,
    {missing('power_station_name')} AS power_station_name,
    {state('state')} AS state,
    {missing('postcode')} AS postcode,
    {number('installed_capacity')} AS installed_capacity,
    {missing('fuel_source_s')} AS fuel_source_s,
    {{date}} AS accreditation_start_date,
    {strip(missing('suspension_status'))} AS suspension_status,
    {number('baseline_mwh')} AS baseline_mwh,
    {missing('comment')} AS comment,
    CAST(year({{date}}) AS INT) AS accreditation_start_year,
    {key(missing('power_station_name'))} AS power_station_name_key,
    {canonical(missing('power_station_name'))} AS power_station_name_canonical,
    {core(missing('power_station_name'))} AS power_station_name_core,
    {fuel(missing('fuel_source_s'))} AS fuel_family
  FROM station_register)
"""


def _date(x: str) -> str:
    t = strip(missing(x))
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


STATION_CTE = _STATION_CTE.replace("{date}", _date("accreditation_start_date"))

_YEARS = range(vocab.DEFAULT_START_YEAR + 1, vocab.DEFAULT_END_YEAR + 1)
_STATE_CASE = "CASE " + " ".join(
    f"WHEN regexp_extract(source_file, 'abs_ste_([0-9]+)_', 1) = {_q(k)} THEN {_q(v)}"
    for k, v in vocab.INDICATOR_STATE_CODES.items()) + " END"
_MEASURE_CASE = "CASE " + " ".join(
    f"WHEN measure_code = {_q(k)} THEN {_q(v)}" for k, v in vocab.MEASURE_NAMES.items()) + " END"

INDICATOR_CTES = f"""
ind_long AS (
  SELECT measure_code, parent_description, description, abs_reference_year, value, state, measure_name,
         source_file, row_no
  FROM (
    SELECT measure_code, parent_description, description,
           CAST(substr(year_col, 2, 4) AS INT) AS abs_reference_year,
           {number('raw_value')} AS value, {_STATE_CASE} AS state, {_MEASURE_CASE} AS measure_name,
           source_file, row_no
    FROM (UNPIVOT (SELECT source_file, row_no, measure_code, parent_description, description,
                          {", ".join(f"y{y}" for y in _YEARS)}
                   FROM indicator_files WHERE measure_code IN {_in(vocab.MEASURE_NAMES)})
          ON {", ".join(f"y{y}" for y in _YEARS)} INTO NAME year_col VALUE raw_value))
  WHERE value IS NOT NULL),
wide AS (
  SELECT state, abs_reference_year,
    {", ".join(f"CAST(arg_min(value, row_no) FILTER (WHERE measure_name = {_q(m)}) AS DOUBLE) AS {m}" for m in vocab.MEASURE_COLUMNS)}
  FROM ind_long GROUP BY state, abs_reference_year)
"""

_SUMS = ["electricity_production_mwh", "electricity_production_gj", "total_scope_1_emissions_t_co2_e",
         "total_scope_2_emissions_t_co2_e", "total_emissions_t_co2_e"]
_PERIOD = "reporting_period, reporting_year_start, reporting_year_end, abs_reference_year"

PANEL_CTES = f"""
rollup AS (
  SELECT state, {_PERIOD},
    CAST(count(DISTINCT facility_name) AS BIGINT) AS facility_count,
    CAST(count(DISTINCT reporting_entity) AS BIGINT) AS reporting_entity_count,
    {", ".join(f"CAST(coalesce(sum({c}), 0) AS DOUBLE) AS {c}" for c in _SUMS)},
    CASE WHEN coalesce(sum(electricity_production_mwh), 0) = 0 THEN NULL
         ELSE coalesce(sum(total_emissions_t_co2_e), 0) / sum(electricity_production_mwh) END
      AS emissions_intensity_t_co2_e_per_mwh
  FROM reports GROUP BY state, {_PERIOD}),
calendar AS (
  SELECT printf('%d-%02d', y, (y + 1) % 100) AS reporting_period, CAST(y AS INT) AS reporting_year_start,
         CAST(y + 1 AS INT) AS reporting_year_end, CAST(y + 1 AS INT) AS abs_reference_year
  FROM range({vocab.DEFAULT_START_YEAR}, {vocab.DEFAULT_END_YEAR}) t(y)),
capacity AS (
  SELECT s.state, c.reporting_period, c.reporting_year_start, c.reporting_year_end, c.abs_reference_year,
    CAST(count(DISTINCT s.power_station_name) AS BIGINT) AS cumulative_renewable_power_station_count,
    CAST(coalesce(sum(s.installed_capacity), 0) AS DOUBLE) AS cumulative_renewable_capacity_mw
  FROM stations s JOIN calendar c ON s.accreditation_start_year <= c.reporting_year_end
  WHERE lower({strip('s.suspension_status')}) = 'unsuspended' AND s.accreditation_start_year IS NOT NULL
  GROUP BY s.state, c.reporting_period, c.reporting_year_start, c.reporting_year_end, c.abs_reference_year),
integrated AS (
  SELECT r.*, c.cumulative_renewable_power_station_count, c.cumulative_renewable_capacity_mw,
    {", ".join(f"w.{m}" for m in vocab.MEASURE_COLUMNS)},
    CASE WHEN w.total_businesses_count <> 0 THEN c.cumulative_renewable_capacity_mw / w.total_businesses_count * 1000 END
      AS renewable_capacity_mw_per_1000_businesses,
    CASE WHEN w.employee_income_earners_count <> 0 THEN r.electricity_production_mwh / w.employee_income_earners_count END
      AS electricity_mwh_per_income_earner,
    CASE WHEN w.employee_income_earners_count <> 0 THEN r.total_emissions_t_co2_e / w.employee_income_earners_count END
      AS emissions_t_co2_e_per_income_earner
  FROM rollup r
  LEFT JOIN capacity c ON r.state = c.state AND r.abs_reference_year = c.abs_reference_year
  LEFT JOIN wide w ON r.state = w.state AND r.abs_reference_year = w.abs_reference_year)
"""

_GEO_CTES = f"""
decoded_rows AS (
  SELECT query, provider, fetched_at,
    CASE WHEN http_status = 200 AND provider = 'primary'
              AND json_extract_string(try_cast(body AS JSON), '$.status') = 'OK'
         THEN {{num_plat}}
         WHEN http_status = 200 AND provider = 'fallback'
              AND json_type(try_cast(body AS JSON)) = 'ARRAY'
         THEN {{num_flat}} END AS lat,
    CASE WHEN http_status = 200 AND provider = 'primary'
              AND json_extract_string(try_cast(body AS JSON), '$.status') = 'OK'
         THEN {{num_plng}}
         WHEN http_status = 200 AND provider = 'fallback'
              AND json_type(try_cast(body AS JSON)) = 'ARRAY'
         THEN {{num_flon}} END AS lon
  FROM geocode_responses),
decoded AS (
  SELECT query, provider, bool_or(lat IS NOT NULL AND lon IS NOT NULL) AS hit,
    arg_max(lat, (fetched_at, -lat, -lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS latitude,
    arg_max(lon, (fetched_at, -lat, -lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS longitude
  FROM decoded_rows GROUP BY query, provider)
"""


def _json_num(path: str) -> str:
    t = f"trim(json_extract_string(try_cast(body AS JSON), '{path}'))"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


GEO_CTES = (_GEO_CTES.replace("{num_plat}", _json_num("$.results[0].geometry.location.lat"))
            .replace("{num_plng}", _json_num("$.results[0].geometry.location.lng"))
            .replace("{num_flat}", _json_num("$[0].lat"))
            .replace("{num_flon}", _json_num("$[0].lon")))

_REPORT_COLS = ("nger_row_id, source_file, " + _PERIOD + ", " + ", ".join(vocab.REPORT_COLUMNS)
                + ", facility_name_key, facility_name_canonical, facility_name_core, reporting_entity_key, "
                  "primary_fuel_family")

# One statement per query, each named for the table it computes.
CLEAN_FACILITY_REPORTS_SQL = f"WITH {REPORT_CTES} SELECT {_REPORT_COLS} FROM reports"
CLEAN_STATION_REGISTER_SQL = f"WITH {STATION_CTE} SELECT * FROM stations"
CLEAN_INDICATORS_SQL = f"WITH {INDICATOR_CTES} SELECT * EXCLUDE (row_no) FROM ind_long"
INDICATOR_STATE_YEAR_WIDE_SQL = f"WITH {INDICATOR_CTES} SELECT * FROM wide"
STATE_YEAR_ROLLUP_SQL = f"WITH {REPORT_CTES}, {STATION_CTE}, {INDICATOR_CTES}, {PANEL_CTES} SELECT * FROM rollup"
CUMULATIVE_CAPACITY_SQL = f"WITH {REPORT_CTES}, {STATION_CTE}, {INDICATOR_CTES}, {PANEL_CTES} SELECT * FROM capacity"
INTEGRATED_STATE_YEAR_SQL = f"WITH {REPORT_CTES}, {STATION_CTE}, {INDICATOR_CTES}, {PANEL_CTES} SELECT * FROM integrated"
GEOCODE_RESPONSE_DECODE_SQL = f"WITH {GEO_CTES} SELECT * FROM decoded"

QUERIES: dict[str, str] = {
    "clean_facility_reports": CLEAN_FACILITY_REPORTS_SQL,
    "clean_station_register": CLEAN_STATION_REGISTER_SQL,
    "clean_indicators": CLEAN_INDICATORS_SQL,
    "indicator_state_year_wide": INDICATOR_STATE_YEAR_WIDE_SQL,
    "state_year_rollup": STATE_YEAR_ROLLUP_SQL,
    "cumulative_capacity": CUMULATIVE_CAPACITY_SQL,
    "integrated_state_year": INTEGRATED_STATE_YEAR_SQL,
    "geocode_response_decode": GEOCODE_RESPONSE_DECODE_SQL,
}
