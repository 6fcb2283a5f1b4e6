"""Vocabularies and default parameters shared by the operators.

The values here must equal the published conventions of the source datasets
(state codes, indicator measure codes, the name-normalisation word lists and the
fuel keyword rules); they are plain data so callers can pass their own.
"""

# Reporting periods run from a start year to an end year (exclusive); the
# default covers 2014-15 up to 2023-24.
DEFAULT_START_YEAR = 2014
DEFAULT_END_YEAR = 2024

# Cell texts treated as missing values (pandas' default NA tokens plus blank).
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

# State indicator file codes: abs_ste_<code>_<state>.csv, code 1..8.
INDICATOR_STATE_CODES = {
    "1": "NSW",
    "2": "VIC",
    "3": "QLD",
    "4": "SA",
    "5": "WA",
    "6": "TAS",
    "7": "NT",
    "8": "ACT",
}

# Indicator measure codes kept, with their output column names.  Output
# columns follow the alphabetical order of the names.
MEASURE_NAMES = {
    "INCOME_4": "employee_income_earners_count",
    "INCOME_3": "total_employee_income_million_aud",
    "INCOME_2": "median_employee_income_aud",
    "INCOME_21": "mean_employee_income_aud",
    "CABEE_5": "total_businesses_count",
    "CABEE_10": "business_entries_count",
    "CABEE_15": "business_exits_count",
    "CABEE_23": "utilities_businesses_count",
}
MEASURE_COLUMNS = sorted(MEASURE_NAMES.values())

# Lower-case state code -> full state name, used in address queries.
STATE_FULL_NAMES = {
    "act": "Australian Capital Territory",
    "nsw": "New South Wales",
    "vic": "Victoria",
    "qld": "Queensland",
    "sa": "South Australia",
    "wa": "Western Australia",
    "tas": "Tasmania",
    "nt": "Northern Territory",
}

# Name-normalisation word lists.
LEGAL_NAME_TOKENS = ("pty", "ltd", "limited", "proprietary", "corporation", "corp", "company", "co")
GENERIC_FACILITY_TOKENS = (
    "solar", "wind", "hydro", "power", "station", "farm", "plant", "battery",
    "renewable", "energy", "project", "projects", "development", "developments",
)
STATE_NAME_TOKENS = ("nsw", "vic", "qld", "sa", "wa", "tas", "nt", "act")
# Fuel words that start a trailing " - <fuel> ..." suffix in station names.
SUFFIX_FUEL_WORDS = ("solar", "wind", "hydro", "battery", "biomass", "gas", "coal", "diesel", "oil")

# Ordered fuel-family rules: the first family with a keyword contained in the
# lower-cased text wins.  Missing, blank or 'nan' text is 'unknown'; no hit is 'other'.
FUEL_FAMILY_RULES = (
    ("solar", ("solar",)),
    ("wind", ("wind",)),
    ("hydro", ("hydro",)),
    ("bioenergy", ("biomass", "biogas", "bagasse", "landfill", "waste")),
    ("battery", ("battery",)),
    ("gas", ("gas",)),
    ("coal", ("coal",)),
    ("liquid_fuel", ("diesel", "oil", "kerosene", "petrol")),
)
# Families eligible for linkage to the renewable power station register.
MATCHABLE_FUEL_FAMILIES = ("solar", "wind", "hydro", "bioenergy")

# Substrings removed, in this order, from facility names before address lookup.
PLACE_NAME_NOISE = ("lfg", "power station", "power plant", "station", "plant")

# Canonical facility report columns, in output order, and the aliases that
# stand in for a column when its own header is absent (priority order).
REPORT_TEXT_COLUMNS = (
    "reporting_entity", "facility_name", "type", "state",
)
REPORT_NUMERIC_COLUMNS = (
    "electricity_production_gj",
    "electricity_production_mwh",
    "total_scope_1_emissions_t_co2_e",
    "total_scope_2_emissions_t_co2_e",
    "total_emissions_t_co2_e",
    "emission_intensity_t_co2_e_mwh",
)
REPORT_TRAILING_COLUMNS = ("grid_connected", "grid", "primary_fuel", "important_notes")
REPORT_COLUMNS = REPORT_TEXT_COLUMNS + REPORT_NUMERIC_COLUMNS + REPORT_TRAILING_COLUMNS
REPORT_COLUMN_ALIASES = {
    "reporting_entity": ("controlling_corporation",),
    "total_scope_1_emissions_t_co2_e": ("scope_1_t_co2_e",),
    "total_scope_2_emissions_t_co2_e": ("total_scope_2_emissions_t_co2_e_2", "scope_2_t_co2_e"),
    "emission_intensity_t_co2_e_mwh": ("emission_intensity_t_mwh",),
    "grid_connected": ("grid_connected2",),
}

# Matching tiers in cascade order: (tier name, facility key, station key, uses fuel family).
MATCH_TIERS = (
    ("exact_name_state", "facility_name_key", "power_station_name_key", False),
    ("canonical_name_state", "facility_name_canonical", "power_station_name_canonical", False),
    ("core_name_state_fuel", "facility_name_core", "power_station_name_core", True),
)

# Register attributes copied onto a facility row as candidate_* / matched_*.
STATION_ATTRIBUTES = (
    ("power_station_name", "power_station_name"),
    ("accreditation_code", "accreditation_code"),
    ("installed_capacity_mw", "installed_capacity"),
    ("postcode", "postcode"),
    ("fuel_source", "fuel_source_s"),
    ("accreditation_start_date", "accreditation_start_date"),
    ("accreditation_start_year", "accreditation_start_year"),
    ("suspension_status", "suspension_status"),
    ("baseline_mwh", "baseline_mwh"),
    ("fuel_family", "fuel_family"),
)

GEOCODE_PROVIDERS = ("primary", "fallback")
