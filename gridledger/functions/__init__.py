"""Scalar Column expressions: text folding, name keys, numbers, dates, codes."""

from gridledger.functions.text import (
    fuel_family,
    name_canonical,
    name_core,
    name_key,
    normalize_header,
    null_if_missing,
    scrub_place_name,
    state_code,
    strip_ws,
)
from gridledger.functions.values import (
    haversine_km,
    parse_dayfirst_date,
    parse_number,
    period_from_file_name,
    point_wkt,
    ratio,
)

__all__ = [
    "fuel_family", "name_canonical", "name_core", "name_key", "normalize_header",
    "null_if_missing", "scrub_place_name", "state_code", "strip_ws",
    "haversine_km", "parse_dayfirst_date", "parse_number", "period_from_file_name",
    "point_wkt", "ratio",
]
