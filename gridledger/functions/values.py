"""Numeric, date, period and geometry expressions (native Spark functions)."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import null_if_missing, strip_ws

# A plain decimal: optional sign, digits with optional fraction or a fraction
# alone, optional exponent.  Anything else (inf, nan, hex, suffixes) is junk.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PERIOD_LABEL_PATTERN = r"([0-9]{4})-([0-9]{2})"

EARTH_RADIUS_KM = 6371.0088


def parse_number(c: Column) -> Column:
    """Text to double: missing -> null; drop commas, trim; non-decimal text -> null."""
    t = strip_ws(F.replace(null_if_missing(c), F.lit(","), F.lit("")))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_dayfirst_date(c: Column) -> Column:
    """d/M/yyyy (day first) or yyyy-MM-dd to a date; null when missing or impossible."""
    t = strip_ws(null_if_missing(c))
    return (
        F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null or the divisor is 0."""
    return F.try_divide(numerator, denominator)


def period_from_file_name(file_col: Column, strict: bool = False) -> dict[str, Column]:
    """Reporting period columns from a 'YYYY-YY' label inside a file name.

    With strict=True the label is null unless the two-digit end equals the start
    year plus one (mod 100).
    """
    start_txt = F.regexp_extract(file_col, PERIOD_LABEL_PATTERN, 1)
    end_txt = F.regexp_extract(file_col, PERIOD_LABEL_PATTERN, 2)
    start = F.when(start_txt != "", start_txt.cast("int"))
    label = F.when(start_txt != "", F.concat(start_txt, F.lit("-"), end_txt))
    if strict:
        label = F.when(end_txt.try_cast("int") == (start + 1) % 100, label)
        start = F.when(label.isNotNull(), start)
    end = start + 1
    return {
        "reporting_period": label,
        "reporting_year_start": start,
        "reporting_year_end": end,
        "abs_reference_year": end,
    }


def point_wkt(longitude: Column, latitude: Column) -> Column:
    """WKT 'POINT (lon lat)', null if either coordinate is null."""
    return F.when(
        longitude.isNotNull() & latitude.isNotNull(),
        F.concat(F.lit("POINT ("), longitude.cast("string"), F.lit(" "), latitude.cast("string"), F.lit(")")),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
