"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from gridledger.functions import text, values


def _one(spark, expr, inputs, schema="v string"):
    df = spark.createDataFrame([(x,) for x in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number(spark):
    got = _one(spark, values.parse_number,
               ["1,234.5", " 12 ", "-", "NA", None, "1e3", ".5", "12.", "inf", "12abc", "", "+5"])
    assert got == [1234.5, 12.0, None, None, None, 1000.0, 0.5, 12.0, None, None, None, 5.0]


def test_parse_dayfirst_date(spark):
    got = _one(spark, values.parse_dayfirst_date, ["1/2/2015", "31/02/2015", "2016-07-01", "soon", None])
    assert got == [dt.date(2015, 2, 1), None, dt.date(2016, 7, 1), None, None]


def test_strip_and_state_code(spark):
    assert _one(spark, text.strip_ws, ["  ab 　", "x"]) == ["ab", "x"]
    assert _one(spark, text.state_code, [" nsw ", None, "", "Vic"]) == ["NSW", "NAN", "NAN", "VIC"]


def test_normalize_header(spark):
    got = _one(spark, text.normalize_header, ["Total Emissions (t CO2-e)", "  Facility name ", "__State__"])
    assert got == ["total_emissions_t_co2_e", "facility_name", "state"]


def test_name_key_and_mount(spark):
    got = _one(spark, text.name_key, ["Mt. Piper  Power-Station", "A&B Wind Farm", "Summit Solar"])
    assert got == ["mount piper power station", "a and b wind farm", "summit solar"]


def test_fuel_family_fallbacks(spark):
    got = _one(spark, text.fuel_family, [None, "", "nan", "zzz"])
    assert got == ["unknown", "unknown", "unknown", "other"]


def test_ratio_divides_safely(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(values.ratio(F.col("a"), F.col("b"))).collect()] == [0.5, None, None]


def test_period_from_file_name(spark):
    df = spark.createDataFrame([("nger_2019-20.csv",), ("nger_2019-25.csv",), ("notes.csv",)], "f string")
    strict = values.period_from_file_name(F.col("f"), strict=True)
    rows = df.select(*[c.alias(k) for k, c in strict.items()]).collect()
    assert tuple(rows[0]) == ("2019-20", 2019, 2020, 2020)
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == (None, None, None, None)


def test_haversine_matches_python(spark):
    pts = [(-33.86, 151.21, -37.81, 144.96), (0.0, 0.0, 0.0, 0.0), (-12.4, 130.8, -12.41, 130.81)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(values.haversine_km(*[F.col(c) for c in "abcd"])).collect()]
    for (la1, lo1, la2, lo2), g in zip(pts, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        assert math.isclose(g, 2 * values.EARTH_RADIUS_KM * math.asin(math.sqrt(h)), abs_tol=1e-9)
