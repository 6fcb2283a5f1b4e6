"""What the validated facility-station links say about entities and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked(consolidated: DataFrame) -> DataFrame:
    return consolidated.filter(F.col("facility_match_found") & F.col("matched_accreditation_code").isNotNull())


def entity_station_portfolio(consolidated: DataFrame) -> DataFrame:
    """Accredited capacity behind each reporting entity, period and fuel family.

    A station counts once a group, with its greatest capacity there; one that two
    entities report counts for both.  Without any known capacity the sum is 0.
    """
    keys = ["reporting_entity_key", "reporting_period", "matched_fuel_family"]
    rows = _linked(consolidated).filter(F.col("reporting_entity_key") != "")
    stations = rows.groupBy(*keys, "matched_accreditation_code").agg(
        F.max("matched_installed_capacity_mw").alias("mw")).select(
        *keys, F.lit(1).alias("station"), F.lit(0).alias("facility"), "mw")
    facilities = rows.select(*keys, "facility_name_key", "state").distinct().select(
        *keys, F.lit(0).alias("station"), F.lit(1).alias("facility"), F.lit(None).cast("double").alias("mw"))
    return stations.unionByName(facilities).groupBy(*keys).agg(
        F.sum("station").alias("station_count"), F.sum("facility").alias("facility_count"),
        F.coalesce(F.sum("mw"), F.lit(0.0)).alias("capacity_mw"))


def station_capacity_factor(consolidated: DataFrame) -> DataFrame:
    """Reported generation of a station's facilities against what its capacity can generate in the period.

    Periods run from July to June.  A factor below 0 or above 1 is implausible;
    without generation or capacity there is no factor and no verdict against it.
    """
    rows = _linked(consolidated).filter(F.col("reporting_period").isNotNull())
    g = rows.groupBy("matched_accreditation_code", "reporting_period").agg(
        F.count_distinct(F.struct("facility_name_key", "state")).alias("facility_count"),
        F.sum("electricity_production_mwh").alias("generation_mwh"),
        F.max("matched_installed_capacity_mw").alias("capacity_mw"),
        F.max("reporting_year_start").alias("year"))
    july = F.lit(7), F.lit(1)
    hours = 24 * F.date_diff(F.make_date(F.col("year") + 1, *july), F.make_date(F.col("year"), *july))
    factor = F.try_divide(F.col("generation_mwh"), F.col("capacity_mw") * hours)
    return g.withColumn("capacity_factor", factor).select(
        "matched_accreditation_code", "reporting_period", "facility_count", "generation_mwh", "capacity_mw",
        "capacity_factor", F.coalesce(~F.col("capacity_factor").between(0, 1), F.lit(False)).alias("implausible"))
