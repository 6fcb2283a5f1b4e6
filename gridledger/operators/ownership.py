"""Which reporting entity operated each facility, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def facility_operator_history(reports: DataFrame) -> DataFrame:
    """One row per facility, entity and unbroken run of the facility's reported years.

    A year in which nobody reports the facility does not break a run; a year in
    which only others do, does.  Entities that report it together each have a run.
    """
    facility, entity = ["facility_name_key", "state"], "reporting_entity_key"
    rows = reports.filter((F.col("facility_name_key") != "") & (F.col(entity) != "") & F.col("reporting_year_start").isNotNull())
    years = rows.groupBy(*facility, entity, F.col("reporting_year_start").alias("year")).agg(
        F.sum("total_emissions_t_co2_e").alias("emissions"))
    # in a run, the facility's and the entity's year numbers rise together
    of_facility, of_entity = Window.partitionBy(*facility), Window.partitionBy(*facility, entity)
    numbered = years.withColumn("latest", F.max("year").over(of_facility)).withColumn(
        "run", F.dense_rank().over(of_facility.orderBy("year"))).withColumn(
        "run", F.col("run") - F.row_number().over(of_entity.orderBy("year")))
    return numbered.groupBy(*facility, entity, "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("reported_years"),
        F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions_t_co2_e"),
        (F.max("year") == F.max("latest")).alias("is_current")).drop("run")
