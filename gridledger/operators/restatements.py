"""How emissions change: between years by facility, and between deliveries of the same reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.cleaning import clean_facility_reports

SMALLEST_CHANGE = 0.001  # smaller amounts are rounding left over from sums


def emissions_change_drivers(reports: DataFrame) -> DataFrame:
    """Each state's change in emissions since the year before, split by what its facilities did.

    Facilities that entered or left count whole.  Those generating in both years
    split into an effect of generation and one of intensity, each weighted by the
    mean of the other; the rest of the change is ``other_effect``.
    """
    facility = ["facility_name_key", "state"]
    rows = reports.filter((F.col("facility_name_key") != "") & F.col("reporting_year_start").isNotNull())
    yearly = rows.groupBy(*facility, "reporting_year_start").agg(
        F.coalesce(F.sum("total_emissions_t_co2_e"), F.lit(0.0)).alias("e"),
        F.coalesce(F.sum("electricity_production_mwh"), F.lit(0.0)).alias("g"))
    # a year's figures serve as its own and as the year before of the next
    later = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    both = yearly.select(*facility, "reporting_year_start", "e", "g", later).groupBy(
        *facility, (F.col("reporting_year_start") + F.col("later")).alias("reporting_year_start")).agg(
        *[F.max(F.when(F.col("later") == k, F.col(c))).alias(f"{c}{1 - k}") for c in ("e", "g") for k in (0, 1)])
    e0, e1, g0, g1 = (F.col(c) for c in ("e0", "e1", "g0", "g1"))
    stayed, generated = e0.isNotNull() & e1.isNotNull(), (g0 > 0) & (g1 > 0)
    parts = {
        "emissions_change": F.coalesce(e1, F.lit(0.0)) - F.coalesce(e0, F.lit(0.0)),
        "entered": F.when(e0.isNull(), e1),
        "left_out": F.when(e1.isNull(), -e0),
        "activity_effect": F.when(generated, (g1 - g0) * (F.try_divide(e0, g0) + F.try_divide(e1, g1)) / 2),
        "intensity_effect": F.when(generated, (F.try_divide(e1, g1) - F.try_divide(e0, g0)) * (g0 + g1) / 2),
        "other_effect": F.when(stayed & ~generated, e1 - e0),
    }
    sums = both.groupBy("state", "reporting_year_start").agg(
        F.count("e0").alias("before"), F.count("e1").alias("now"),
        *[F.coalesce(F.sum(amount), F.lit(0.0)).alias(name) for name, amount in parts.items()])
    return sums.filter("before > 0 and now > 0").select(
        "state", "reporting_year_start",
        *[F.when(F.abs(name) < SMALLEST_CHANGE, 0.0).otherwise(F.col(name)).alias(name) for name in parts])


def panel_vintages(report_cells: DataFrame) -> DataFrame:
    """State-by-period totals as known at the end of each calendar year with deliveries.

    Each file's last delivery of a year is cleaned once and counts until the year
    of the file's next delivery, so no vintage reads the reports again.
    """
    cells = report_cells.withColumn("year", F.year("received_at")).filter("year is not null")
    # the year in front of its name makes each year's delivery a file of its own
    named = F.concat(F.col("year").cast("string"), F.lit("/"), F.col("source_file"))
    cleaned = clean_facility_reports(cells.withColumn("source_file", named).drop("year"), with_row_id=False)
    totals = cleaned.groupBy("source_file", "state", "reporting_period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("electricity_production_mwh").alias("mwh"),
        F.sum("total_emissions_t_co2_e").alias("t"))

    by_year = Window.orderBy("vintage_year")  # a row for each calendar year
    vintages = cells.select(F.col("year").alias("vintage_year")).distinct().withColumn(
        "preceding", F.lag("vintage_year").over(by_year))
    deliveries = cells.select("source_file", "year").distinct().withColumn(
        "until", F.lead("year").over(Window.partitionBy("source_file").orderBy("year")))
    last = vintages.agg(F.max("vintage_year").alias("last"))
    counts_in = deliveries.crossJoin(last).select(
        named.alias("source_file"), F.explode(F.sequence("year", F.coalesce(F.col("until") - 1, "last"))).alias("vintage_year"))
    panel = totals.join(counts_in, "source_file").join(vintages, "vintage_year").groupBy(
        "vintage_year", "preceding", "state", "reporting_period").agg(
        F.sum("n").alias("facility_rows"), F.coalesce(F.sum("mwh"), F.lit(0.0)).alias("electricity_production_mwh"),
        F.coalesce(F.sum("t"), F.lit(0.0)).alias("total_emissions_t_co2_e"))
    row_before = Window.partitionBy("state", "reporting_period").orderBy("vintage_year")
    previous = F.when(F.lag("vintage_year").over(row_before) == F.col("preceding"),
                      F.lag("total_emissions_t_co2_e").over(row_before))
    return panel.select("vintage_year", "state", "reporting_period", "facility_rows", "electricity_production_mwh",
                        "total_emissions_t_co2_e", previous.alias("previous_emissions_t_co2_e"))
