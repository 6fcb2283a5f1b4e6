"""Keep the curated report table and the state-by-period rollup current from a
stream of report file deliveries.

A delivery is every line of one file with one ``received_at``.  Three tables are
kept.  The first two have a folder for each source_file, so a micro-batch only
writes the files of which it brings the latest delivery:

* ``deliveries`` — the raw lines of each file's latest delivery.  A later
  delivery replaces all earlier lines of its file, an older delivery arriving
  late changes nothing, and identical repeated lines count once.
* ``reports`` — the cleaned lines of those deliveries, keyed by
  (source_file, row_no).  Each delivery's header is validated as part of the
  cleaning: a file whose header lacks the facility name or the state gives no
  rows.
* ``rollup`` — the state-by-period rollup; only the (state, period) groups
  whose rows changed are recomputed, from the curated table.

Writes go in an order that makes a replayed micro-batch converge: the groups a
batch affects are recorded first, the raw deliveries are written last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from gridledger import vocab
from gridledger.operators import cleaning, panel
from gridledger.session import Scratch
from gridledger.streaming.keyed_table import KeyedTable

DELIVERY_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("row_no", LongType()),
    StructField("cells", ArrayType(StringType())), StructField("received_at", TimestampNTZType()),
])

REPORT_COLUMNS = ["source_file", "row_no"] + [c for c in cleaning.REPORT_SCHEMA_ORDER
                                             if c not in ("nger_row_id", "source_file")]
_NUMERIC = set(vocab.REPORT_NUMERIC_COLUMNS)
_INTS = {"reporting_year_start", "reporting_year_end", "abs_reference_year"}
REPORT_SCHEMA = StructType([
    StructField(c, LongType() if c == "row_no" else IntegerType() if c in _INTS
                else DoubleType() if c in _NUMERIC else StringType())
    for c in REPORT_COLUMNS
])
ROLLUP_KEYS = ["state", "reporting_period"]


def _rollup_schema() -> StructType:
    fields = [StructField("state", StringType()), StructField("reporting_period", StringType())]
    fields += [StructField(c, IntegerType()) for c in panel.PERIOD_COLUMNS[1:]]
    fields += [StructField("facility_count", LongType()), StructField("reporting_entity_count", LongType())]
    fields += [StructField(c, DoubleType()) for c in panel.ROLLUP_SUMS]
    fields += [StructField("emissions_intensity_t_co2_e_per_mwh", DoubleType())]
    return StructType(fields)


@dataclass(frozen=True)
class ReportTables:
    """Where the stream keeps its three tables (folders under ``root``); the rollup is split into ``buckets``."""

    root: str
    buckets: int = 256

    @property
    def deliveries(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/deliveries", ("source_file",), DELIVERY_SCHEMA, None)

    @property
    def reports(self) -> KeyedTable:
        # Split by source_file alone, like the deliveries, so a file's lines share one folder.
        return KeyedTable(f"{self.root}/reports", ("source_file",), REPORT_SCHEMA, None)

    @property
    def rollup(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/rollup", tuple(ROLLUP_KEYS), _rollup_schema(), self.buckets)

    def pending_groups(self, batch_id: int) -> str:
        return f"{self.root}/_pending_groups/batch={batch_id}"


def current_deliveries(deliveries: KeyedTable, lines: DataFrame) -> DataFrame:
    """(source_file, received_at, stored) of each file whose latest delivery is among ``lines``.

    stored tells that lines of this very delivery are in the table already.
    """
    latest = F.max("received_at")
    arrived = lines.groupBy("source_file").agg(latest.alias("received_at"))
    kept = deliveries.read_buckets(lines.sparkSession, deliveries.touched(arrived)).groupBy("source_file").agg(latest.alias("kept_at"))
    known = arrived.join(kept, "source_file", "left").filter(F.col("kept_at").isNull() | (F.col("received_at") >= F.col("kept_at")))
    return known.select("source_file", "received_at", F.col("kept_at").isNotNull() & (F.col("received_at") == F.col("kept_at"))).toDF(
        "source_file", "received_at", "stored")


def delivered_lines(deliveries: KeyedTable, lines: DataFrame, current: DataFrame) -> DataFrame:
    """Every line, once, of the deliveries ``current``: those in ``lines`` and those that came before."""
    begun = deliveries.touched(current.filter("stored"))
    if begun:
        lines = lines.unionByName(deliveries.read_buckets(lines.sparkSession, begun))
    return lines.join(current, ["source_file", "received_at"], "left_semi").dropDuplicates(["source_file", "row_no"])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cleaned, header-validated report rows of delivered lines without copies, keyed by (source_file, row_no)."""
    cleaned = cleaning.clean_facility_reports(lines, with_row_id=False, copies=False)
    return cleaned.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def apply_batch(tables: ReportTables, batch: DataFrame, batch_id: int, with_rollup: bool = True) -> None:
    """Apply one micro-batch of delivered lines to the three tables."""
    spark = batch.sparkSession
    lines = batch.select(*[F.col(f.name).cast(f.dataType) for f in DELIVERY_SCHEMA.fields])
    deliveries = tables.deliveries
    current = Scratch(current_deliveries(deliveries, lines), "current-deliveries")  # one row a file
    buckets = deliveries.touched(current.rows)
    if not buckets:
        current.drop()
        return
    new_lines = Scratch(delivered_lines(deliveries, lines, current.rows), "delivered-lines")
    new_reports = clean_lines(new_lines.rows)

    if with_rollup:
        staged = Scratch(new_reports, "delivered-reports")
        old_reports = tables.reports.read_buckets(spark, buckets)
        groups = old_reports.select(*ROLLUP_KEYS).unionByName(staged.rows.select(*ROLLUP_KEYS)).distinct()
        pending = tables.pending_groups(batch_id)
        earlier = _read_or_none(spark, pending)  # groups recorded by an interrupted run of this batch
        if earlier is not None:  # taken out of the folder before it is written again; states times periods are few
            groups = spark.createDataFrame(groups.unionByName(earlier).distinct().collect(), groups.schema)
        groups.write.mode("overwrite").parquet(pending)
        groups = spark.read.parquet(pending)
        tables.reports.write_buckets(staged.rows, buckets)
        update_rollup(tables, groups)
        staged.drop()
    else:
        tables.reports.write_buckets(new_reports, buckets)
    deliveries.write_buckets(new_lines.rows, buckets)
    new_lines.drop()
    current.drop()


def update_rollup(tables: ReportTables, groups: DataFrame) -> None:
    """Recompute the rollup rows of the given (state, reporting_period) groups."""
    spark = groups.sparkSession
    rollup = tables.rollup
    touched = sorted(r[0] for r in groups.select(rollup.bucket_of()).distinct().collect())
    if not touched:
        return
    rows = tables.reports.read(spark).join(groups, ROLLUP_KEYS, "left_semi")
    fresh = panel.state_year_rollup(rows)
    kept = rollup.read_buckets(spark, touched).join(groups, ROLLUP_KEYS, "left_anti")
    rollup.replace_buckets(kept.unionByName(fresh.select(*rollup.schema.fieldNames())), touched)


def start(lines_stream: DataFrame, tables: ReportTables, checkpoint_location: str, with_rollup: bool = True,
          trigger: dict | None = None) -> StreamingQuery:
    """Run the delivery upsert (and the rollup) over a streaming DataFrame of report lines."""
    writer = (lines_stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(tables, df, batch_id, with_rollup))
              .option("checkpointLocation", checkpoint_location))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_reports(spark: SparkSession, tables: ReportTables) -> DataFrame:
    return tables.reports.read(spark)


def read_rollup(spark: SparkSession, tables: ReportTables) -> DataFrame:
    return tables.rollup.read(spark)
