"""Delivered facility report files held as lines of cells.

A report file arrives as rows ``(source_file, row_no, cells, received_at)``.
Headers drift between files (names, aliases, order, title rows above them), so
every file is mapped to the canonical columns by *its own* header: the mapping
is a small per-file table of cell positions, and data lines pick their cells by
position.  No header is ever applied to another file's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.text import normalize_header

HEADER_SCAN_DEPTH = 10


def latest_delivery(report_cells: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery (received_at); copies still present."""
    latest = report_cells.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return report_cells.join(latest, ["source_file", "received_at"], "left_semi")


def is_workbook(file_col="source_file"):
    return F.lower(F.col(file_col)).endswith(".xlsx")


def top_lines(report_cells: DataFrame, depth: int = HEADER_SCAN_DEPTH) -> DataFrame:
    """Each delivery's lines with its ``depth`` lowest distinct line numbers.

    Spark applies a rank that is only held against a limit before it shuffles, so
    no more than these lines leave the tasks that read them.
    """
    place = F.dense_rank().over(Window.partitionBy("source_file", "received_at").orderBy("row_no"))
    return report_cells.withColumn("_place", place).filter(F.col("_place") <= depth).drop("_place")


def is_report_header(cells: Column) -> Column:
    """Whether a line's normalised cells hold facility_name and reporting_entity or state."""
    names = F.transform(cells, normalize_header)
    return F.array_contains(names, "facility_name") & (F.array_contains(names, "reporting_entity") | F.array_contains(names, "state"))


def header_rows(report_cells: DataFrame, scan_depth: int = HEADER_SCAN_DEPTH) -> DataFrame:
    """One row per file: received_at of its latest delivery, header_row_no and header_cells (null without a header).

    A delimited file's header is line 0.  A workbook's header is the first of its
    ``scan_depth`` lowest-numbered lines whose cells are those of a report header,
    else its lowest line.  Takes one scan.
    """
    found = F.coalesce(is_report_header(F.col("cells")), F.lit(False))
    order = F.when(is_workbook(), F.struct(~found, "row_no")).when(F.col("row_no") == 0, F.struct(F.lit(False), "row_no"))
    deliveries = top_lines(report_cells, scan_depth).groupBy("source_file", "received_at").agg(
        F.min_by(F.struct("row_no", "cells"), order).alias("head"))
    latest = deliveries.groupBy("source_file").agg(F.max(F.struct("received_at", "head")).alias("last"))
    return latest.select("source_file", "last.received_at", F.col("last.head.row_no").alias("header_row_no"),
                         F.col("last.head.cells").alias("header_cells"))


def header_names(headers: DataFrame) -> DataFrame:
    """(source_file, position, raw_header, header_name) for every header cell."""
    cells = headers.select("source_file", F.posexplode("header_cells").alias("position", "raw_header"))
    return cells.withColumn("header_name", normalize_header(F.col("raw_header")))


def alias_candidates(spark) -> DataFrame:
    """Fixed table (column_name, source_header, priority): own name first, then aliases."""
    rows = []
    for target in vocab.REPORT_COLUMNS:
        rows.append((target, target, 0))
        for i, alias in enumerate(vocab.REPORT_COLUMN_ALIASES.get(target, ()), start=1):
            rows.append((target, alias, i))
    return spark.createDataFrame(rows, "column_name string, source_header string, priority int")


def column_mapping(headers: DataFrame) -> DataFrame:
    """Per file and canonical column: the normalised header used and its position.

    The column's own name wins; otherwise the first alias present.  A name that
    occurs twice counts at its leftmost position.
    """
    names = header_names(headers).filter(F.col("header_name").isNotNull() & (F.col("header_name") != ""))
    first = names.groupBy("source_file", F.col("header_name").alias("source_header")).agg(
        F.min("position").alias("position"))
    cands = F.broadcast(alias_candidates(headers.sparkSession))  # fixed size
    best = first.join(cands, "source_header").groupBy("source_file", "column_name").agg(
        F.min_by(F.struct("source_header", "position"), F.col("priority")).alias("m"))
    return best.select("source_file", "column_name", F.col("m.source_header").alias("source_header"),
                       F.col("m.position").cast("int").alias("position"))


def position_table(headers: DataFrame) -> DataFrame:
    """headers with a p_<column> cell position per canonical column, null where a file lacks it, instead of header_cells.

    Chosen as by ``column_mapping``, from the header alone.
    """
    names = headers.withColumn("_names", F.transform("header_cells", normalize_header))

    def position(column: str) -> Column:
        known = [column, *vocab.REPORT_COLUMN_ALIASES.get(column, ())]
        return F.coalesce(*[F.nullif(F.array_position("_names", name), F.lit(0)) for name in known]) - 1

    return names.select("source_file", "received_at", "header_row_no",
                        *[position(c).cast("int").alias(f"p_{c}") for c in vocab.REPORT_COLUMNS])


def data_lines(report_cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery below its header, with raw_<column> cells picked by position.

    A line shorter than a position, or a column the file lacks, gives null.
    Lines also have the other columns of ``positions``, which hold what is known of their file.
    """
    j = report_cells.join(positions, ["source_file", "received_at"]).filter(F.col("row_no") > F.col("header_row_no"))
    picked = [F.get(F.col("cells"), F.col(f"p_{c}")).alias(f"raw_{c}") for c in vocab.REPORT_COLUMNS]
    keep = [c for c in positions.columns if c not in ("source_file", "received_at", "header_row_no")]
    return j.select("source_file", "row_no", "received_at", *picked, *keep)


def report_header_detect(report_cells: DataFrame) -> DataFrame:
    """Per file: header_row_no, header_width and the number of distinct data lines."""
    heads = header_rows(report_cells).filter(F.col("header_row_no").isNotNull())
    below = report_cells.select("source_file", "received_at", "row_no").join(
        heads.select("source_file", "received_at", "header_row_no"), ["source_file", "received_at"]).filter(
        F.col("row_no") > F.col("header_row_no"))
    counts = below.groupBy("source_file").agg(F.count_distinct("row_no").alias("data_lines"))
    return heads.join(counts, "source_file", "left").select(
        "source_file",
        F.col("header_row_no").cast("long"),
        F.size("header_cells").cast("int").alias("header_width"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
    )


def report_header_names(report_cells: DataFrame) -> DataFrame:
    """Distinct raw header cell texts with their snake-case names."""
    heads = header_rows(report_cells)
    return (header_names(heads).filter(F.col("raw_header").isNotNull())
            .select("raw_header", "header_name").distinct())


def report_column_mapping(report_cells: DataFrame) -> DataFrame:
    return column_mapping(header_rows(report_cells))
