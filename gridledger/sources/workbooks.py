"""Report workbooks read into sparse cells.

A workbook arrives as rows ``(source_file, sheet_no, row_no, cells)`` whose cells
name their column.  The report is on the first sheet that has a report header near
its top: a notes sheet can come before it, and superseded copies after it.  Its
rows become lines of cells like those of any other report file, so the same
cleaning reads both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sources.report_files import HEADER_SCAN_DEPTH, is_report_header


def dense_cells(cells: Column) -> Column:
    """Texts placed at their column_no, null elsewhere; the first counts where several share a column."""
    placed = F.filter(cells, lambda c: c["column_no"] >= 0)
    columns = F.sequence(F.lit(0), F.array_max(F.transform(placed, lambda c: c["column_no"])))
    texts = F.transform(columns, lambda n: F.get(F.filter(placed, lambda c: c["column_no"] == n), F.lit(0))["text"])
    return F.when(F.size(placed) > 0, texts).otherwise(F.array().cast("array<string>"))


def report_sheets(workbook_rows: DataFrame) -> DataFrame:
    """One row per workbook: sheet_no and header_row_no of its report, null where no sheet holds one."""
    near_top = workbook_rows.filter(F.col("row_no") < HEADER_SCAN_DEPTH)
    at = F.when(is_report_header(dense_cells(F.col("cells"))), F.struct("sheet_no", F.col("row_no").alias("header_row_no")))
    heads = near_top.groupBy("source_file").agg(F.min(at).alias("report"))
    # a workbook whose rows all lie lower has no header either
    files = workbook_rows.select("source_file").distinct()
    return files.join(heads, "source_file", "left").select("source_file", "report.sheet_no", "report.header_row_no")


def report_lines(workbook_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """The reports' lines from their headers on, as (source_file, row_no, cells, received_at).

    Lines without any text are left out, and a repeated row counts once.  A
    workbook has no delivery time of its own; received_at is the same for all.
    """
    rows = workbook_rows.join(sheets, ["source_file", "sheet_no"]).filter(F.col("row_no") >= F.col("header_row_no"))
    filled = rows.filter(F.exists("cells", lambda c: (c["column_no"] >= 0) & (F.coalesce(c["text"], F.lit("")) != "")))
    once = filled.dropDuplicates(["source_file", "row_no"])  # by line, so one long workbook spreads over all tasks
    return once.select("source_file", "row_no", dense_cells(F.col("cells")).alias("cells"),
                       F.lit("1970-01-01").cast("timestamp").alias("received_at"))
