"""Running a function over the texts of a DataFrame, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 128


def row_key() -> Column:
    """A key for a document row.  Only rows with the same doc_id and text share it, and those get the same results."""
    return F.xxhash64("doc_id", "text")


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of df followed by further columns."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])


def map_slices(df: DataFrame, prepare: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str | StructType,
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a function to slices of at most ``rows`` rows.

    ``prepare`` runs once a task and returns the function, which gets a record
    batch and returns the columns of ``schema`` as a dict of equally long
    arrays or lists.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = work(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, kind)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null counts as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
