"""Staging views over the curated CSV exports.

The warehouse can be rebuilt from the headed CSV exports alone: each export is
read with the schema of the table it came from (no inference pass over the
data) and exposed as a ``stg_<name>`` temporary view.  All missing exports are
reported together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class MissingExports(FileNotFoundError):
    """Raised, listing every one of them, when curated exports are missing."""


def read_export(spark: SparkSession, path: str, schema: StructType):
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(path))


def staging_views(spark: SparkSession, exports_dir: str, schemas: dict[str, StructType],
                  prefix: str = "stg_") -> list[str]:
    """Register ``<prefix><name>`` views for every export; returns the view names."""
    frames, missing = {}, []
    for name, schema in schemas.items():
        try:
            df = read_export(spark, f"{exports_dir.rstrip('/')}/{name}", schema)
            df.schema  # resolves the path now, so every missing export is found before failing
            frames[name] = df
        except AnalysisException:
            missing.append(name)
    if missing:
        raise MissingExports("missing curated exports: " + ", ".join(missing))
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in frames]
