"""A Parquet table split into hash buckets of its key, updated bucket by bucket.

Streaming jobs upsert into these tables from ``foreachBatch``: a micro-batch
names the buckets its keys fall in, the job merges the stored rows of only
those buckets with the batch, and dynamic partition overwrite replaces just
those bucket folders.  The merge is a pure function of (stored rows, batch),
so replaying a micro-batch after a failure writes the same result.  A table of few,
large keys gives each key a folder of its own, so its neighbours stay as they are.

Every replaced bucket also gets one placeholder row, so a bucket whose rows
all went away is still overwritten; readers drop placeholders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.session import Scratch

BUCKET = "_bucket"
PLACEHOLDER = "_placeholder"


@dataclass(frozen=True)
class KeyedTable:
    """Table at ``path`` keyed by ``keys``, split into ``buckets`` hash buckets; None gives every key its own."""

    path: str
    keys: tuple[str, ...]
    schema: StructType
    buckets: int | None = 256

    def bucket_of(self) -> F.Column:
        key = F.xxhash64(*[F.col(k) for k in self.keys])
        return key if self.buckets is None else F.pmod(key, F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows (placeholders removed), in the table schema."""
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return stored.filter(~F.col(PLACEHOLDER)).select(*self.schema.fieldNames())

    def read_buckets(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """Current rows of the given buckets only (partition pruning on the bucket folders)."""
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return (stored.filter(F.col(BUCKET).isin(buckets) & ~F.col(PLACEHOLDER))
                .select(*self.schema.fieldNames()))

    def touched(self, rows: DataFrame) -> list[int]:
        """Bucket numbers of the rows' keys (at most ``buckets`` integers, or one a key)."""
        return sorted(r[0] for r in rows.select(self.bucket_of()).distinct().collect())

    def _with_marks(self, rows: DataFrame, buckets: list[int]) -> DataFrame:
        body = rows.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket_of()).withColumn(
            PLACEHOLDER, F.lit(False))
        marks = rows.sparkSession.createDataFrame([(b,) for b in buckets], f"{BUCKET} {'long' if self.buckets is None else 'int'}").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            F.col(BUCKET), F.lit(True).alias(PLACEHOLDER))
        return body.unionByName(marks)

    def _overwrite(self, marked: DataFrame) -> None:
        (marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))

    def write_buckets(self, rows: DataFrame, buckets: list[int]) -> None:
        """replace_buckets for rows that are not read from this table: they are written once, by the tasks that have them."""
        self._overwrite(self._with_marks(rows, buckets))

    def replace_buckets(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make the given buckets hold exactly ``rows`` (whose keys must fall in them)."""
        # Stage first: the new bucket contents are computed from the same folders they replace.
        staged = Scratch(self._with_marks(rows, buckets), "bucket-stage")
        self._overwrite(staged.rows.repartition(BUCKET))
        staged.drop()

    def upsert(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replace the batch's buckets with ``merge(stored rows of those buckets ∪ batch)``."""
        buckets = self.touched(batch)
        if buckets:
            current = self.read_buckets(batch.sparkSession, buckets)
            self.replace_buckets(merge(current.unionByName(batch.select(*self.schema.fieldNames()))), buckets)
        return buckets
