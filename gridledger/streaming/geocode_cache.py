"""Keep the decoded geocoder cache current from a stream of stored responses.

Responses may arrive in any order.  The cache keeps, per (query, provider),
whether any response was a hit and the coordinates of the latest hit (ties on
fetched_at take the smaller latitude, then longitude), so a late, older hit
never replaces a newer one and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from gridledger.operators.geocode import decode_response_rows
from gridledger.streaming.keyed_table import KeyedTable

CACHE_SCHEMA = StructType([
    StructField("query", StringType()), StructField("provider", StringType()),
    StructField("hit", BooleanType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("hit_fetched_at", TimestampNTZType()),
])
CACHE_COLUMNS = ["query", "provider", "hit", "latitude", "longitude"]


def cache_table(path: str, buckets: int = 256) -> KeyedTable:
    return KeyedTable(path, ("query", "provider"), CACHE_SCHEMA, buckets)


def _as_cache_rows(responses: DataFrame) -> DataFrame:
    d = decode_response_rows(responses)
    return d.select("query", "provider", F.col("is_hit").alias("hit"), "latitude", "longitude",
                    F.when(F.col("is_hit"), F.col("fetched_at").cast("timestamp_ntz")).alias("hit_fetched_at"))


def merge_cache_rows(rows: DataFrame) -> DataFrame:
    """Fold cache rows (stored or new) into one row per (query, provider)."""
    order = F.when(F.col("hit") & F.col("latitude").isNotNull(),
                   F.struct(F.col("hit_fetched_at"), -F.col("latitude"), -F.col("longitude")))
    g = rows.groupBy("query", "provider").agg(
        F.bool_or("hit").alias("hit"),
        F.max_by(F.struct("latitude", "longitude", "hit_fetched_at"), order).alias("c"))
    return g.select("query", "provider", "hit", "c.latitude", "c.longitude", "c.hit_fetched_at")


def apply_batch(table: KeyedTable, responses: DataFrame) -> None:
    """Upsert one micro-batch of raw responses into the cache."""
    batch = merge_cache_rows(_as_cache_rows(responses))  # fold repeats inside the batch first
    table.upsert(batch, merge_cache_rows)


def start(responses_stream: DataFrame, table: KeyedTable, checkpoint_location: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Run the cache upsert over a streaming DataFrame of geocode responses."""
    writer = (responses_stream.writeStream.foreachBatch(lambda df, _id: apply_batch(table, df))
              .option("checkpointLocation", checkpoint_location))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_cache(spark, table: KeyedTable) -> DataFrame:
    return table.read(spark).select(*CACHE_COLUMNS)
