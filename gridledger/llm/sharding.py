"""Documents dealt into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a hash of their text, so equal texts stand together.  A
size-weighted sample of these keys gives quantile boundaries that cut the order
into ranges; a range that turns out overfull, such as that of a text with very
many copies, is subdivided by doc_id.  The ranges' exact sizes then place every
row in the whole order, and a row's place in bytes names its shard.  So shards
differ by about one document, however the sample fell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.session import Scratch

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 20
ROW_BYTES = 16  # what a row takes besides its text


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of the keys, in which a row counts by its size."""
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    drawn = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 30)) / float(1 << 30)
    at = [i / ranges for i in range(1, ranges)]
    found = rows.where(drawn < chance).agg(F.percentile_approx("key", at, 100 * ranges)).first()[0]
    return sorted(set(found or []))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs.

    size is the text's UTF-8 bytes plus ROW_BYTES, and a null text has no bytes.
    Shards count from 0; slot counts from 0 without gaps within each.  Equal rows
    are interchangeable.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    held = Scratch(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("key")), "shard-keys")
    rows = held.rows
    total = rows.agg(F.sum("size")).first()[0] or 0
    splits = _splitters(rows, total, shards * RANGES_PER_SHARD) if total else []

    # binary search for the number of splitters up to the key
    steps = [1 << k for k in reversed(range(len(splits).bit_length()))]
    table = F.lit(splits) if splits else F.array().cast("array<long>")
    rows = rows.withColumn("splits", table).withColumn("range", F.aggregate(
        F.array(*map(F.lit, steps)) if steps else F.array().cast("array<int>"), F.lit(0),
        lambda at, step: F.when(F.get("splits", at + step - 1) <= F.col("key"), at + step).otherwise(at))).drop("splits")

    full = 2 * total / (shards * RANGES_PER_SHARD)
    sizes = rows.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(max(full, 1))).alias("parts"))
    rows = rows.join(F.broadcast(sizes), "range").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))

    # at most a few ranges for each shard, whatever the number of rows
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("*", F.sum("size").over(within).alias("bytes_to"), F.count(F.lit(1)).over(within).alias("rows_to")).join(
        F.broadcast(offsets), ["range", "part"])
    middle = F.col("bytes_before") + F.col("bytes_to") - F.col("size") / 2
    placed = placed.select("doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
                           (F.col("rows_before") + F.col("rows_to") - 1).alias("place"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
