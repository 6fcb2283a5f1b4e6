"""Best-row selection and gap-free surrogate ids.

Best rows are chosen with an aggregate (``min_by`` over an ordering struct), so
partial aggregation runs map-side and a hot key never lands whole in one task.
Ids come in three flavours: a global window for tables with a fixed bound
(states, periods, measures), range partitions plus prefix offsets for tables
that grow with the data, and block offsets for an integer line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.session import materialize, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def best_row_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """Per key, the row with the smallest ordering struct; ``order`` fields ascend."""
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def ids_for_bounded(df: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """1..n by ``order`` with one global window; only for tables of fixed, small size."""
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def ids_for_large(df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """1..n by ``order`` for tables that grow with the data.

    Range-partition on the sort key, number rows inside each partition, and add
    the row counts of all earlier partitions.  The tagged rows are written once
    so the sampled range bounds and the counts describe the same partitions.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ids")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per partition: bounded by n, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return out.withColumn(id_col, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")


def ids_by_blocks(df: DataFrame, group: list[str], line_col: str, id_col: str,
                  block_size: int = 1 << 16, drop_copies: bool = False) -> DataFrame:
    """1..n ordered by (group..., line_col) where line_col is a unique integer per group.

    Lines are cut into blocks of ``block_size`` consecutive line numbers; each
    block is numbered inside its own task and shifted by the counts of earlier
    blocks, so one huge group spreads over many tasks.  With drop_copies, rows
    repeating a (group, line) keep one copy, in the same shuffle.
    """
    blk = F.floor(F.col(line_col) / F.lit(block_size)).cast("long")
    d = df.withColumn("_blk", blk).repartition(*group, "_blk")
    if drop_copies:
        copy = F.row_number().over(Window.partitionBy(*group, "_blk", line_col).orderBy(line_col))
        d = d.withColumn("_copy", copy).filter(F.col("_copy") == 1).drop("_copy")
    d = d.withColumn("_rk", F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(line_col)))
    counts = d.groupBy(*group, "_blk").agg(F.max("_rk").alias("_n"))
    before = Window.orderBy(*group, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: the single-task window sees lines / block_size rows.
    keys = [*group, "_blk"]
    offsets = counts.select(*[F.col(c).alias(f"_of_{c}") for c in keys],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # a group can be null, such as the year of a file without a period label
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
    # broadcast, as the lines would else be shuffled again for a table of one row a block
    out = d.join(F.broadcast(offsets), same).drop(*[f"_of_{c}" for c in keys])
    return out.withColumn(id_col, (F.col("_off") + F.col("_rk")).cast("long")).drop("_blk", "_rk", "_off")
