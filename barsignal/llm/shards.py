"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.session import stored


def byte_balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``: consecutive runs in ``order`` of about equal size.

    Rows are range-partitioned and sorted by ``order``; each partition's total gives the bytes
    before it, so a row's position in the whole is the sum of a small table's entry and a running sum
    inside its partition. A row belongs to the shard in whose equal share its first byte falls:
    shards differ by less than the largest row. ``slot`` numbers a shard's rows from 0. Nulls
    in ``order`` come first, a null size counts as 0, rows equal in ``order`` may come in either
    order, and an empty table stays empty. Existing columns ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spread = stored(
        rows.repartitionByRange(*order).select(F.struct("*").alias("row"), F.spark_partition_id().alias("part")),
        "shards",
    )
    keys: list[Column] = [F.col(f"row.`{name}`") for name in order]
    bytes_of = F.coalesce(F.col(f"row.`{size}`"), F.lit(0)).cast("long")
    # One row per partition: small enough for a single task and for broadcasting.
    totals = spread.groupBy("part").agg(F.sum(bytes_of).alias("bytes"), F.count("*").alias("count"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(whole), F.lit(1)).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bytes_before") + F.coalesce(F.sum(bytes_of).over(inside), F.lit(0))
    number = F.col("rows_before") + F.count("*").over(inside)
    share = F.least(F.floor(start / F.col("all_bytes") * shards), F.lit(shards - 1))
    placed = spread.join(F.broadcast(offsets), "part").select("row", share.cast("int").alias("shard"), number.alias("number"))
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
