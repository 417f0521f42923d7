"""Backward as-of fill of per-key events onto a shared timeline.

For every timeline instant ``t`` and every key that has an event at or before ``t``, the result
holds the key's latest such event, however old. It is built without an inequality join:

1. Events and instants are cut into time chunks (a day by default).
2. Each key gets one "active" row per chunk from its first event's chunk to the last timeline
   chunk (an ``explode(sequence(...))``, one row per key and chunk).
3. The carry-in of a (key, chunk) is the last event of the earlier chunks: a running ``last``
   over the small per-(key, chunk) table.
4. Instants meet active keys by an equi-join on the chunk, which emits exactly the output grid.
5. Inside each (key, chunk) the carry-in, the events and the grid rows are ordered by time, events
   before instants on ties, and a running ``last(..., ignorenulls)`` fills the grid.

No window spans more than one chunk of one key, so a key with a large share of the events is
spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import StorageLevel

_STEP = {"hour": "interval 1 hour", "day": "interval 1 day", "week": "interval 7 days"}


def asof_fill(
    timeline: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    t_col: str = "t",
    chunk_unit: str = "day",
    tie_break: Sequence[str] = (),
    persist: bool = True,
) -> DataFrame:
    """Rows ``(t_col, key, *payload)``: per instant and key, the latest event with
    ``time <= t_col``. ``timeline`` needs a column ``t_col`` of distinct instants; ``payload``
    may include ``time`` itself. ``tie_break`` orders events that share a time (last wins). Both inputs
    are read several times; they are persisted for that unless the caller has done so and sets
    ``persist`` to false."""
    if chunk_unit not in _STEP:
        raise ValueError(f"chunk_unit must be one of {sorted(_STEP)}")
    payload = list(payload)
    inst = timeline.select(F.col(t_col).alias("_t")).withColumn("_c", F.date_trunc(chunk_unit, "_t"))
    ev = events.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.struct(*[F.col(c) for c in payload]).alias("_v"),
        *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tie_break)],
    ).withColumn("_c", F.date_trunc(chunk_unit, "_t"))

    if persist:
        inst = inst.persist(StorageLevel.MEMORY_AND_DISK)
        ev = ev.persist(StorageLevel.MEMORY_AND_DISK)
    last_chunk = inst.select(F.max("_c")).scalar()
    first_chunks = ev.groupBy("_k").agg(F.min("_c").alias("_first"))
    active = first_chunks.select(
        # A key may begin after the timeline ends; its only chunk is filtered out again.
        "_k", F.explode(F.sequence("_first", F.greatest(last_chunk, "_first"), F.expr(_STEP[chunk_unit]))).alias("_c")
    ).filter(F.col("_c") <= last_chunk)
    active = active.join(inst.select("_c").distinct(), "_c", "left_semi")

    order_ev = [F.col("_t")] + [F.col(f"_tb{i}") for i in range(len(tie_break))]
    chunk_last = ev.groupBy("_k", "_c").agg(F.max_by("_v", F.struct(*order_ev)).alias("_v"))
    carry_w = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        chunk_last.unionByName(active.withColumn("_v", F.lit(None).cast(chunk_last.schema["_v"].dataType)))
        .groupBy("_k", "_c")
        .agg(F.first("_v", ignorenulls=True).alias("_own"))
    )
    carry = carry.select(
        "_k",
        "_c",
        F.last("_own", ignorenulls=True).over(carry_w).alias("_carry"),
    ).join(active, ["_k", "_c"], "left_semi")

    grid = active.join(inst, "_c")
    tb_null = [F.lit(None).cast(ev.schema[f"_tb{i}"].dataType).alias(f"_tb{i}") for i in range(len(tie_break))]
    tb_cols = [F.col(f"_tb{i}") for i in range(len(tie_break))]
    rows = (
        carry.filter(F.col("_carry").isNotNull())
        .select("_k", "_c", F.lit(0).alias("_phase"), F.col("_c").alias("_t"), F.lit(0).alias("_ord"),
                *tb_null, F.col("_carry").alias("_v"))
        .unionByName(
            ev.join(active, ["_k", "_c"], "left_semi").select(
                "_k", "_c", F.lit(1).alias("_phase"), "_t", F.lit(1).alias("_ord"), *tb_cols, "_v"
            )
        )
        .unionByName(
            grid.select(
                "_k", "_c", F.lit(1).alias("_phase"), "_t", F.lit(2).alias("_ord"), *tb_null,
                F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
            )
        )
    )
    w = Window.partitionBy("_k", "_c").orderBy("_phase", "_t", "_ord", *tb_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = rows.withColumn("_fill", F.last("_v", ignorenulls=True).over(w)).filter(
        (F.col("_ord") == 2) & F.col("_fill").isNotNull()
    )
    return filled.select(
        F.col("_t").alias(t_col),
        F.col("_k").alias(key),
        *[F.col(f"_fill.{c}").alias(c) for c in payload],
    )
