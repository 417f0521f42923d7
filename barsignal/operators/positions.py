"""Exact row positions and bounded window blocks for long, possibly skewed series.

A window partitioned only by series key puts a whole series into one task. When one symbol holds
a large share of all bars that task becomes the bottleneck. The operators here avoid it:

* :func:`with_positions` gives every row its exact 1-based position in its series. It counts rows
  per (series, time bucket), takes prefix sums over that small table, and adds a row number inside
  each bucket, so no window ever spans more than one bucket of one series.
* :func:`with_blocks` cuts each series into blocks of ``block_rows`` consecutive positions and
  copies the ``back`` rows before and the ``ahead`` rows after each block into it as halo rows.
  A row-based window over ``(series, block)`` then sees every neighbour it needs, and the halo rows
  are dropped afterwards, so results equal a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
BLOCK = "_block"
HALO = "_halo"
BUCKET = "_bucket"

DEFAULT_BLOCK_ROWS = 1 << 20


def time_bucket(ts: str, unit: str = "day") -> Column:
    """A bucket that never decreases as ``ts`` grows.

    It is written as a non-nullable expression: otherwise the optimizer infers a null test on
    only one side of the offsets join, the two reads of the input stop being identical, and the
    shuffle feeding both is run twice instead of reused.
    """
    return F.coalesce(F.date_trunc(unit, F.col(ts)), F.lit(0).cast("timestamp"))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    pos_col: str = POS,
) -> DataFrame:
    """Add ``pos_col``: the exact 1-based position of each row in its ``keys`` group by ``order``.

    ``bucket`` must be monotone in ``order`` within a group (e.g. the day of the timestamp that
    leads ``order``). With no ``keys`` the prefix sum runs over the per-bucket counts only, which
    is one row per bucket.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket)
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return (
        b.join(offsets, [*keys, BUCKET])
        .withColumn(pos_col, F.col("_offset") + F.row_number().over(inside))
        .drop("_offset", BUCKET)
    )


def with_blocks(
    df: DataFrame,
    back: int,
    ahead: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    pos_col: str = POS,
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` positions and copy halo rows into neighbours.

    Adds ``_block`` and ``_halo`` (true on copies that belong to another block). Requires
    ``back < block_rows`` and ``ahead < block_rows``.
    """
    if back >= block_rows or ahead >= block_rows:
        raise ValueError("halo must be shorter than a block")
    p = F.col(pos_col) - 1
    own = F.floor(p / block_rows).cast("long")
    offset = p - own * block_rows
    blocks = F.array(own)
    if back > 0:
        blocks = F.when(offset >= block_rows - back, F.array_append(blocks, own + 1)).otherwise(blocks)
    if ahead > 0:
        blocks = F.when(
            (offset < ahead) & (own > 0), F.array_append(blocks, own - 1)
        ).otherwise(blocks)
    return (
        df.withColumn("_own", own)
        .withColumn(BLOCK, F.explode(blocks))
        .withColumn(HALO, F.col(BLOCK) != F.col("_own"))
        .drop("_own")
    )


def block_window(keys: Sequence[str], pos_col: str = POS):
    """The window spec for rows prepared by :func:`with_blocks`."""
    return Window.partitionBy(*keys, BLOCK).orderBy(pos_col)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(HALO, BLOCK)
