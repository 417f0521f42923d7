"""A filter of fixed size that leaves out rows a later join would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table; with many more ids than that it lets nearly all rows pass.
FILTER_BITS = 1 << 24


def with_possibly_in(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false where a row's doc_id is certainly not among ``ids``, or null.

    A table of ``FILTER_BITS`` bits is broadcast; it marks some other rows too, but misses none.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")
    words = ids.groupBy(F.floor(slot / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_word", F.floor(slot / 64)).join(F.broadcast(words), "_word", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)) & F.col("doc_id").isNotNull()
    return marked.withColumn(name, found).drop("_word", "_bits")


def possibly_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose doc_id may be among ``ids``, so that fewer texts are shuffled."""
    return with_possibly_in(rows, ids, "_found").where("_found").drop("_found")
