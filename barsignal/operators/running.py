"""Running sums, products and maxima over long series without a window over a whole series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.operators.positions import BUCKET

#: Aggregate, how a total of earlier rows joins a later one, and what stands for no rows.
_KINDS = {
    "sum": (F.sum, lambda a, b: a + b, 0),
    "product": (F.product, lambda a, b: a * b, 1.0),
    "max": (F.max, lambda a, b: F.greatest(a, b), None),
}


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column, kind: str,
                 columns: Sequence[str], before: bool = False) -> DataFrame:
    """Replace ``columns`` by their running ``kind`` (sum, product or max) in each ``keys`` group by ``order``.

    A row's own value counts unless ``before`` is set; then a sum starts at 0, a product at 1 and a
    maximum at null. ``bucket`` must not decrease along ``order`` (the day of a leading timestamp, say).
    Totals of earlier buckets come from one row per group and bucket, and only the rows of one bucket
    share a window, so one large group spreads over as many tasks as it has buckets.
    """
    aggregate, joined, nothing = _KINDS[kind]
    rows = df.withColumn(BUCKET, bucket)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, BUCKET).agg(*(aggregate(c).alias(c) for c in columns))
    offsets = totals.select(*keys, BUCKET, *(aggregate(c).over(earlier).alias(f"_before_{c}") for c in columns))
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)

    def value(c: str) -> Column:
        parts = [F.col(f"_before_{c}"), aggregate(c).over(inside)]
        if nothing is not None:
            parts = [F.coalesce(part, F.lit(nothing).cast(df.schema[c].dataType)) for part in parts]
        return joined(*parts)

    return rows.join(offsets, [*keys, BUCKET]).withColumns({c: value(c) for c in columns}).select(*df.columns)
