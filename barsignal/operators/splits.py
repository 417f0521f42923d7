"""Exact chronological splits of pooled rows.

Rows are ranked by (timestamp, symbol) with :func:`~barsignal.operators.positions.with_positions`
(per-hour counts, prefix sums, a row number inside each hour), never with a single global window
over all rows. The cut is computed in double precision, ``floor(n * ratio)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.operators.positions import time_bucket, with_positions


def split_cut(n: int, first_share: float) -> int:
    """Number of rows in the first part: ``floor(n * first_share)`` in double precision."""
    return int(math.floor(float(n) * float(first_share)))


def time_rank(rows: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Add ``_rank``: 1-based position of each row in (timestamp, symbol) order."""
    return with_positions(
        rows, [], ["timestamp", "symbol"], time_bucket("timestamp", bucket_unit), pos_col="_rank"
    )


def time_split(
    rows: DataFrame,
    first_share: float,
    first_label: str,
    second_label: str,
    label_col: str,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Label the first ``floor(n * first_share)`` rows in time order ``first_label``."""
    ranked = time_rank(rows, bucket_unit)
    n = rows.select(F.count(F.lit(1))).scalar()
    cut = F.floor(n.cast("double") * F.lit(float(first_share)))
    return ranked.withColumn(
        label_col, F.when(F.col("_rank") <= cut, F.lit(first_label)).otherwise(F.lit(second_label))
    ).drop("_rank")


def chronological_split(rows: DataFrame, test_ratio: float = 0.2) -> DataFrame:
    """``part`` = train for the first ``floor(n * (1 - test_ratio))`` rows, else test."""
    return time_split(rows, 1.0 - test_ratio, "train", "test", "part")


def baseline_current_split(rows: DataFrame, reference_ratio: float = 0.7) -> DataFrame:
    """``period`` = baseline for the first ``floor(n * reference_ratio)`` rows, else current."""
    return time_split(rows, reference_ratio, "baseline", "current", "period")
