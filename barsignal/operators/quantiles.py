"""Exact and approximate quantiles of a numeric column.

The exact quantile interpolates linearly at position ``q * (m - 1)`` of the sorted values. It is
found without gathering the column anywhere: while more than ``max_local`` values remain
candidates, ``percentile_approx`` brackets the wanted rank (its rank error is ``1 / accuracy`` of
the candidates) and a count fixes how many values lie below the bracket. Once the bracket holds at
most ``max_local`` values, their distinct values and counts are ranked in one small window and the
wanted ranks are read off. Each round shrinks the candidates by about ``4 / accuracy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _select_ranks(values: DataFrame, col: str, ranks: Sequence[int], below: int) -> list[float]:
    vc = values.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    vc = vc.withColumn("_cum", F.lit(below) + F.sum("_n").over(running))
    row = vc.agg(
        *[F.min(F.when(F.col("_cum") > k, F.col(col))).alias(f"r{i}") for i, k in enumerate(ranks)]
    ).first()
    return [row[f"r{i}"] for i in range(len(ranks))]


def value_at_rank(
    values: DataFrame,
    col: str,
    rank: int,
    total: int,
    accuracy: int = 10000,
    max_local: int = 200_000,
) -> float:
    """The value at 0-based ``rank`` of the sorted non-null ``col`` (``total`` values)."""
    lo = hi = None
    below = 0
    cand = values
    count = total
    eps = 1.0 / accuracy
    while count > max_local:
        target = (rank - below + 0.5) / count
        q_lo, q_hi = target - 2 * eps, target + 2 * eps
        probes = []
        if q_lo > 0:
            probes.append(("lo", q_lo))
        if q_hi < 1:
            probes.append(("hi", q_hi))
        if not probes:
            break
        got = cand.agg(
            F.percentile_approx(col, F.array(*[F.lit(q) for _, q in probes]), accuracy).alias("p")
        ).first()["p"]
        bounds = dict(zip([name for name, _ in probes], got))
        new_lo, new_hi = bounds.get("lo", lo), bounds.get("hi", hi)
        cond = F.lit(True)
        if new_lo is not None:
            cond = cond & (F.col(col) >= new_lo)
        if new_hi is not None:
            cond = cond & (F.col(col) <= new_hi)
        stats = cand.agg(
            F.count_if(F.col(col) < new_lo if new_lo is not None else F.lit(False)).alias("below"),
            F.count_if(cond).alias("inside"),
        ).first()
        if stats["inside"] >= count:
            break
        below += stats["below"]
        lo, hi = new_lo, new_hi
        cand = cand.filter(cond)
        count = stats["inside"]
    return _select_ranks(cand, col, [rank], below)[0]


def exact_quantiles(values: DataFrame, col: str, qs: Sequence[float], **kw) -> tuple[list[float], int]:
    """Linearly interpolated quantiles (position ``q * (m - 1)``) of the non-null ``col``.

    Returns (quantiles, m); quantiles are None when m is 0.
    """
    vals = values.select(F.col(col).cast("double").alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    m = vals.count()
    if m == 0:
        return [None for _ in qs], 0
    positions = [q * (m - 1) for q in qs]
    ranks = sorted({r for p in positions for r in (math.floor(p), min(math.floor(p) + 1, m - 1))})
    if m <= kw.get("max_local", 200_000):
        picked = dict(zip(ranks, _select_ranks(vals, "x", ranks, 0)))
    else:
        picked = {r: value_at_rank(vals, "x", r, m, **kw) for r in ranks}
    out = []
    for p in positions:
        f = math.floor(p)
        lo_v, hi_v = picked[f], picked[min(f + 1, m - 1)]
        out.append(lo_v + (hi_v - lo_v) * (p - f))
    return out, m


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000):
    """``percentile_approx`` quantiles (rank error ``m / accuracy``) and the exact count."""
    row = values.agg(
        F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy).alias("p"),
        F.count(F.col(col)).alias("m"),
    ).first()
    return (list(row["p"]) if row["p"] is not None else [None for _ in qs]), row["m"]
