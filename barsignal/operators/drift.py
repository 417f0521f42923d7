"""Two-sample Kolmogorov-Smirnov drift test per feature.

The statistic is exact: ``max_x |F_ref(x) - F_cur(x)|`` with equal values grouped. Values are
counted per (feature, distinct value) with map-side combining, then cut into monotone value
buckets, so the running sums run per (feature, bucket) with bucket offsets from a small
prefix-sum table instead of one task per feature. The p-value is the asymptotic Kolmogorov
series with Stephens' small-sample correction, written as a Column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic p-value of the two-sample KS statistic ``d`` for sample sizes ``n`` and ``m``."""
    e = (n * m).cast("double") / (n + m).cast("double")
    se = F.sqrt(e)
    lam = (se + F.lit(0.12) + F.lit(0.11) / se) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def ks_drift(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str = "period",
    reference: str = "baseline",
    current: str = "current",
    alpha: float = 0.05,
    buckets: int = 256,
) -> DataFrame:
    """One row per feature: feature, ks_stat, p_value, drift_flag, n_ref, n_cur."""
    spark = rows.sparkSession
    long = rows.select(
        F.col(group_col).alias("_g"),
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
            )
        ),
    ).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    is_ref = (F.col("_g") == reference).cast("long")
    is_cur = (F.col("_g") == current).cast("long")
    per_value = long.groupBy("feature", "value").agg(F.sum(is_ref).alias("a"), F.sum(is_cur).alias("b"))
    sizes = per_value.groupBy("feature").agg(F.sum("a").alias("n_ref"), F.sum("b").alias("n_cur"))

    # Value buckets: equal widths on asinh(value), which is monotone and compresses heavy tails,
    # so bucket numbers follow value order and stay reasonably balanced. Plain arithmetic keeps
    # the assignment inside generated code.
    squashed = F.asinh(F.col("value"))
    ranges = per_value.groupBy("feature").agg(F.min(squashed).alias("_lo"), F.max(squashed).alias("_hi"))
    bucketed = per_value.join(ranges, "feature").select(
        "feature",
        "value",
        "a",
        "b",
        F.when(F.col("_hi") > F.col("_lo"), F.width_bucket(squashed, F.col("_lo"), F.col("_hi"), F.lit(buckets)))
        .otherwise(F.lit(0)).alias("_bk"),
    )
    per_bucket = bucketed.groupBy("feature", "_bk").agg(F.sum("a").alias("_ba"), F.sum("b").alias("_bb"))
    before = Window.partitionBy("feature").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "feature",
        "_bk",
        F.coalesce(F.sum("_ba").over(before), F.lit(0)).alias("_oa"),
        F.coalesce(F.sum("_bb").over(before), F.lit(0)).alias("_ob"),
    )
    running = Window.partitionBy("feature", "_bk").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = (
        bucketed.join(offsets, ["feature", "_bk"])
        .select(
            "feature",
            (F.col("_oa") + F.sum("a").over(running)).alias("_ca"),
            (F.col("_ob") + F.sum("b").over(running)).alias("_cb"),
        )
        .join(sizes, "feature")
    )
    stat = cdf.groupBy("feature").agg(
        F.max(F.abs(F.try_divide(F.col("_ca"), F.col("n_ref")) - F.try_divide(F.col("_cb"), F.col("n_cur")))).alias("_d")
    )
    names = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")
    out = names.join(sizes, "feature", "left").join(stat, "feature", "left")
    n_ref = F.coalesce(F.col("n_ref"), F.lit(0)).cast("long")
    n_cur = F.coalesce(F.col("n_cur"), F.lit(0)).cast("long")
    valid = (n_ref > 0) & (n_cur > 0)
    p = ks_pvalue(F.col("_d"), n_ref, n_cur)
    return out.select(
        "feature",
        F.when(valid, F.col("_d")).alias("ks_stat"),
        F.when(valid, p).alias("p_value"),
        F.coalesce(F.when(valid, p < alpha), F.lit(False)).alias("drift_flag"),
        n_ref.alias("n_ref"),
        n_cur.alias("n_cur"),
        "_order",
    ).orderBy("_order").drop("_order")


def top_drifted(drift: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest KS statistics, nulls dropped; rank, feature, ks_stat."""
    kept = drift.filter(F.col("ks_stat").isNotNull()).orderBy(F.desc("ks_stat"), "feature").limit(n)
    return kept.select(
        F.row_number().over(Window.orderBy(F.desc("ks_stat"), "feature")).cast("int").alias("rank"),
        "feature",
        "ks_stat",
    )
