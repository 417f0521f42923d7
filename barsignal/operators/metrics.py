"""Classification quality from (label, prediction) pairs via the confusion matrix.

Classes are the labels seen as truth or prediction. Precision, recall and F1 are 0 where their
ratio is undefined, so a class that is predicted but never true counts in the macro average with
F1 0. Only the confusion matrix (classes x classes per group) is aggregated after the first,
map-side-combined count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and class: precision, recall, f1, support, tp."""
    g = list(group_cols)
    conf = pairs.groupBy(*g, F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    truth = conf.groupBy(*g, F.col("_l").alias("name")).agg(F.sum("_n").alias("support"))
    pred = conf.groupBy(*g, F.col("_p").alias("name")).agg(F.sum("_n").alias("_predicted"))
    tp = conf.filter(F.col("_l") == F.col("_p")).select(*g, F.col("_l").alias("name"), F.col("_n").alias("tp"))
    classes = truth.join(pred, [*g, "name"], "full").join(tp, [*g, "name"], "left")
    support = F.coalesce("support", F.lit(0)).cast("double")
    tpc = F.coalesce("tp", F.lit(0)).cast("double")
    precision = F.coalesce(F.try_divide(tpc, F.col("_predicted").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tpc, F.col("support").cast("double")), F.lit(0.0))
    base = classes.select(*g, "name", precision.alias("precision"), recall.alias("recall"),
                          support.alias("support"), tpc.alias("tp"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return base.withColumn("f1", f1)


def classification_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
                          group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per class plus ``accuracy``, ``macro avg`` and ``weighted avg``:
    group columns, name, precision, recall, f1, support."""
    g = list(group_cols)
    pc = per_class(pairs, label, prediction, g)
    totals = pc.groupBy(*g).agg(
        F.sum("support").alias("_total"),
        F.sum("tp").alias("_correct"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = F.try_divide(F.col("_correct"), F.col("_total"))
    summary = totals.select(
        *g,
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("_total").alias("support")),
                F.struct(F.lit("macro avg").alias("name"), F.col("_mp").alias("precision"),
                         F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), F.col("_total").alias("support")),
                F.struct(F.lit("weighted avg").alias("name"), F.try_divide(F.col("_wp"), F.col("_total")).alias("precision"),
                         F.try_divide(F.col("_wr"), F.col("_total")).alias("recall"),
                         F.try_divide(F.col("_wf"), F.col("_total")).alias("f1"), F.col("_total").alias("support")),
            )
        ),
    )
    return pc.select(*g, "name", "precision", "recall", "f1", "support").unionByName(summary)


def macro_scores(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: n, acc, f1_macro."""
    g = list(group_cols)
    pc = per_class(pairs, label, prediction, g)
    return pc.groupBy(*g).agg(
        F.sum("support").cast("long").alias("n"),
        F.try_divide(F.sum("tp"), F.sum("support")).alias("acc"),
        F.avg("f1").alias("f1_macro"),
    )
