"""Making a scorer's logged probabilities truthful."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.operators.splits import time_split
from barsignal.params import ACTIONS_BY_SENTIMENT
from barsignal.plans.logged import realised_labels
from barsignal.plans.market import clean
from barsignal.session import folder_key, output_dir, stored
from barsignal.sources.predictions import distinct_predictions, kept_per_bar
from barsignal.sources.tables import load

STEPS = 100


def sigmoid(a: Column, b: Column, p: Column) -> Column:
    return 1 / (1 + F.exp(-(a * p + b)))


def fit_sigmoids(points: DataFrame) -> dict[str, tuple[float, float]]:
    """For each ``action`` of ``points``, ``a`` and ``b`` that minimise the log loss of
    ``1 / (1 + exp(-(a p + b)))`` against ``hit``.

    Targets are softened by the number of hits and misses, so a perfect scorer gives finite values.
    Newton steps run for all actions at once; each takes one aggregation, and a step that does not lower
    the loss is halved. Where ``p`` never varies, ``a`` is 0.
    """
    counts = points.groupBy("action").agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses"),
                                          (F.min("p") < F.max("p")).alias("varies")).collect()
    target = {r["action"]: ((r["hits"] + 1) / (r["hits"] + 2), 1 / (r["misses"] + 2)) for r in counts}
    varies = {r["action"]: r["varies"] for r in counts}
    at = {}
    for r in counts:
        high, low = target[r["action"]]
        mean = (r["hits"] * high + r["misses"] * low) / (r["hits"] + r["misses"])
        at[r["action"]] = np.array([0.0, math.log(mean / (1 - mean))])
    best: dict[str, tuple] = {}
    step = {action: np.zeros(2) for action in at}
    active = {action for action in at if varies[action]}
    for _ in range(STEPS):
        if not active:
            break
        tried = {action: at[action] + step[action] for action in active}
        lookup = lambda values: F.create_map(*(F.lit(x) for item in values.items() for x in item))[F.col("action")]
        z = lookup({k: float(v[0]) for k, v in tried.items()}) * F.col("p") + lookup({k: float(v[1]) for k, v in tried.items()})
        t = F.when(F.col("hit"), lookup({k: target[k][0] for k in tried})).otherwise(lookup({k: target[k][1] for k in tried}))
        # log(1 + exp(z)) without overflow
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - t * z
        rows = points.where(F.col("action").isin(*tried)).select("action", "p", loss.alias("loss"), (1 / (1 + F.exp(-z))).alias("q"), t.alias("t"))
        w = F.col("q") * (1 - F.col("q"))
        sums = rows.groupBy("action").agg(
            F.sum("loss").alias("loss"), F.sum((F.col("q") - F.col("t")) * F.col("p")).alias("ga"), F.sum(F.col("q") - F.col("t")).alias("gb"),
            F.sum(w * F.col("p") * F.col("p")).alias("aa"), F.sum(w * F.col("p")).alias("ab"), F.sum(w).alias("bb")).collect()
        for r in sums:
            action = r["action"]
            if action in best and r["loss"] > best[action] + 1e-12 * abs(best[action]):
                step[action] = step[action] / 2
            else:
                best[action], at[action] = r["loss"], tried[action]
                hessian = np.array([[r["aa"], r["ab"]], [r["ab"], r["bb"]]]) + 1e-12 * np.eye(2)
                step[action] = -np.linalg.solve(hessian, np.array([r["ga"], r["gb"]]))
            if np.abs(step[action]).max() <= 1e-10 * max(1.0, np.abs(at[action]).max()):
                active.discard(action)
    return {action: (float(a), float(b)) for action, (a, b) in at.items()}


def calibration(pairs: DataFrame, fit_share: float = 0.8) -> DataFrame:
    """Sigmoids fitted to the first ``fit_share`` of ``pairs`` (``symbol``, ``bar_time``, ``label``,
    ``probabilities``) in time order, and mean squared errors on the rest before and after."""
    parts = time_split(pairs.withColumnRenamed("bar_time", "timestamp"), fit_share, "fit", "test", "part")
    actions = F.explode(F.array(*map(F.lit, ACTIONS_BY_SENTIMENT)))
    points = parts.select("part", "label", "probabilities", actions.alias("action")).select(
        "part", "action", F.coalesce(F.try_element_at("probabilities", F.col("action")), F.lit(0.0)).alias("p"), (F.col("label") == F.col("action")).alias("hit"))
    points = stored(points, "calibration-points")
    fitted = fit_sigmoids(points.where("part = 'fit'"))
    spark = pairs.sparkSession
    sigmoids = spark.createDataFrame([(action, *fitted.get(action, (None, None))) for action in ACTIONS_BY_SENTIMENT], "action string, a double, b double")
    hit, test = F.col("hit").cast("double"), F.col("part") == "test"
    error = lambda p: F.avg(F.when(test, (p - hit) * (p - hit)))
    q = sigmoid(F.col("a"), F.col("b"), F.col("p"))
    scores = points.join(F.broadcast(sigmoids), "action").groupBy("action").agg(  # five rows
        F.count_if(~test).alias("n_fit"), F.count_if(test).alias("n_test"), error(F.col("p")).alias("brier_raw"), error(q).alias("brier_calibrated"))
    out = sigmoids.join(scores, "action", "left").fillna(0, ["n_fit", "n_test"])
    return out.select("action", "a", "b", "n_fit", "n_test", "brier_raw", "brier_calibrated")


def calibrated_predictions(log: DataFrame, sigmoids: dict[str, tuple[float, float]]) -> DataFrame:
    """The calibrated probabilities of every logged prediction that has some, rescaled to sum to 1."""
    rows = distinct_predictions(log).where("probabilities is not null")
    raw = [sigmoid(F.lit(a), F.lit(b), F.coalesce(F.try_element_at("probabilities", F.lit(action)), F.lit(0.0))) for action, (a, b) in sigmoids.items()]
    rows = rows.select("prediction_id", "symbol", "bar_time", "model_version", F.array(*raw).alias("q"))
    total = F.aggregate("q", F.lit(0.0), lambda sum_, q: sum_ + q)
    return rows.withColumn("probabilities", F.map_from_arrays(F.array(*map(F.lit, sigmoids)), F.transform("q", lambda q: q / total))).drop("q")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the logged probabilities of a deployed scorer against the labels its bars realised, and show
    whether that made them more truthful. Writes the calibrated probabilities of every prediction."""
    log = load(spark, data_dir, "prediction_log")
    labels = realised_labels(clean(spark, data_dir, intervals=["1h"])).withColumnRenamed("timestamp", "bar_time")
    pairs = kept_per_bar(log).where("action is not null and probabilities is not null").join(labels, ["symbol", "bar_time"])
    result = stored(calibration(pairs.select("symbol", "bar_time", "label", "probabilities")), "calibration")
    sigmoids = {r["action"]: (r["a"], r["b"]) for r in result.where("a is not null").collect()}
    if sigmoids:
        calibrated_predictions(log, sigmoids).write.mode("overwrite").parquet(output_dir(spark, "tables", folder_key(data_dir), "calibrated_predictions"))
    return result
