"""Jobs over the prediction log of a deployed scorer: scores, signals, alignment and quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignal.functions.actions import (
    action_score,
    label_action,
    index_signal,
    normalise_action,
    stance_confidence,
    stance_of_signal,
    stance_tone,
    strict_signal,
)
from barsignal.operators.asof import asof_fill
from barsignal.operators.metrics import classification_report as report_from_pairs
from barsignal.operators.metrics import macro_scores
from barsignal.operators.indicators import SERIES_KEYS, series_frame
from barsignal.params import LABEL_THRESHOLDS, SignalParams
from barsignal.plans.market import clean
from barsignal.sources.predictions import kept_per_bar, newest_per_symbol
from barsignal.sources.tables import load
from barsignal.sources.weights import normalise_weights


def _log(spark, data_dir):
    return load(spark, data_dir, "prediction_log")


def _weights(spark, data_dir):
    return normalise_weights(load(spark, data_dir, "weights"))


def action_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score of each logged action as written (repeats kept)."""
    return _log(spark, data_dir).select("prediction_id", "action", action_score("action").alias("score"))


def weighted_rows(kept: DataFrame, weights: DataFrame, action_col: str = "action_norm") -> DataFrame:
    """Attach weight (0 when missing), score and contribution to per-symbol rows."""
    w = weights.select("symbol", "weight")
    return kept.join(w, "symbol", "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(0.0))
    ).withColumn("score", action_score(action_col)).withColumn(
        "contrib", F.col("score").cast("double") * F.col("weight")
    )


def wss_by_bar_time(log: DataFrame, weights: DataFrame) -> DataFrame:
    kept = weighted_rows(kept_per_bar(log), weights)
    return kept.groupBy("bar_time").agg(
        F.sum("contrib").alias("wss"), F.count(F.lit(1)).alias("n")
    )


def weighted_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar_time: weighted sentiment score of the kept predictions and their count."""
    return wss_by_bar_time(_log(spark, data_dir), _weights(spark, data_dir))


def index_signal_rule(spark: SparkSession, data_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Inclusive and strict index signals of every weighted sentiment score."""
    wss = weighted_sentiment_score(spark, data_dir)
    return wss.select("bar_time", "wss", index_signal("wss", params).alias("signal"),
                      strict_signal("wss", params).alias("strict_signal"))


def stance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display stance, confidence and tone of each index signal."""
    sig = index_signal_rule(spark, data_dir)
    stance = stance_of_signal("signal")
    return sig.select("bar_time", "signal", stance.alias("stance")).select(
        "bar_time", "signal", "stance", stance_confidence("stance").alias("confidence"),
        stance_tone("stance").alias("tone"),
    )


def anchor_timeline(rows: DataFrame, weights: DataFrame, time_col: str) -> DataFrame:
    """Distinct times of the first weights symbol (smallest first_line) that has rows."""
    present = weights.join(rows.select("symbol").distinct(), "symbol", "left_semi")
    first = present.orderBy("first_line", "symbol").limit(1).select("symbol")
    return rows.join(first, "symbol", "left_semi").select(F.col(time_col).alias("t")).distinct()


def aligned_predictions(log: DataFrame, weights: DataFrame) -> DataFrame:
    """Every weights symbol's latest kept prediction at each instant of the anchor timeline."""
    kept = kept_per_bar(log).join(weights.select("symbol"), "symbol", "left_semi")
    timeline = anchor_timeline(kept, weights, "bar_time")
    events = kept.select("symbol", "bar_time", F.col("action_norm").alias("action"), "confidence")
    return asof_fill(timeline, events, "symbol", "bar_time", ["bar_time", "action", "confidence"])


def asof_prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_predictions(_log(spark, data_dir), _weights(spark, data_dir))


def signal_series(aligned: DataFrame, weights: DataFrame, t_col: str = "t",
                  params: SignalParams = SignalParams(), with_predictions: bool = True) -> DataFrame:
    """Per instant: wss, num_symbols, signal and (optionally) the sorted per-symbol detail.
    The detail list per instant is bounded by the number of index symbols."""
    rows = weighted_rows(aligned, weights, "action")
    aggs = [F.sum("contrib").alias("wss"), F.count(F.lit(1)).alias("num_symbols")]
    if with_predictions:
        aggs.append(
            F.sort_array(F.collect_list(F.struct("symbol", "action", "confidence"))).alias("predictions")
        )
    out = rows.groupBy(t_col).agg(*aggs)
    cols = [t_col, "wss", "num_symbols", index_signal("wss", params).alias("signal")]
    if with_predictions:
        cols.append("predictions")
    return out.select(*cols)


def logged_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index signal from the prediction log at every instant of the common timeline."""
    weights = _weights(spark, data_dir)
    aligned = aligned_predictions(_log(spark, data_dir), weights)
    return signal_series(aligned, weights).select("t", "wss", "num_symbols", "signal", "predictions")


def current_contributions(log: DataFrame, weights: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each symbol's newest prediction at ``as_of`` with weight, score and contribution."""
    kept = newest_per_symbol(log, as_of)
    return weighted_rows(kept, weights)


def with_totals(rows: DataFrame, params: SignalParams = SignalParams()) -> DataFrame:
    """Repeat the run totals (wss, n, signal) on every per-symbol row. The rows are one per
    index symbol, so the whole-table window is bounded by the index size."""
    everything = Window.partitionBy()
    return rows.withColumn("wss", F.coalesce(F.sum("contrib").over(everything), F.lit(0.0))).withColumn(
        "n", F.count(F.lit(1)).over(everything)
    ).withColumn("signal", index_signal("wss", params))


def logged_prediction_signal(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Index signal from each symbol's newest logged prediction at ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else None
    rows = current_contributions(_log(spark, data_dir), _weights(spark, data_dir), as_of_col)
    return with_totals(rows).select(
        "symbol", "bar_time", F.col("action_norm").alias("action"), "confidence", "weight", "contrib",
        "wss", "n", "signal",
    )


def rank_by_weight(rows: DataFrame) -> DataFrame:
    """1-based rank by weight descending, then symbol (rows are one per index symbol)."""
    return rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("symbol"))).cast("int")
    )


def contribution_table(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-symbol breakdown of the logged-prediction signal, heaviest weight first."""
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else None
    rows = current_contributions(_log(spark, data_dir), _weights(spark, data_dir), as_of_col)
    return rank_by_weight(rows).select(
        "rank", "symbol", F.col("action_norm").alias("action"), "confidence", "weight", "contrib"
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of symbols currently in each predicted action."""
    kept = newest_per_symbol(_log(spark, data_dir))
    return kept.groupBy(F.coalesce(F.col("action_norm"), F.lit("unknown")).alias("action")).agg(
        F.count(F.lit(1)).alias("symbols")
    )


def decode_probability_map(probabilities: Column) -> tuple[Column, Column]:
    """(decoded action, its probability): the key with the largest value, ties to the
    alphabetically first key."""
    top = F.array_max(F.map_values(probabilities))
    decoded = F.array_min(
        F.transform(F.filter(F.map_entries(probabilities), lambda e: e["value"] == top), lambda e: e["key"])
    )
    return decoded, top


def probability_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged probability map and check it against the logged action."""
    log = _log(spark, data_dir).filter(F.col("probabilities").isNotNull())
    decoded, top = decode_probability_map(F.col("probabilities"))
    out = log.select("prediction_id", "action", decoded.alias("decoded"), top.alias("max_prob"))
    agrees = F.coalesce(normalise_action("action") == F.col("decoded"), F.lit(False))
    return out.select("prediction_id", "decoded", "max_prob", agrees.alias("agrees"))


def realised_labels(bars_1h_clean: DataFrame, thresholds=LABEL_THRESHOLDS) -> DataFrame:
    """(symbol, timestamp, label) of every clean bar with a forward return."""
    fr = series_frame(bars_1h_clean, SERIES_KEYS).select("symbol", "timestamp", "r_next")
    return fr.filter(F.col("r_next").isNotNull()).select(
        "symbol", "timestamp", label_action("r_next", *thresholds).alias("label")
    )


def prediction_pairs(log: DataFrame, labels: DataFrame, per_version: bool = False) -> DataFrame:
    """Kept predictions paired with the label their bar later realised."""
    if per_version:
        payload = [c for c in log.columns if c not in ("symbol", "bar_time", "model_version")]
        kept = log.groupBy("model_version", "symbol", "bar_time").agg(
            F.max_by(F.struct(*payload), F.struct("scored_at", "prediction_id")).alias("_p")
        ).select("model_version", "symbol", "bar_time", F.col("_p.action").alias("action"))
    else:
        kept = kept_per_bar(log).select("model_version", "symbol", "bar_time", "action")
    joined = kept.join(
        labels.withColumnRenamed("timestamp", "bar_time"), ["symbol", "bar_time"]
    ).filter(F.col("action").isNotNull())
    return joined.select("model_version", "symbol", "bar_time", "label",
                         normalise_action("action").alias("prediction"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of logged predictions against realised
    labels, plus accuracy and the macro and weighted averages."""
    labels = realised_labels(clean(spark, data_dir, intervals=["1h"]))
    pairs = prediction_pairs(_log(spark, data_dir), labels)
    return report_from_pairs(pairs)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 and accuracy of logged predictions per scorer version."""
    labels = realised_labels(clean(spark, data_dir, intervals=["1h"]))
    pairs = prediction_pairs(_log(spark, data_dir), labels, per_version=True)
    return macro_scores(pairs, group_cols=["model_version"]).select("model_version", "n", "acc", "f1_macro")
