"""Scoring jobs: current predictions, the index signal now and over history, and requests."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignal.functions.timecols import plus_interval
from barsignal.models.bundle import Bundle
from barsignal.operators.asof import asof_fill
from barsignal.operators.indicators import series_frame
from barsignal.operators.positions import POS
from barsignal.params import FEATURE_COLUMNS, FeatureParams, RunParams, SignalParams
from barsignal.plans.logged import rank_by_weight, signal_series, weighted_rows, with_totals
from barsignal.plans.market import clean
from barsignal.plans.modelling import champion_bundle, data_key
from barsignal.session import output_dir
from barsignal.sources.reports import write_report
from barsignal.sources.requests import explode_bars, parse_bar_requests, validate_bar_requests, vector_status
from barsignal.sources.tables import load
from barsignal.sources.weights import normalise_weights, universe

LATEST_FIELDS = ("timestamp", *FEATURE_COLUMNS)


def scorable_rows(bars: DataFrame, bundle: Bundle, keys=("symbol", "interval"), order: str = "timestamp",
                  params: FeatureParams | None = None) -> DataFrame:
    """Labelled rows (bundle thresholds and windows) with the time the next bar makes them usable."""
    params = params or bundle.windows
    t1, t2 = float(bundle.meta["t1"]), float(bundle.meta["t2"])
    if not 0 < t1 < t2:
        raise ValueError(f"bundle label thresholds need 0 < t1 < t2, got {t1}, {t2}")
    sf = series_frame(bars, list(keys), params, order_col=order)
    rows = sf.filter((F.col(POS) > params.longest) & F.col("r_next").isNotNull())
    return rows.dropna(subset=list(FEATURE_COLUMNS))


def component_rows(spark: SparkSession, data_dir: str, bundle: Bundle, run: RunParams = RunParams()) -> DataFrame:
    uni = universe(load(spark, data_dir, "weights"), run.max_symbols)
    symbols = [r["symbol"] for r in uni.collect()]
    bars = clean(spark, data_dir, intervals=[run.interval], symbols=symbols)
    latest = scorable_rows(bars, bundle).groupBy("symbol").agg(
        F.max_by(F.struct(*LATEST_FIELDS), F.col("timestamp")).alias("_r")
    ).select("symbol", *[F.col(f"_r.{c}").alias(c) for c in LATEST_FIELDS])
    last_bar = bars.groupBy("symbol", "interval").agg(F.max("timestamp").alias("_last"))
    scored = bundle.score_rows(latest)
    return scored.join(last_bar, "symbol").select(
        "symbol", "timestamp", "action", "confidence", "probabilities",
        plus_interval("_last", "interval").alias("timestamp_next"),
    )


def component_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe symbol's action from its latest usable labelled bar (champion model)."""
    return component_rows(spark, data_dir, champion_bundle(spark, data_dir))


def signal_now(predictions: DataFrame, weights: DataFrame, params: SignalParams = SignalParams()) -> DataFrame:
    rows = weighted_rows(predictions, weights, "action")
    return rank_by_weight(with_totals(rows, params)).select(
        "rank", "symbol", "action", "confidence", "weight", "contrib", "wss", "signal", "n"
    )


def index_signal_now(spark: SparkSession, data_dir: str, bundle: Bundle | None = None) -> DataFrame:
    """Weighted sentiment score and BUY / SELL / HOLD signal of the current predictions, with
    each symbol's contribution; writes the signal report with its time."""
    bundle = bundle or champion_bundle(spark, data_dir)
    preds = component_rows(spark, data_dir, bundle)
    weights = normalise_weights(load(spark, data_dir, "weights"))
    out = signal_now(preds, weights)
    return write_report(out, output_dir(spark, "reports", data_key(data_dir), "signal"))


def backtest_series(bars: DataFrame, weights: DataFrame, scored: DataFrame, params: SignalParams = SignalParams(),
                    with_predictions: bool = True) -> DataFrame:
    """The index signal at each bar time of the first weights symbol that has bars, from every symbol's latest
    scored row (``symbol``, ``usable_at``, ``action``, ``confidence``) that was usable then."""
    with_bars = weights.join(bars.select("symbol").distinct(), "symbol", "left_semi")
    anchor = with_bars.orderBy("first_line", "symbol").limit(1).select("symbol")
    timeline = bars.join(anchor, "symbol", "left_semi").select(F.col("timestamp").alias("t")).distinct()
    aligned = asof_fill(timeline, scored, "symbol", "usable_at", ["action", "confidence"])
    series = signal_series(aligned, weights, params=params, with_predictions=with_predictions)
    return series.select(F.col("t").alias("timestamp"), "wss", "signal", "num_symbols", *["predictions"] * with_predictions)


def signal_backtest(spark: SparkSession, data_dir: str, params: SignalParams = SignalParams(),
                    run: RunParams = RunParams(), bundle: Bundle | None = None) -> DataFrame:
    """The index signal at every past instant of the anchor timeline, each symbol contributing
    its latest row usable then (in-sample: training rows are scored too)."""
    bundle = bundle or champion_bundle(spark, data_dir)
    weights = normalise_weights(load(spark, data_dir, "weights"))
    uni = universe(load(spark, data_dir, "weights"), run.max_symbols)
    symbols = [r["symbol"] for r in uni.collect()]
    bars = clean(spark, data_dir, intervals=[run.interval])
    rows = scorable_rows(bars.filter(F.col("symbol").isin(symbols)), bundle)
    scored = bundle.score_rows(rows.select("symbol", "timestamp", "next_timestamp", *FEATURE_COLUMNS)).select(
        "symbol", F.col("next_timestamp").alias("usable_at"), "action", "confidence"
    )
    return backtest_series(bars, weights, scored, params)


def bar_request_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Bars of valid requests in list order; invalid requests go to the quarantine table."""
    bars, quarantine = validate_bar_requests(load(spark, data_dir, "bar_requests"))
    path = quarantine_path or output_dir(spark, "quarantine", data_key(data_dir), "bar_requests")
    quarantine.write.mode("overwrite").parquet(path)
    return bars


def score_requests(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """One row per request: status (ok, short, invalid) and the prediction for ok requests.

    Bars are ordered by time (nulls last), then list position; the row scored is the labelled
    row latest in that order.
    """
    parsed = parse_bar_requests(requests)
    bars = explode_bars(parsed.filter(F.col("reason").isNull()))
    # A request's history is bounded by its body, so ordering within a request is a small window.
    order = Window.partitionBy("request_id").orderBy(F.col("ts").asc_nulls_last(), F.col("position"))
    ordered = bars.withColumn("_order", F.row_number().over(order)).withColumnRenamed("ts", "timestamp")
    rows = scorable_rows(ordered, bundle, keys=("request_id",), order="_order")
    latest = rows.groupBy("request_id").agg(
        F.max_by(F.struct("symbol", *FEATURE_COLUMNS), F.col("_order")).alias("_r")
    ).select("request_id", *[F.col(f"_r.{c}").alias(c) for c in ("symbol", *FEATURE_COLUMNS)])
    scored = bundle.score_rows(latest).select("request_id", "action", "confidence", "probabilities")
    out = parsed.select("request_id", "symbol", "reason").join(scored, "request_id", "left")
    status = F.when(F.col("reason").isNotNull(), "invalid").when(F.col("action").isNull(), "short").otherwise("ok")
    return out.select("request_id", "symbol", status.alias("status"), "action", "confidence", "probabilities")


def score_bar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged bar-history request with the champion model."""
    return score_requests(load(spark, data_dir, "bar_requests"), champion_bundle(spark, data_dir))


def score_vectors(requests: DataFrame, bundle: Bundle) -> DataFrame:
    status = vector_status(F.col("features"), bundle.input_length)
    marked = requests.withColumn("status", status).withColumn("symbol", F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")))
    ok = marked.filter(F.col("status") == "ok").select("request_id", array_to_vector("features").alias("features"))
    scored = bundle.score_vectors(ok).select("request_id", F.col("action").alias("prediction"), "confidence",
                                             "probabilities")
    return marked.select("request_id", "symbol", "status").join(scored, "request_id", "left").select(
        "request_id", "symbol", "status", "prediction", "confidence", "probabilities",
        F.lit(bundle.meta.get("model_version")).alias("model_version"),
    )


def score_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged ready-made input vectors; wrong shapes get status ``invalid``."""
    return score_vectors(load(spark, data_dir, "feature_requests"), champion_bundle(spark, data_dir))
