"""Monitoring and promotion: feature drift, champion quality on the current period, the gate,
and the one-run train / signal / monitor / gate job."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.models.bundle import Bundle, bundle_exists, load_bundle, save_bundle
from barsignal.operators.drift import ks_drift, top_drifted
from barsignal.operators.metrics import classification_report, macro_scores
from barsignal.operators.splits import baseline_current_split as split_periods
from barsignal.params import FEATURE_COLUMNS, RunParams
from barsignal.plans import market
from barsignal.plans.logged import rank_by_weight, weighted_rows, with_totals
from barsignal.plans.modelling import champion_bundle, data_key, train
from barsignal.plans.scoring import component_rows, scorable_rows, signal_now
from barsignal.plans.training import usable_rows, pooled, universe_series
from barsignal.plans.weights import refresh_weights, universe_quality
from barsignal.session import output_dir
from barsignal.sources.bars import write_clean_bars
from barsignal.sources.reports import write_report
from barsignal.sources.tables import contents_key, load
from barsignal.sources.weights import normalise_weights

REPORT_COLUMNS = ("kind", "name", "ks_stat", "p_value", "drift_flag", "precision", "recall", "f1", "support")


def periods(spark: SparkSession, data_dir: str, run: RunParams = RunParams()) -> DataFrame:
    return split_periods(pooled(spark, data_dir, run).rows, run.reference_ratio)


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift of each model input feature between the baseline and current periods."""
    run = RunParams()
    series, _ = universe_series(spark, data_dir, run)
    rows = usable_rows(series, run.features).select("symbol", "timestamp", *FEATURE_COLUMNS)
    return ks_drift(split_periods(rows, run.reference_ratio), FEATURE_COLUMNS)


def top_drifted_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` features with the largest KS statistic."""
    return top_drifted(feature_drift_ks(spark, data_dir), n)


def monitoring_rows(rows_with_period: DataFrame, bundle: Bundle) -> tuple[DataFrame, DataFrame]:
    """(drift rows, quality rows) of the report, each already in report columns."""
    drift = ks_drift(rows_with_period, FEATURE_COLUMNS)
    current = rows_with_period.filter(F.col("period") == "current").withColumnRenamed("action", "label")
    scored = bundle.score_rows(current).select("label", F.col("action").alias("prediction"))
    quality = classification_report(scored)
    null_d = F.lit(None).cast("double")
    drift_rows = drift.select(
        F.lit("drift").alias("kind"), F.col("feature").alias("name"), "ks_stat", "p_value", "drift_flag",
        null_d.alias("precision"), null_d.alias("recall"), null_d.alias("f1"), null_d.alias("support"),
    )
    quality_rows = quality.select(
        F.lit("quality").alias("kind"), "name", null_d.alias("ks_stat"), null_d.alias("p_value"),
        F.lit(None).cast("boolean").alias("drift_flag"), "precision", "recall", "f1", "support",
    )
    return drift_rows, quality_rows


def write_monitoring(spark: SparkSession, base: str, drift_rows: DataFrame, quality_rows: DataFrame) -> DataFrame:
    drift_rows = write_report(drift_rows, f"{base}/drift")
    quality_rows = write_report(quality_rows, f"{base}/quality")
    top = top_drifted(drift_rows.select(F.col("name").alias("feature"), "ks_stat"))
    write_report(top, f"{base}/top_drift")
    return drift_rows.unionByName(quality_rows)


def monitoring_report(spark: SparkSession, data_dir: str, bundle: Bundle | None = None) -> DataFrame:
    """Drift of the 11 features between periods and champion quality on the current period;
    writes the drift table, the quality report and the top drifted features."""
    bundle = bundle or champion_bundle(spark, data_dir)
    drift_rows, quality_rows = monitoring_rows(periods(spark, data_dir), bundle)
    base = output_dir(spark, "reports", data_key(data_dir), "monitoring")
    return write_monitoring(spark, base, drift_rows, quality_rows)


def gate_row(report: DataFrame, drift_limit: int = 10, f1_floor: float = 0.20) -> DataFrame:
    """drifted, f1_macro, limits and passed, from monitoring report rows (missing parts count
    as 0 drifted features and macro F1 0.0)."""
    agg = report.agg(
        F.count_if((F.col("kind") == "drift") & F.coalesce(F.col("drift_flag"), F.lit(False))).alias("drifted"),
        F.max(F.when((F.col("kind") == "quality") & (F.col("name") == "macro avg"), F.col("f1"))).alias("f1"),
    )
    drifted = F.coalesce(F.col("drifted"), F.lit(0)).cast("long")
    f1 = F.coalesce(F.col("f1"), F.lit(0.0))
    return agg.select(
        drifted.alias("drifted"), f1.alias("f1_macro"), F.lit(drift_limit).cast("long").alias("drift_limit"),
        F.lit(float(f1_floor)).alias("f1_floor"), ((drifted <= drift_limit) & (f1 >= f1_floor)).alias("passed"),
    )


def promotion_gate(spark: SparkSession, data_dir: str, drift_limit: int = 10, f1_floor: float = 0.20) -> DataFrame:
    """Whether the model may be published; writes the gate result."""
    report = monitoring_report(spark, data_dir)
    gate = gate_row(report, drift_limit, f1_floor)
    return write_report(gate, output_dir(spark, "reports", data_key(data_dir), "gate"))


def _point_to(spark: SparkSession, published_dir: str, pointer: dict) -> None:
    spark.createDataFrame([(json.dumps(pointer),)], "json string").coalesce(1).write.mode("overwrite").text(f"{published_dir}/current")


def _pointer(spark: SparkSession, published_dir: str) -> dict | None:
    try:
        return json.loads(spark.read.text(f"{published_dir}/current").first()[0])
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def published_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models published for a data folder lie."""
    return output_dir(spark, "published", data_key(data_dir))


def publish(spark: SparkSession, bundle: Bundle, published_dir: str, run_id: str) -> bool:
    """Copy a bundle to ``published_dir/runs/<run_id>`` and point ``published_dir/current`` at it.

    The bundle that it replaces stays, so that :func:`restore_replaced` can bring it back. A run that
    is published already is not copied again.
    """
    target = f"{published_dir}/runs/{run_id}"
    if not bundle_exists(spark, target):
        save_bundle(spark, bundle.model, target, dict(bundle.meta))
    before = _pointer(spark, published_dir)
    if before is None or before["run_id"] != run_id:
        _point_to(spark, published_dir, {"run_id": run_id, "path": target, "replaced": before})
    return True


def restore_replaced(spark: SparkSession, published_dir: str) -> Bundle:
    """Publish the bundle again that the current one replaced, and return it."""
    current = _pointer(spark, published_dir)
    if not current or not current.get("replaced"):
        raise ValueError(f"no replaced model to restore under {published_dir}")
    _point_to(spark, published_dir, current["replaced"])
    return load_bundle(spark, current["replaced"]["path"])


def published_bundle(spark: SparkSession, published_dir: str) -> Bundle | None:
    """The currently published bundle, if any."""
    pointer = _pointer(spark, published_dir)
    return load_bundle(spark, pointer["path"]) if pointer else None


def labelled_f1(bars: DataFrame, labels: DataFrame, bundle: Bundle) -> tuple[float, int]:
    """Macro F1 of a bundle on ``labels`` (``symbol``, ``timestamp``, ``label``) and the number of rows
    it scored, with indicators in the bundle's own windows."""
    rows = scorable_rows(bars, bundle).select("symbol", "timestamp", *FEATURE_COLUMNS)
    scored = bundle.score_rows(rows.join(labels, ["symbol", "timestamp"])).select("label", F.col("action").alias("prediction"))
    found = macro_scores(scored).first()
    return (float(found["f1_macro"]), int(found["n"])) if found and found["n"] else (0.0, 0)


def challenger_gate(spark: SparkSession, data_dir: str, min_gain: float = 0.0, run: RunParams = RunParams()) -> DataFrame:
    """Train anew and publish the champion only if it passes the promotion gate and does at least
    ``min_gain`` better in macro F1 than the published model, both on the newest fifth of the rows.

    With nothing published the promotion gate alone decides. The published model stays as it was
    unless the challenger is promoted; a replaced model can be restored. Writes the decision.
    """
    run_id = contents_key(spark, data_dir, ["bars", "weights"], run)
    result = train(spark, data_dir, output_dir(spark, "runs", data_key(data_dir), run_id, "challenger"), run)
    where = published_dir(spark, data_dir)
    incumbent = published_bundle(spark, where)
    labels = result.training.test.select("symbol", "timestamp", "label")
    bars = market.clean(spark, data_dir, intervals=[run.interval], symbols=result.training.pooled.universe)
    challenger_f1, n_test = labelled_f1(bars, labels, result.bundle)
    incumbent_f1 = labelled_f1(bars, labels, incumbent)[0] if incumbent else None
    gain = challenger_f1 - incumbent_f1 if incumbent else None
    drift, quality = monitoring_rows(split_periods(result.training.pooled.rows, run.reference_ratio), result.bundle)
    passed = gate_row(drift.unionByName(quality), run.drift_limit, run.f1_floor).first()["passed"]
    promoted = bool(passed and (gain is None or gain >= min_gain))
    if promoted:
        publish(spark, result.bundle, where, run_id)
    decision = spark.createDataFrame(
        [(result.champion, challenger_f1, incumbent_f1, gain, n_test, promoted)],
        "challenger string, challenger_f1 double, incumbent_f1 double, gain double, n_test bigint, promoted boolean",
    )
    return write_report(decision, output_dir(spark, "reports", data_key(data_dir), "challenger"))


def train_monitor_gate(spark: SparkSession, data_dir: str, run: RunParams = RunParams(),
                       run_id: str | None = None) -> DataFrame:
    """Refresh weights, report the universe, ingest bars, train, signal, monitor and gate in one
    run; publish the champion only when the gate passes. Without ``run_id``, the run is named after the
    tables and settings it used, so that any change makes a new run and a repeated one replaces nothing."""
    if run_id is None:
        run_id = f"{data_key(data_dir)}-{contents_key(spark, data_dir, ['bars', 'weights', 'holdings_pages'], run)}"
    base = output_dir(spark, "runs", run_id)
    refresh_weights(load(spark, data_dir, "holdings_pages")).write.mode("overwrite").parquet(f"{base}/weights")
    weights_file = load(spark, data_dir, "weights")
    raw = market.raw_bars(spark, data_dir)
    universe_quality(weights_file, raw, run.interval, run.max_symbols, run.expected_bars) \
        .write.mode("overwrite").parquet(f"{base}/universe_quality")
    write_clean_bars(market.clean(spark, data_dir), f"{base}/clean_bars")
    result = train(spark, data_dir, f"{base}/candidate", run)
    result.board.write.mode("overwrite").parquet(f"{base}/leaderboard")
    bundle = result.bundle
    preds = component_rows(spark, data_dir, bundle, run)
    signal = write_report(signal_now(preds, normalise_weights(weights_file)), f"{base}/signal")
    drift_rows, quality_rows = monitoring_rows(split_periods(result.training.pooled.rows, run.reference_ratio), bundle)
    report = write_monitoring(spark, f"{base}/monitoring", drift_rows, quality_rows)
    gate = write_report(gate_row(report, run.drift_limit, run.f1_floor), f"{base}/gate").first()
    published = False
    if gate["passed"]:
        published = publish(spark, bundle, published_dir(spark, data_dir), run_id)
    totals = signal.select("wss", "signal").limit(1).collect()
    wss, sig = (totals[0]["wss"], totals[0]["signal"]) if totals else (0.0, "HOLD")
    return spark.createDataFrame(
        [(result.champion, int(gate["drifted"]), float(gate["f1_macro"]), bool(gate["passed"]), published,
          float(wss), sig)],
        "champion string, drifted bigint, f1_macro double, passed boolean, published boolean, wss double, signal string",
    )


def published_model_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index signal as served: every weights symbol scored with the published model.

    Training alone changes nothing here; a model serves from the run that passes its gate. Until one
    is published, the newest trained champion serves, and ``source`` says so. Writes the report with
    the model's version.
    """
    bundle = published_bundle(spark, published_dir(spark, data_dir))
    source = "published" if bundle else "trained"
    bundle = bundle or champion_bundle(spark, data_dir)
    scored = component_rows(spark, data_dir, bundle, RunParams(max_symbols=None))
    rows = weighted_rows(scored, normalise_weights(load(spark, data_dir, "weights")), "action")
    out = rank_by_weight(with_totals(rows)).select(
        "rank", "symbol", "timestamp", "action", "confidence", "weight", "contrib", "wss", "signal", "n",
        F.lit(source).alias("source"), F.lit(bundle.meta["model_version"]).alias("model_version"),
    )
    written = write_report(out, output_dir(spark, "reports", data_key(data_dir), "served_signal"))
    return written.drop("model_version")
