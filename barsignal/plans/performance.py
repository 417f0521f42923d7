"""What index signals would have earned, and signals from models that never saw later bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.functions.actions import action_score, index_signal, label_action, normalise_action
from barsignal.models.bundle import decode, with_sparse_features
from barsignal.models.candidates import CandidateSettings, fit_candidate, label_index
from barsignal.operators.indicators import SERIES_KEYS, series_frame
from barsignal.operators.metrics import macro_scores
from barsignal.operators.positions import POS, time_bucket
from barsignal.operators.running import with_running
from barsignal.params import FEATURE_COLUMNS, FeatureParams, SignalParams
from barsignal.plans.market import clean
from barsignal.plans.scoring import backtest_series
from barsignal.plans.training import label_thresholds, vocabulary_of
from barsignal.session import folder_key, output_dir, stored
from barsignal.sources.reports import write_report
from barsignal.sources.tables import load
from barsignal.sources.weights import normalise_weights

#: Scores are summed as decimals, so that a long running sum does not drift.
EXACT = "decimal(38,20)"


def score_changes(log: DataFrame, weights: DataFrame) -> DataFrame:
    """When and by how much logged predictions change the weighted score: ``t``, ``change``.

    At any time a symbol counts with the prediction for its newest bar among those scored so far, then
    the one scored last, then the largest id.
    """
    rank = F.struct("bar_time", "scored_at", "prediction_id", normalise_action("action").alias("action"))
    seen = log.select("symbol", "scored_at", rank.alias("rank"), rank.alias("best"))
    seen = with_running(seen, ["symbol"], ["scored_at", "rank"], time_bucket("scored_at"), "max", ["best"], before=True)
    new = seen.where("best is null or rank > best").join(weights.select("symbol", "weight"), "symbol")
    worth = lambda prediction: (action_score(F.col(f"{prediction}.action")) * F.col("weight")).cast(EXACT)
    change = worth("rank") - F.coalesce(F.when(F.col("best").isNotNull(), worth("best")), F.lit(0))
    return new.select(F.col("scored_at").alias("t"), change.cast(EXACT).alias("change"))


def index_returns(bars: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted return of the symbols from each hour's bar to their next one: ``t``, ``index_return``.

    A symbol without a next bar, or with a close of 0 in either, is left out.
    """
    series = series_frame(bars, SERIES_KEYS).where("r_next is not null and next_close <> 0")
    per_hour = series.join(weights.select("symbol", "weight"), "symbol").groupBy(F.col("timestamp").alias("t")).agg(
        F.sum(F.col("weight") * F.col("r_next")).alias("gain"), F.sum("weight").alias("weight"))
    return per_hour.where("weight <> 0").select("t", (F.col("gain") / F.col("weight")).alias("index_return"))


def equity_curve(log: DataFrame, bars: DataFrame, weights: DataFrame, params: SignalParams = SignalParams()) -> DataFrame:
    """Position, index return, running result and drawdown of following the logged signal each hour."""
    hours = index_returns(bars, weights).select("t", F.lit(1).alias("hour"), F.lit(0).cast(EXACT).alias("wss"), "index_return")
    changes = score_changes(log, weights).select("t", F.lit(0).alias("hour"), F.col("change").alias("wss"), F.lit(None).cast("double").alias("index_return"))
    swept = with_running(changes.union(hours), [], ["t", "hour"], time_bucket("t"), "sum", ["wss"]).where("hour = 1")
    signal = index_signal(F.col("wss").cast("double"), params)
    position = F.when(signal.startswith("BUY"), 1).when(signal.startswith("SELL"), -1).otherwise(0)
    rows = swept.select(F.col("t").alias("timestamp"), signal.alias("signal"), position.alias("position"), "index_return",
                        (1 + position * F.col("index_return")).alias("equity"))
    rows = with_running(rows, [], ["timestamp"], time_bucket("timestamp"), "product", ["equity"]).withColumn("peak", F.col("equity"))
    rows = with_running(rows, [], ["timestamp"], time_bucket("timestamp"), "max", ["peak"])
    return rows.select("timestamp", "signal", "position", "index_return", "equity",
                       (F.col("equity") / F.greatest("peak", F.lit(1.0)) - 1).alias("drawdown"))


def signal_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following the logged index signal would have earned, hour by hour and without costs."""
    weights = normalise_weights(load(spark, data_dir, "weights"))
    bars = clean(spark, data_dir, intervals=["1h"]).join(weights.select("symbol"), "symbol", "left_semi")
    return equity_curve(load(spark, data_dir, "prediction_log"), bars, weights)


def walk_forward_scores(rows: DataFrame, blocks: int, candidate: str, settings: CandidateSettings) -> DataFrame:
    """Score each block of time but the first with a model fitted to earlier blocks only.

    ``rows`` has the inputs, ``r_next`` and ``next_timestamp``. A row whose return ends in the block that
    is scored is not learnt from. Returns ``block``, ``symbol``, ``usable_at``, ``label``, ``action`` and
    ``confidence``.
    """
    times = rows.select("timestamp").distinct().withColumn("number", F.lit(1).cast("long"))
    times = with_running(times, [], ["timestamp"], time_bucket("timestamp"), "sum", ["number"], before=True)
    block = F.floor(blocks * F.col("number") / F.lit(times.count()))
    rows = stored(rows.join(times, "timestamp").withColumn("block", block.cast("int")), "walk-forward-rows")
    starts = {r["block"]: r["start"] for r in rows.groupBy("block").agg(F.min("timestamp").alias("start")).collect()}
    scored = []
    for number in sorted(starts)[1:]:
        past = rows.where((F.col("block") < number) & (F.col("next_timestamp") < F.lit(starts[number])))
        t1, t2, _ = label_thresholds(past)
        vocabulary = vocabulary_of(past)
        label = label_action("r_next", F.lit(t1), F.lit(t2))
        inputs = lambda part: with_sparse_features(part.withColumn("label", label), vocabulary)
        train = inputs(past).select("features", label_index("label")).persist()
        model = fit_candidate(candidate, train, settings)
        train.unpersist()
        action, confidence, _ = decode(F.col("probs"))
        out = model.probabilities(inputs(rows.where(F.col("block") == number)))
        scored.append(stored(out.select("block", "symbol", F.col("next_timestamp").alias("usable_at"), "label", action.alias("action"),
                                        confidence.alias("confidence")), "walk-forward-scores"))
    if not scored:
        raise ValueError("too few bars: a walk-forward run needs rows at two times at least")
    union = scored[0]
    for part in scored[1:]:
        union = union.union(part)
    return union


def walk_forward_backtest(spark: SparkSession, data_dir: str, blocks: int = 5, candidate: str = "logreg",
                          settings: CandidateSettings | None = None) -> DataFrame:
    """The historical index signal from models that had only seen earlier bars.

    Unlike the in-sample backtest, no price after an instant has any influence on its row. Writes macro
    F1 and accuracy of every block.
    """
    weights = normalise_weights(load(spark, data_dir, "weights"))
    bars = clean(spark, data_dir, intervals=["1h"]).join(weights.select("symbol"), "symbol", "left_semi")
    series = series_frame(bars, SERIES_KEYS).where(F.col(POS) > FeatureParams().longest)
    rows = series.dropna(subset=["r_next", *FEATURE_COLUMNS]).select("symbol", "timestamp", "next_timestamp", "r_next", *FEATURE_COLUMNS)
    scored = walk_forward_scores(rows, blocks, candidate, settings or CandidateSettings())
    quality = macro_scores(scored.withColumnRenamed("action", "prediction"), group_cols=["block"])
    write_report(quality, output_dir(spark, "reports", folder_key(data_dir), "walk_forward"))
    return backtest_series(bars, weights, scored, with_predictions=False)
