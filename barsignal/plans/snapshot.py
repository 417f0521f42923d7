"""Model-free index signals from the rule-based action of each symbol's price change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.functions.actions import index_signal, rule_action, stance_of_score
from barsignal.operators.positions import POS, time_bucket, with_positions
from barsignal.operators.running import with_running
from barsignal.params import SignalParams
from barsignal.plans.logged import weighted_rows, with_totals
from barsignal.plans.market import change_frame, clean, quotes
from barsignal.plans.performance import EXACT
from barsignal.sources.tables import load
from barsignal.sources.weights import normalise_weights


def market_snapshot_signal(spark: SparkSession, data_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Weighted rule-based actions of each weights symbol's latest price change."""
    weights = normalise_weights(load(spark, data_dir, "weights"))
    bars = clean(spark, data_dir, intervals=["1h"]).join(weights.select("symbol"), "symbol", "left_semi")
    q = quotes(bars).withColumn("action", rule_action("change_pct"))
    rows = weighted_rows(q, weights, "action")
    return with_totals(rows, params).select(
        "symbol", F.col("price").alias("close"), "change_pct", "action", "weight", "contrib", "wss", "n",
        "signal", stance_of_score("wss", params).alias("stance"),
    )


def rule_based_backtest(spark: SparkSession, data_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Weighted rule-based actions at every past hour, each symbol using its latest bar.

    A symbol's contribution enters the score at its bar and leaves it at its next one, so the score is a
    running sum of these changes and no row is made for hours in which a symbol has no bar.
    """
    weights = normalise_weights(load(spark, data_dir, "weights"))
    bars = clean(spark, data_dir, intervals=["1h"]).join(weights.select("symbol"), "symbol", "left_semi")
    acts = weighted_rows(change_frame(bars), weights, "action").withColumn("contrib", F.col("contrib").cast(EXACT))
    enters = F.struct(F.col("timestamp").alias("t"), F.col("contrib").alias("wss"), (F.col(POS) == 1).cast("long").alias("symbols"))
    leaves = F.struct(F.col("next_timestamp").alias("t"), (-F.col("contrib")).cast(EXACT).alias("wss"), F.lit(0).cast("long").alias("symbols"))
    changes = acts.select(F.inline(F.array(enters, leaves))).where("t is not null")
    totals = changes.groupBy("t").agg(F.sum("wss").cast(EXACT).alias("wss"), F.sum("symbols").alias("num_symbols"))
    series = with_running(totals, [], ["t"], time_bucket("t"), "sum", ["wss", "num_symbols"]).withColumn("wss", F.col("wss").cast("double"))
    return series.select(F.col("t").alias("timestamp"), "wss", "num_symbols", index_signal("wss", params).alias("signal"))


def signal_changes(spark: SparkSession, data_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Instants where the model-free backtested index signal switches (BUY, SELL, HOLD), with the
    signal before and after. The first instant of the series counts as a change from nothing.

    Instants are numbered exactly (per-day counts and prefix sums) and each is joined to the one
    numbered before it, so no window spans the whole series.
    """
    series = rule_based_backtest(spark, data_dir, params).select("timestamp", "wss", "signal")
    numbered = with_positions(series, [], ["timestamp"], time_bucket("timestamp"), pos_col="_n")
    previous = numbered.select((F.col("_n") + 1).alias("_n"), F.col("signal").alias("previous_signal"))
    joined = numbered.join(previous, "_n", "left")
    changed = joined.filter(F.col("previous_signal").isNull() | (F.col("previous_signal") != F.col("signal")))
    return changed.select("timestamp", "previous_signal", "signal", "wss")
