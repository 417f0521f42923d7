"""Scoring of logged requests, the monitoring report, champion choice and the clean table's partitions."""

import datetime as dt
import json
import math
import random
import tempfile

import numpy as np
import pytest
from barsignal.params import ACTION_SCORES, BAR_COLUMNS, CLASS_ORDER
from barsignal.plans import monitoring
from barsignal.plans.modelling import pick_champion
from barsignal.plans.scoring import score_vectors
from barsignal.sources.bars import write_clean_bars


def _momentum(ma_cross, rsi):
    """What the momentum scorer gives, in plain Python: the best action and all probabilities."""
    signal = 200.0 * ma_cross + (rsi - 50.0) / 25.0
    weights = {c: math.exp(-((signal - ACTION_SCORES[c]) ** 2)) for c in CLASS_ORDER}
    probs = {c: w / sum(weights.values()) for c, w in weights.items()}
    return max(CLASS_ORDER, key=lambda c: probs[c]), probs


def _last_labelled(closes):
    """Moving-average cross and RSI of the last bar but one, whose return is known."""
    known = np.array(closes[:-1])
    steps = np.diff(known)[-14:]
    gain, loss = np.maximum(steps, 0).mean() + 1e-9, np.maximum(-steps, 0).mean() + 1e-9
    return known[-5:].mean() / known[-20:].mean() - 1, 100 - 100 / (1 + gain / loss)


def test_champion_is_the_best_by_f1_then_accuracy_then_position(spark):
    def champion(*rows):
        found = pick_champion(spark.createDataFrame(list(rows), "model string, position int, f1_macro double, acc double"))
        return [r["model"] for r in found.collect()]

    assert champion(("a", 1, 0.4, 0.9), ("b", 2, 0.5, 0.1)) == ["b"]
    assert champion(("a", 1, 0.5, 0.1), ("b", 2, 0.5, 0.2)) == ["b"]
    assert champion(("b", 2, 0.5, 0.2), ("a", 1, 0.5, 0.2)) == ["a"]
    assert champion(("a", 1, None, None), ("b", 2, 0.0, None), ("c", 3, 0.0, 0.0)) == ["c"]
    assert champion() == []


def test_clean_table_replaces_only_the_series_of_a_run(spark):
    def bars(symbol, close, hours):  # made-up bars
        t0 = dt.datetime(2026, 3, 2, 15)
        return [(symbol, "1h", t0 + dt.timedelta(hours=h), close, close, close, close, 1.0) for h in range(hours)]

    schema = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double"
    path = tempfile.mkdtemp(prefix="clean-") + "/table"
    write_clean_bars(spark.createDataFrame(bars("AAA", 1.0, 3) + bars("BBB", 2.0, 3), schema), path)
    write_clean_bars(spark.createDataFrame(bars("AAA", 5.0, 2), schema), path)
    written = spark.read.parquet(path)
    assert set(written.columns) == set(BAR_COLUMNS)
    assert sorted((r["symbol"], r["close"]) for r in written.collect()) == [("AAA", 5.0)] * 2 + [("BBB", 2.0)] * 3
