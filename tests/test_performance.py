"""Running values, equity curve, backfill plan and calibration against plain versions; the bars, predictions and
probabilities are made up for these tests."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignal.models.candidates import CandidateSettings
from barsignal.operators.running import with_running
from barsignal.params import ACTION_SCORES, FEATURE_COLUMNS
from barsignal.plans.backfill import missing_stretches
from barsignal.plans.calibration import calibrated_predictions, calibration, fit_sigmoids
from barsignal.plans.performance import equity_curve, walk_forward_scores

BARS = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double"
LOG = "prediction_id long, symbol string, bar_time timestamp, scored_at timestamp, action string"


def test_running_values_equal_a_loop(spark):
    rng = random.Random(1)
    rows = [(key, i, rng.uniform(0.5, 1.5)) for key in "ab" for i in range(50)]
    data = spark.createDataFrame(rows, "key string, i int, x double").repartition(4)
    loops = {"sum": lambda a, b: a + b, "product": lambda a, b: a * b, "max": max}
    for kind, join in loops.items():
        for before in (False, True):
            out = with_running(data, ["key"], ["i"], F.floor(F.col("i") / 7), kind, ["x"], before)
            found = {(r.key, r.i): r.x for r in out.collect()}
            for key in "ab":
                values = list(itertools.accumulate((x for k, _, x in rows if k == key), join))
                if before:
                    values = [{"sum": 0.0, "product": 1.0, "max": None}[kind], *values[:-1]]
                assert [found[key, i] for i in range(50)] == [v if v is None else pytest.approx(v) for v in values]


def bar(symbol, when, close, interval="1h"):
    return symbol, interval, when, close, close, close, close, 1.0


def test_equity_curve_equals_a_loop(spark):
    rng = random.Random(3)
    hours = [datetime(2024, 1, 1, 15) + timedelta(days=d, hours=h) for d in range(6) for h in range(5)]
    closes = {(s, t): rng.choice([0.0, 10.0, 11.0, 12.0, 9.0]) if s == "C" else rng.uniform(9, 11) for s in "ABC" for t in hours if rng.random() < 0.9}
    weight = {"A": 0.5, "B": 0.3, "C": 0.2}
    log = []
    for i in range(80):
        about = rng.choice(hours)
        log.append((i, rng.choice("ABCX"), about, about + timedelta(minutes=rng.choice([0, 5, 90, 3000])), rng.choice([" Buy", "strong_buy", "strong_buy", "Strong_Buy ", "sell", "strong_sell", "hold", None, "?"])))
    log += log[:5]
    found = equity_curve(
        spark.createDataFrame(log, LOG), spark.createDataFrame([bar(s, t, c) for (s, t), c in closes.items()], BARS),
        spark.createDataFrame(list(weight.items()), "symbol string, weight double"),
    ).orderBy("timestamp").collect()

    equity, peak, wanted = 1.0, 1.0, []
    for hour in hours:
        gain = total = 0.0
        for s, w in weight.items():
            later = [closes[s, t] for t in hours if t > hour and (s, t) in closes]
            if closes.get((s, hour)) and later and later[0]:
                gain, total = gain + w * (later[0] / closes[s, hour] - 1), total + w
        if not total:
            continue
        wss = 0.0
        for s, w in weight.items():
            known = [(about, at, i, action) for i, who, about, at, action in log if who == s and at <= hour]
            if known:
                wss += w * ACTION_SCORES.get((max(known, key=lambda k: k[:3])[3] or "").strip().lower(), 0)
        position = 1 if round(wss, 12) >= 0.5 else -1 if round(wss, 12) <= -0.5 else 0
        equity *= 1 + position * gain / total
        peak = max(peak, equity)
        wanted.append((hour, position, gain / total, equity, equity / peak - 1))
    assert len({position for _, position, *_ in wanted}) == 3
    assert [r.timestamp for r in found] == [row[0] for row in wanted]
    for row, (_, *values) in zip(found, wanted):
        assert (row.position, row.index_return, row.equity, row.drawdown) == pytest.approx(tuple(values), abs=1e-12)


def test_gaps_go_on_over_a_weekend_and_a_clock_change(spark):
    """New York changed its clocks on Sunday, 10 March 2024: 09:30 was 14:30 UTC before and 13:30 after."""
    friday, monday = datetime(2024, 3, 8, 14, 30), datetime(2024, 3, 11, 13, 30)
    hour = timedelta(hours=1)
    rows = [bar("FULL", day + i * hour, 1.0) for day in (friday, monday) for i in range(7)]
    rows += [bar("GAP", friday + i * hour, 1.0) for i in (1, 2, 4)] + [bar("GAP", monday + 2 * hour, 1.0), bar("GAP", monday + timedelta(hours=6, minutes=30), 1.0)]
    rows += [bar("LATE", friday + timedelta(hours=6, minutes=30), 1.0)]
    rows += [bar("FIVE", monday + timedelta(minutes=5 * i), 1.0, "5m") for i in range(78) if i not in (3, 77)]
    found = sorted(map(tuple, missing_stretches(spark.createDataFrame(rows, BARS)).collect()))
    last = monday + 6 * hour
    assert found == sorted([
        ("GAP", "1h", friday + 3 * hour, friday + 3 * hour, 1),
        ("GAP", "1h", friday + 5 * hour, monday + hour, 4),
        ("GAP", "1h", monday + 3 * hour, last, 4),
        ("LATE", "1h", monday, last, 7),
        ("FIVE", "5m", monday + timedelta(minutes=15), monday + timedelta(minutes=15), 1),
        ("FIVE", "5m", monday + timedelta(minutes=385), monday + timedelta(minutes=385), 1),
    ])


def test_sigmoids_have_the_least_loss(spark):
    rng = random.Random(2)
    points = [("buy", p := rng.random(), rng.random() < p / 2) for _ in range(300)]
    points += [("hold", 0.2, i % 4 == 0) for i in range(40)] + [("sell", i / 40, i >= 20) for i in range(40)]
    found = fit_sigmoids(spark.createDataFrame(points, "action string, p double, hit boolean"))

    def loss(action, a, b):
        own = [(p, hit) for name, p, hit in points if name == action]
        hits = sum(hit for _, hit in own)
        high, low = (hits + 1) / (hits + 2), 1 / (len(own) - hits + 2)
        return sum(math.log1p(math.exp(-abs(z := a * p + b))) + max(z, 0) - (high if hit else low) * z for p, hit in own)

    for action, (a, b) in found.items():
        least = loss(action, a, b)
        shifts = [(da, db) for da in (-1e-3, 0, 1e-3) for db in (-1e-3, 0, 1e-3) if (da and action != "hold") or db]
        assert all(loss(action, a + da * (action != "hold"), b + db) > least for da, db in shifts), action
    assert found["hold"][0] == 0


def test_calibration_learns_from_the_first_rows_only(spark):
    start = datetime(2024, 1, 1)
    rows = [("A", start + timedelta(hours=i), "buy" if i % 2 else "sell", {"buy": 0.9, "sell": 0.1} if i % 4 else None) for i in range(40)]
    pairs = spark.createDataFrame([r for r in rows if r[3]], "symbol string, bar_time timestamp, label string, probabilities map<string,double>")
    found = {r.action: r for r in calibration(pairs).collect()}
    assert len(found) == 5 and found["buy"].n_fit == 24 and found["buy"].n_test == 6
    assert found["buy"].a == 0 and found["buy"].brier_calibrated < found["buy"].brier_raw
    log = pairs.selectExpr("monotonically_increasing_id() as prediction_id", "symbol", "bar_time", "'v' as model_version", "probabilities")
    sums = calibrated_predictions(log, {k: (r.a, r.b) for k, r in found.items()}).select(F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, b: a + b))
    assert all(row[0] == pytest.approx(1) for row in sums.collect()) and sums.count() == 30
    empty = calibration(pairs.limit(0)).collect()
    assert len(empty) == 5 and empty[0].a is None and empty[0].n_fit == 0


def test_later_prices_change_no_earlier_score(spark):
    rng = np.random.default_rng(1)
    times = [datetime(2024, 1, 1) + timedelta(hours=i) for i in range(61)]

    def scores(changed_from):
        rows = []
        for i in range(60):
            for s, symbol in enumerate("AB"):
                x = np.random.default_rng([i, s, i >= changed_from]).normal(size=len(FEATURE_COLUMNS) + 1)
                next_seen = np.random.default_rng([i, s, i + 1 >= changed_from]).normal() * 0.01
                rows.append((symbol, times[i], times[i + 1], float(next_seen), *map(float, x[1:])))
        schema = "symbol string, timestamp timestamp, next_timestamp timestamp, r_next double, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
        out = walk_forward_scores(spark.createDataFrame(rows, schema), 3, "logreg", CandidateSettings(logreg_iter=20))
        return {(r.symbol, r.usable_at): (r.action, r.confidence) for r in out.collect()}

    before, after = scores(99), scores(45)
    assert min(t for _, t in before) == times[21]
    early = [key for key in before if key[1] < times[45]]
    assert len(early) == 2 * 24 and all(before[key] == after[key] for key in early)
    assert before != after
