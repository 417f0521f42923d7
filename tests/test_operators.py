"""Operators against brute force: block windows, as-of fill, exact quantiles, hand values."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from barsignal.operators.asof import asof_fill
from barsignal.operators.indicators import feature_frame, series_frame
from barsignal.operators.quantiles import exact_quantiles
from barsignal.plans.market import labelled_rows
from barsignal.sources.bars import clean_bars

BAR_SCHEMA = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double"


def _random_bars(spark, n_symbols=3, n=120, seed=7):
    # Made-up random-walk bars for the test, with irregular gaps between bars.
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2026, 1, 5, 14, 30)
    for s in range(n_symbols):
        price = 50.0 + s
        t = start
        for i in range(n):
            t = t + dt.timedelta(hours=rng.choice([1, 1, 1, 2, 17]))
            price = max(1.0, price + rng.gauss(0, 0.5))
            o = price + rng.gauss(0, 0.1)
            rows.append((f"S{s}", "1h", t, o, max(o, price) + 0.2, min(o, price) - 0.2, price, float(rng.randint(1, 9) * 1000)))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_small_blocks_equal_whole_series(spark):
    bars = _random_bars(spark)
    whole = feature_frame(bars).orderBy("symbol", "timestamp").toPandas()
    blocked = feature_frame(bars, block_rows=23).orderBy("symbol", "timestamp").toPandas()
    pd.testing.assert_frame_equal(whole, blocked, check_exact=False, rtol=1e-12, atol=1e-12)


def test_positions_are_exact_across_days(spark):
    bars = _random_bars(spark, n_symbols=2, n=60)
    sf = series_frame(bars, block_rows=21).select("symbol", "timestamp", "_pos").toPandas()
    for _, g in sf.groupby("symbol"):
        g = g.sort_values("timestamp")
        assert list(g["_pos"]) == list(range(1, len(g) + 1))


def test_ramp_hand_values(spark):
    # A made-up price ramp whose indicator values can be worked out by hand.
    rows = []
    t0 = dt.datetime(2026, 3, 2, 14, 30)
    for i in range(25):
        close = 100.5 + i
        o, h, lo = (close - 1, close + 0.5, close - 1.5) if i >= 1 else (close, close, close)
        rows.append(("RAMP", "1h", t0 + dt.timedelta(hours=i), o, h, lo, close, 1000.0))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    out = labelled_rows(bars).orderBy("timestamp").toPandas()
    assert len(out) == 4
    last = out.iloc[-1]
    assert last["close"] == 123.5
    expect = {
        "log_return": 0.008130126, "range_rel": 0.016194332, "body_rel": 0.008097166, "ma_s": 121.5,
        "ma_l": 114.0, "ma_cross": 0.065789474, "volatility": math.sqrt(33.25), "rsi": 99.9999999,
        "atr": 2.0, "atr_rel": 0.016194332, "bb_width": 0.202325660, "r_next": 0.008097166,
    }
    for k, v in expect.items():
        assert abs(last[k] - v) < 1e-7, (k, last[k], v)
    assert last["action"] == "strong_buy"


def test_short_series_give_no_rows(spark):
    for n, expected in [(10, 0), (21, 0), (22, 1)]:
        rows = [("S", "1h", dt.datetime(2026, 3, 2) + dt.timedelta(hours=i), 10.0, 11.0, 9.0, 10.0 + i % 3, 5.0)
                for i in range(n)]
        assert labelled_rows(spark.createDataFrame(rows, BAR_SCHEMA)).count() == expected


def test_constant_close(spark):
    rows = [("C", "1h", dt.datetime(2026, 3, 2) + dt.timedelta(hours=i), 10.0, 10.0, 10.0, 10.0, 5.0) for i in range(30)]
    out = labelled_rows(spark.createDataFrame(rows, BAR_SCHEMA)).toPandas()
    assert len(out) == 9
    assert (out["rsi"] == 50.0).all()
    assert (out["volatility"] == 0.0).all() and (out["bb_width"] == 0.0).all() and (out["ma_cross"] == 0.0).all()
    assert (out["action"] == "hold").all()


def test_label_bins_are_right_closed(spark):
    from barsignal.functions.actions import label_action

    vals = [(-0.003,), (-0.001,), (0.001,), (0.003,), (0.0031,)]
    got = [r[0] for r in spark.createDataFrame(vals, "r double").select(label_action("r", 0.001, 0.003)).collect()]
    assert got == ["strong_sell", "sell", "hold", "buy", "strong_buy"]
    with pytest.raises(ValueError):
        label_action("r", 0.003, 0.001)


def test_zero_nan_null_close_do_not_fail(spark):
    rows = [("Z", "1h", dt.datetime(2026, 3, 2, 15) + dt.timedelta(hours=i), 10.0, 11.0, 9.0, c, 5.0, dt.datetime(2026, 3, 3))
            for i, c in enumerate([10.0, 0.0, float("nan"), None, 11.0] * 6)]
    raw = spark.createDataFrame(rows, BAR_SCHEMA + ", ingested_at timestamp")
    out = feature_frame(clean_bars(raw)).toPandas()
    assert len(out) > 0


def test_session_minutes_winter_and_summer(spark):
    # Local 09:29, 09:30, 16:00:59, 16:01 in January (UTC-5) and July (UTC-4).
    locals_ = [(9, 29, 0), (9, 30, 0), (16, 0, 59), (16, 1, 0)]
    rows = []
    for month, offset in [(1, 5), (7, 4)]:
        for h, m, s in locals_:
            t = dt.datetime(2026, month, 14, h, m, s) + dt.timedelta(hours=offset)
            rows.append(("S", "1m", t, 1.0, 1.0, 1.0, 1.0, 1.0, t))
    raw = spark.createDataFrame(rows, BAR_SCHEMA + ", ingested_at timestamp")
    from barsignal.sources.bars import session_filter

    kept = session_filter(raw).count()
    assert kept == 4


def test_asof_fill_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 5, 1)
    timeline = sorted({base + dt.timedelta(hours=rng.randint(0, 400)) for _ in range(80)})
    events = []
    for k in ["A", "B", "C"]:
        for i, h in enumerate(sorted(rng.sample(range(0, 300), 25))):
            events.append((k, base + dt.timedelta(hours=h), f"{k}{i}"))
    # C stops early: its last event carries forward to the end.
    tl = spark.createDataFrame([(t,) for t in timeline], "t timestamp")
    ev = spark.createDataFrame(events, "key string, time timestamp, v string")
    got = asof_fill(tl, ev, "key", "time", ["time", "v"]).toPandas().sort_values(["t", "key"]).reset_index(drop=True)
    exp = []
    for t in timeline:
        for k in ["A", "B", "C"]:
            cands = [e for e in events if e[0] == k and e[1] <= t]
            if cands:
                best = max(cands, key=lambda e: e[1])
                exp.append((t, k, best[1], best[2]))
    exp = pd.DataFrame(exp, columns=["t", "key", "time", "v"]).sort_values(["t", "key"]).reset_index(drop=True)
    got["t"] = got["t"].astype("datetime64[us]")
    got["time"] = got["time"].astype("datetime64[us]")
    exp["t"] = exp["t"].astype("datetime64[us]")
    exp["time"] = exp["time"].astype("datetime64[us]")
    pd.testing.assert_frame_equal(got[["t", "key", "time", "v"]], exp)


def test_exact_quantiles_refinement_path(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got, m = exact_quantiles(df, "x", [0.4, 0.8], max_local=200, accuracy=100)
    assert m == len(x)
    want = np.quantile(x, [0.4, 0.8], method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_threshold_fallbacks(spark):
    from barsignal.plans.training import thresholds_from_quantiles

    assert thresholds_from_quantiles(0.5, 0.9, 9) == (0.001, 0.003)
    assert thresholds_from_quantiles(0.01, 0.01, 10) == (0.01, 0.02)


def test_split_cut_uses_double_precision():
    from barsignal.operators.splits import split_cut

    assert split_cut(90, 0.7) == 62


def test_signal_thresholds_inclusive(spark):
    from barsignal.functions.actions import index_signal, strict_signal

    df = spark.createDataFrame([(0.5,), (-0.5,), (0.0,), (0.4999999999999999,)], "w double")
    got = [(r[0], r[1]) for r in df.select(index_signal("w"), strict_signal("w")).collect()]
    assert got[0] == ("BUY /NQ", "HOLD /NQ")
    assert got[1] == ("SELL /NQ", "HOLD /NQ")
    assert got[2] == ("HOLD", "HOLD /NQ")
    assert got[3] == ("BUY /NQ", "HOLD /NQ")


def test_missing_bar_columns_are_listed(spark):
    import pytest

    from barsignal.sources.tables import MissingColumnsError

    raw = spark.createDataFrame([("S", "1h", dt.datetime(2026, 3, 2, 15), 1.0)], "symbol string, interval string, timestamp timestamp, open double")
    with pytest.raises(MissingColumnsError, match="high, low, close, volume"):
        clean_bars(raw)
