"""Streaming jobs: the ingest keeps each bar's earliest non-late copy across a restart, and the
incremental indicators equal the batch feature frame on in-order bars."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pandas as pd

from barsignal.operators.indicators import feature_frame
from barsignal.streaming.indicators import read_indicators, start_indicators
from barsignal.streaming.ingest import raw_bar_stream, read_clean_stream_table, start_ingest

COLS = ["symbol", "interval", "timestamp", "open", "high", "low", "close", "volume", "ingested_at"]


def _made_up_raw(seed=1):
    # Made-up raw bars: repeats, revisions, late copies, NaN and missing prices.
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 6, 1, 13, 30)
    for sym in ["AAA", "BBB"]:
        price = 20.0
        for i in range(60):
            ts = t0 + dt.timedelta(hours=i % 7, days=i // 7)
            price += rng.gauss(0, 0.3)
            arrive = ts + dt.timedelta(minutes=61 + rng.randint(0, 30))
            bar = [sym, "1h", ts, price, price + 0.5, price - 0.5, price, 1000.0 + i, arrive]
            rows.append(bar)
            if i % 5 == 0:
                rows.append(list(bar))
            if i % 7 == 0:
                rows.append(bar[:6] + [price + 1.0, 5.0, arrive + dt.timedelta(hours=2)])
            if i % 11 == 0:
                rows.append(bar[:6] + [price - 1.0, 6.0, arrive + dt.timedelta(hours=9)])
            if i % 13 == 0:
                rows.append(bar[:6] + [float("nan"), 7.0, arrive - dt.timedelta(minutes=1)])
    return pd.DataFrame(rows, columns=COLS).sort_values("ingested_at").reset_index(drop=True)


def _expected(raw: pd.DataFrame) -> pd.DataFrame:
    ok = raw.dropna(subset=["open", "high", "low", "close", "volume"])
    mins = ok["timestamp"].dt.hour * 60 + ok["timestamp"].dt.minute
    local = (ok["timestamp"] - pd.Timedelta(hours=4))
    lm = local.dt.hour * 60 + local.dt.minute
    ok = ok[(lm >= 570) & (lm <= 960)]
    ok = ok[ok["ingested_at"] <= ok["timestamp"] + pd.Timedelta(hours=7)]
    del mins
    first = ok.sort_values("ingested_at").groupby(["symbol", "interval", "timestamp"], as_index=False).first()
    return first[COLS[:-1]].sort_values(["symbol", "timestamp"]).reset_index(drop=True)


def _to_parquet(df: pd.DataFrame, path: str) -> None:
    out = df.copy()
    for c in ("timestamp", "ingested_at"):
        if c in out.columns:
            out[c] = out[c].dt.tz_localize("UTC")
    out.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def _write_parts(raw: pd.DataFrame, folder: str, parts: int) -> list[str]:
    paths = []
    bounds = np.linspace(0, len(raw), parts + 1).astype(int)
    for i, chunk in enumerate(raw.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
        path = os.path.join(folder, f"part{i:02d}")
        os.makedirs(path)
        _to_parquet(chunk, os.path.join(path, "bars.parquet"))
        paths.append(path)
    return paths


def test_ingest_survives_restart(spark):
    raw = _made_up_raw()
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(root, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    stage = tempfile.mkdtemp(prefix="stage-")
    parts = _write_parts(raw, stage, 4)
    # First run sees two arrival files, the restart sees the rest.
    for p in parts[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    start_ingest(raw_bar_stream(spark, src, files_per_trigger=1), sink, ckpt).awaitTermination()
    first = read_clean_stream_table(spark, sink).count()
    for p in parts[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    start_ingest(raw_bar_stream(spark, src, files_per_trigger=1), sink, ckpt).awaitTermination()
    got = read_clean_stream_table(spark, sink).toPandas().sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    exp = _expected(raw)
    assert first < len(got)
    assert len(got) == len(exp)
    got["timestamp"] = got["timestamp"].astype("datetime64[us]")
    exp["timestamp"] = exp["timestamp"].astype("datetime64[us]")
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


def test_incremental_indicators_equal_batch(spark):
    raw = _made_up_raw(seed=4)
    exp_bars = _expected(raw)
    root = tempfile.mkdtemp(prefix="ind-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    # In-order arrivals: each file holds later bars than the one before.
    exp_bars = exp_bars.sort_values("timestamp")
    bounds = np.linspace(0, len(exp_bars), 4).astype(int)
    for i, chunk in enumerate(exp_bars.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
        os.makedirs(os.path.join(src, f"p{i}"))
        _to_parquet(chunk, os.path.join(src, f"p{i}", "clean.parquet"))
    schema = spark.read.option("recursiveFileLookup", "true").parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(src)
    sink = os.path.join(root, "out")

    start_indicators(stream, sink, os.path.join(root, "tails"), os.path.join(root, "ckpt")).awaitTermination()
    got = read_indicators(spark, sink).toPandas().sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    batch = feature_frame(spark.createDataFrame(exp_bars)).toPandas().sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    assert len(got) == len(batch)
    for c in batch.columns:
        if c in ("symbol", "interval"):
            assert list(got[c]) == list(batch[c])
        elif c == "timestamp":
            assert list(got[c].astype("datetime64[us]")) == list(batch[c].astype("datetime64[us]"))
        else:
            a, b = got[c].to_numpy(dtype=float), batch[c].to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), c
