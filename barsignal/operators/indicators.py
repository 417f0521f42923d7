"""Technical indicators, forward returns and labels over per-series windows.

All indicators are row-based: an n-bar value uses the current and previous n-1 rows of one
(symbol, interval) series in time order, and is null unless all n inputs are present. Windows run
over the bounded blocks of :mod:`barsignal.operators.positions`, so a very long or very hot series
is spread over many tasks, and results equal one window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.operators.positions import (
    DEFAULT_BLOCK_ROWS,
    block_window,
    drop_halo,
    time_bucket,
    with_blocks,
    with_positions,
)
from barsignal.params import FeatureParams
from barsignal.sources.tables import require_columns

SERIES_KEYS = ("symbol", "interval")
# Keeps the relative strength finite when no bar of the window fell.
RSI_EPSILON = 1e-9
INDICATOR_COLUMNS = (
    "log_return",
    "range_rel",
    "body_rel",
    "ma_s",
    "ma_l",
    "ma_cross",
    "volatility",
    "rsi",
    "atr",
    "atr_rel",
    "bb_width",
)


def series_frame(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    params: FeatureParams = FeatureParams(),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_unit: str = "day",
    order_col: str = "timestamp",
) -> DataFrame:
    """Bars with their exact series position ``_pos`` and every derived per-row column.

    Rows are ordered by ``order_col`` within each ``keys`` group. Adds ``prev_close``, ``next_close``, ``next_timestamp``, ``tr``, the indicator columns of
    :data:`INDICATOR_COLUMNS` and ``r_next``. Columns a caller does not select are pruned by the
    optimizer, so narrow jobs pay only for the windows they use.
    """
    keys = list(keys)
    require_columns(bars, [*keys, order_col, "timestamp", "open", "high", "low", "close"])
    # Time-ordered series are counted per day; any other order (e.g. list position within a
    # bounded request) is numbered directly.
    bucket = time_bucket(order_col, bucket_unit) if order_col == "timestamp" else F.lit(0)
    positioned = with_positions(bars, keys, [order_col], bucket)
    blocked = with_blocks(positioned, back=params.longest, ahead=1, block_rows=block_rows)
    w = block_window(keys)

    def frame(n: int):
        return w.rowsBetween(-(n - 1), 0)

    def full(agg, col: Column, n: int) -> Column:
        return F.when(F.count(col).over(frame(n)) == n, agg(col).over(frame(n)))

    close, high, low, open_ = F.col("close"), F.col("high"), F.col("low"), F.col("open")
    prev = F.lag(close).over(w)
    step1 = blocked.select(
        "*",
        prev.alias("prev_close"),
        F.lead(close).over(w).alias("next_close"),
        F.lead("timestamp").over(w).alias("next_timestamp"),
    )
    d = close - F.col("prev_close")
    gain = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    tr = F.greatest(
        F.abs(high - low), F.abs(high - F.col("prev_close")), F.abs(low - F.col("prev_close"))
    )
    step2 = step1.select(
        "*",
        gain.alias("_gain"),
        loss.alias("_loss"),
        tr.alias("tr"),
    )
    eps = F.lit(RSI_EPSILON)
    ma_s = full(F.avg, close, params.ma_s)
    ma_l = full(F.avg, close, params.ma_l)
    vol = full(F.stddev_pop, close, params.volatility)
    bb_mean = full(F.avg, close, params.bb)
    bb_sd = full(F.stddev_pop, close, params.bb)
    g = full(F.avg, F.col("_gain"), params.rsi)
    lo = full(F.avg, F.col("_loss"), params.rsi)
    atr = full(F.avg, F.col("tr"), params.atr)
    step3 = step2.select(
        "*",
        (F.ln(close) - F.ln(F.col("prev_close"))).alias("log_return"),
        F.try_divide(high - low, close).alias("range_rel"),
        F.try_divide(close - open_, close).alias("body_rel"),
        ma_s.alias("ma_s"),
        ma_l.alias("ma_l"),
        vol.alias("volatility"),
        (F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + (g + eps) / (lo + eps))).alias("rsi"),
        atr.alias("atr"),
        F.try_divide(F.lit(4.0) * bb_sd, bb_mean).alias("bb_width"),
        F.try_divide(F.col("next_close") - close, close).alias("r_next"),
    )
    out = step3.select(
        "*",
        F.try_divide(F.col("ma_s") - F.col("ma_l"), F.col("ma_l")).alias("ma_cross"),
        F.try_divide(F.col("atr"), close).alias("atr_rel"),
    ).drop("_gain", "_loss")
    return drop_halo(out)


def feature_frame(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    params: FeatureParams = FeatureParams(),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Clean bars with the eleven indicator columns (plus ``atr``)."""
    keys = list(keys)
    sf = series_frame(bars, keys, params, block_rows)
    return sf.select(
        *keys,
        "timestamp",
        "close",
        "log_return",
        "range_rel",
        "body_rel",
        "ma_s",
        "ma_l",
        "ma_cross",
        "volatility",
        "rsi",
        "atr",
        "atr_rel",
        "bb_width",
        "volume",
    )
