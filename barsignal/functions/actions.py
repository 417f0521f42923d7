"""Actions, scores, signals and display stances as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsignal.params import ACTION_SCORES, SignalParams


def normalise_action(col: Column | str) -> Column:
    """Lower-case an action text and strip surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def action_score(col: Column | str) -> Column:
    """Sentiment score of an action, compared exactly; anything else (null included) is 0."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for action, score in ACTION_SCORES.items():
        expr = F.when(c == F.lit(action), F.lit(score)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


def label_action(r_next: Column | str, t1: Column | float, t2: Column | float) -> Column:
    """Five-class label from a forward return, with right-closed bins at ``-t2``, ``-t1``, ``t1`` and ``t2``.

    Thresholds may be Columns, such as scalar subqueries. Plain numbers need ``0 < t1 < t2``.
    """
    if not isinstance(t1, Column) and not isinstance(t2, Column) and not 0 < t1 < t2:
        raise ValueError(f"label thresholds need 0 < t1 < t2, got {t1}, {t2}")
    r = F.col(r_next) if isinstance(r_next, str) else r_next
    t1, t2 = F.lit(t1), F.lit(t2)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r <= -t2, "strong_sell")
        .when(r <= -t1, "sell")
        .when(r <= t1, "hold")
        .when(r <= t2, "buy")
        .otherwise("strong_buy")
    )


def rule_action(change_pct: Column | str) -> Column:
    """Model-free action from a percent price change, strict boundaries; null is hold."""
    x = F.col(change_pct) if isinstance(change_pct, str) else change_pct
    return (
        F.when(x > 2, "strong_buy")
        .when(x > 0.5, "buy")
        .when(x < -2, "strong_sell")
        .when(x < -0.5, "sell")
        .otherwise("hold")
    )


def _rounded(wss: Column | str, params: SignalParams) -> Column:
    w = F.col(wss) if isinstance(wss, str) else wss
    return F.round(w, params.round_places)


def index_signal(wss: Column | str, params: SignalParams = SignalParams()) -> Column:
    """BUY / SELL / HOLD from a weighted score, inclusive thresholds."""
    w = _rounded(wss, params)
    return (
        F.when(w >= params.buy, f"BUY {params.suffix}")
        .when(w <= params.sell, f"SELL {params.suffix}")
        .otherwise("HOLD")
    )


def strict_signal(wss: Column | str, params: SignalParams = SignalParams()) -> Column:
    """LONG / SHORT / HOLD from a weighted score, strict thresholds."""
    w = _rounded(wss, params)
    return (
        F.when(w > params.buy, f"LONG {params.suffix}")
        .when(w < params.sell, f"SHORT {params.suffix}")
        .otherwise(f"HOLD {params.suffix}")
    )


def stance_of_score(wss: Column | str, params: SignalParams = SignalParams()) -> Column:
    """BULLISH / BEARISH / NEUTRAL from a weighted score, strict thresholds."""
    w = _rounded(wss, params)
    return F.when(w > params.buy, "BULLISH").when(w < params.sell, "BEARISH").otherwise("NEUTRAL")


def stance_of_signal(signal: Column | str) -> Column:
    """BULLISH when a signal mentions BUY, BEARISH when it mentions SELL, else NEUTRAL."""
    s = F.col(signal) if isinstance(signal, str) else signal
    return (
        F.when(s.contains("BUY"), "BULLISH").when(s.contains("SELL"), "BEARISH").otherwise("NEUTRAL")
    )


def stance_confidence(stance: Column | str) -> Column:
    s = F.col(stance) if isinstance(stance, str) else stance
    return F.when(s.isin("BULLISH", "BEARISH"), "High").otherwise("Low")


def stance_tone(stance: Column | str) -> Column:
    s = F.col(stance) if isinstance(stance, str) else stance
    return F.when(s == "BULLISH", "positive").when(s == "BEARISH", "negative").otherwise("neutral")
