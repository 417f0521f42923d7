"""Parameters and fixed vocabularies shared by every job."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# The five trading actions, in the order of their sentiment.
ACTIONS_BY_SENTIMENT = ("strong_sell", "sell", "hold", "buy", "strong_buy")

# Sentiment score of each action; any other text scores 0.
ACTION_SCORES = {"strong_sell": -2, "sell": -1, "hold": 0, "buy": 1, "strong_buy": 2}

# Class order used for probability vectors: alphabetical, so ties break to the first name.
CLASS_ORDER = tuple(sorted(ACTIONS_BY_SENTIMENT))

# Model input features, in the order the model sees them.
FEATURE_COLUMNS = (
    "log_return",
    "range_rel",
    "body_rel",
    "ma_s",
    "ma_l",
    "ma_cross",
    "volatility",
    "rsi",
    "atr_rel",
    "bb_width",
    "volume",
)

# Sizes of a forward return beyond which a bar is labelled buy or sell, and strong_buy or strong_sell.
LABEL_THRESHOLDS = (0.001, 0.003)

# Bar columns of the clean bar table.
BAR_KEY = ("symbol", "interval", "timestamp")
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = BAR_KEY + PRICE_COLUMNS

# Default index holdings used when the holdings page cannot be parsed: ticker and raw weight,
# in file order. They are normalised to sum to one before use.
DEFAULT_HOLDINGS = (
    ("AAPL", 0.12),
    ("MSFT", 0.11),
    ("NVDA", 0.10),
    ("AMZN", 0.08),
    ("GOOGL", 0.07),
    ("META", 0.05),
    ("AVGO", 0.05),
    ("TSLA", 0.04),
    ("COST", 0.03),
    ("PEP", 0.03),
)

# Stored history window, in bars, per interval; other intervals use RETENTION_DEFAULT.
RETENTION_BARS = {"1h": 220, "5m": 820}
RETENTION_DEFAULT = 820


class FeatureParams(NamedTuple):
    """Window of each indicator in bars, under the names that model bundles store."""

    ma_s: int = 5
    ma_l: int = 20
    volatility: int = 20
    rsi: int = 14
    atr: int = 14
    bb: int = 20

    @property
    def longest(self) -> int:
        """Rows after which every indicator is complete, and how far back one may read."""
        return max(self)


@dataclass(frozen=True)
class SessionParams:
    """Regular trading session, compared by local clock minute (inclusive)."""

    timezone: str = "America/New_York"
    open_minute: int = 9 * 60 + 30
    close_minute: int = 16 * 60


@dataclass(frozen=True)
class SignalParams:
    """Thresholds turning a weighted sentiment score into an index signal."""

    buy: float = 0.5
    sell: float = -0.5
    suffix: str = "/NQ"
    round_places: int = 12


@dataclass(frozen=True)
class RunParams:
    """Options of a training / scoring run."""

    interval: str = "1h"
    max_symbols: int | None = 10
    expected_bars: int = 195
    test_ratio: float = 0.2
    reference_ratio: float = 0.7
    drift_limit: int = 10
    f1_floor: float = 0.20
    features: FeatureParams = FeatureParams()
