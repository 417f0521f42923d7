"""Pooled labelled dataset, label thresholds, splits and model input vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.functions.actions import label_action
from barsignal.operators.indicators import SERIES_KEYS, series_frame
from barsignal.operators.positions import POS
from barsignal.operators.quantiles import approx_quantiles, exact_quantiles
from barsignal.operators.splits import baseline_current_split as _bc_split
from barsignal.operators.splits import chronological_split as _chrono_split
from barsignal.params import FEATURE_COLUMNS, LABEL_THRESHOLDS, FeatureParams, RunParams
from barsignal.plans.market import clean
from barsignal.sources.tables import load
from barsignal.sources.weights import universe

POOLED_COLUMNS = ("symbol", "timestamp", *FEATURE_COLUMNS, "r_next", "action")


def thresholds_from_quantiles(q40, q80, m: int, min_count: int = 10) -> tuple[float, float]:
    """Apply the small-sample fallback and the ``t2 = 2 * t1`` rule."""
    if m < min_count or q40 is None or q80 is None:
        return LABEL_THRESHOLDS
    t1, t2 = float(q40), float(q80)
    if t2 <= t1:
        t2 = 2.0 * t1
    return t1, t2


def label_thresholds(series: DataFrame, approximate: bool = False, accuracy: int = 10000) -> tuple[float, float, int]:
    """40th / 80th percentiles of |r_next| over all rows of ``series`` (warm-up included)."""
    x = series.select(F.abs("r_next").alias("x")).filter(F.col("x").isNotNull())
    if approximate:
        (q40, q80), m = approx_quantiles(x, "x", [0.4, 0.8], accuracy)
    else:
        (q40, q80), m = exact_quantiles(x, "x", [0.4, 0.8])
    t1, t2 = thresholds_from_quantiles(q40, q80, m)
    return t1, t2, m


@dataclass
class Pooled:
    """The pooled labelled rows of a run and how they were labelled."""

    rows: DataFrame
    t1: float
    t2: float
    n_values: int
    universe: list[str]
    series: DataFrame


def universe_series(spark: SparkSession, data_dir: str, run: RunParams = RunParams()) -> tuple[DataFrame, list[str]]:
    """Series frame of the universe's clean bars of ``run.interval``, kept in memory / disk."""
    uni = universe(load(spark, data_dir, "weights"), run.max_symbols)
    symbols = [r["symbol"] for r in uni.collect()]
    if not symbols:
        raise ValueError("the universe is empty")
    bars = clean(spark, data_dir, intervals=[run.interval], symbols=symbols)
    sf = series_frame(bars, SERIES_KEYS, run.features).persist(StorageLevel.MEMORY_AND_DISK)
    return sf, symbols


def usable_rows(sf: DataFrame, params: FeatureParams = FeatureParams()) -> DataFrame:
    """The rows of a series frame after warm-up that have all features and a forward return."""
    return sf.filter(F.col(POS) > params.longest).dropna(subset=["r_next", *FEATURE_COLUMNS])


def pooled_from_series(sf: DataFrame, symbols: list[str], params: FeatureParams = FeatureParams(),
                       t1: float | None = None, t2: float | None = None) -> Pooled:
    if t1 is None:
        t1, t2, m = label_thresholds(sf)
        if m == 0:
            raise ValueError("no clean bars for the universe")
    else:
        m = -1
    rows = usable_rows(sf, params).withColumn("action", label_action("r_next", F.lit(t1), F.lit(t2)))
    return Pooled(rows.select(*POOLED_COLUMNS), t1, t2, m, symbols, sf)


def pooled(spark: SparkSession, data_dir: str, run: RunParams = RunParams()) -> Pooled:
    sf, symbols = universe_series(spark, data_dir, run)
    return pooled_from_series(sf, symbols, run.features)


def dynamic_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact label thresholds from the universe's pooled forward returns: t1, t2, n."""
    sf, _ = universe_series(spark, data_dir)
    t1, t2, m = label_thresholds(sf)
    return spark.range(1).select(F.lit(t1).alias("t1"), F.lit(t2).alias("t2"), F.lit(m).cast("long").alias("n"))


def dynamic_label_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label thresholds within a relative rank error of 1e-4 (``percentile_approx``)."""
    sf, _ = universe_series(spark, data_dir)
    t1, t2, m = label_thresholds(sf, approximate=True)
    return spark.range(1).select(F.lit(t1).alias("t1"), F.lit(t2).alias("t2"), F.lit(m).cast("long").alias("n"))


def pooled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All universe symbols' labelled 1h rows with pooled thresholds."""
    return pooled(spark, data_dir).rows


def chronological_split(spark: SparkSession, data_dir: str, test_ratio: float = 0.2) -> DataFrame:
    rows = pooled(spark, data_dir).rows
    return _chrono_split(rows, test_ratio).select("symbol", "timestamp", "part")


def baseline_current_split(spark: SparkSession, data_dir: str, reference_ratio: float = 0.7) -> DataFrame:
    rows = pooled(spark, data_dir).rows
    return _bc_split(rows, reference_ratio).select("symbol", "timestamp", "period")


def vocabulary_of(rows: DataFrame) -> list[str]:
    """Sorted distinct symbols (bounded by the universe size)."""
    return sorted(r["symbol"] for r in rows.select("symbol").distinct().collect())


def input_array(vocabulary: list[str]):
    """The model input as an array: the eleven features, then one slot per vocabulary symbol."""
    one_hot = [F.when(F.col("symbol") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocabulary]
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS], *one_hot)


def model_input_vectors(spark: SparkSession, data_dir: str, test_ratio: float = 0.2) -> DataFrame:
    """Feature arrays (11 features + symbol one-hot over the training vocabulary) and labels."""
    rows = pooled(spark, data_dir).rows
    split = _chrono_split(rows, test_ratio)
    vocab = vocabulary_of(split.filter(F.col("part") == "train"))
    return rows.select("symbol", "timestamp", input_array(vocab).alias("features"), F.col("action").alias("label"))
