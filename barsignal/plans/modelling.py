"""Training jobs: fit the candidates on the time split, rank them and save the champion bundle."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.models.bundle import Bundle, bundle_exists, bundle_metadata, decode, feature_array, load_bundle, save_bundle
from barsignal.models.candidates import (
    CANDIDATE_NAMES,
    Candidate,
    CandidateSettings,
    fit_candidate,
    label_index,
)
from barsignal.operators.metrics import macro_scores
from barsignal.operators.splits import chronological_split
from barsignal.params import RunParams
from barsignal.plans.training import Pooled, pooled, vocabulary_of
from barsignal.session import folder_key, output_dir
from barsignal.sources.tables import contents_key


@dataclass
class TrainingSet:
    """Pooled rows split by time, as model inputs, kept for repeated fits."""

    pooled: Pooled
    vocabulary: list[str]
    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int
    contents: str
    cached: list
    fitted: dict = field(default_factory=dict)
    kept: list = field(default_factory=list)


_TRAINING_SETS: dict = {}
#: Fits are thousands of short jobs, whose time is mostly that of starting tasks.
ROWS_PER_PARTITION = 10_000


def data_key(data_dir: str) -> str:
    return folder_key(data_dir)


def training_set(spark: SparkSession, data_dir: str, run: RunParams = RunParams()) -> TrainingSet:
    """The time-split model inputs of a data folder, kept in the session until its bars or weights change."""
    key = (id(spark), data_key(data_dir), run)
    contents = contents_key(spark, data_dir, ["bars", "weights"])
    if known := _TRAINING_SETS.pop(key, None):
        if known.contents == contents:
            _TRAINING_SETS[key] = known
            return known
        for frame in known.cached:
            frame.unpersist()
    p = pooled(spark, data_dir, run)
    split = chronological_split(p.rows, run.test_ratio).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = vocabulary_of(split.filter(F.col("part") == "train"))
    n_rows = split.count()
    # The layout follows from the rows alone: tree learners draw their samples by partition and
    # position, so a model must not depend on the cluster's size or the order of arrival.
    parts = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    data = split.select(
        "symbol", "timestamp", "part", F.col("action").alias("label"),
        array_to_vector(feature_array(vocab)).alias("features"), label_index("action"),
    ).repartition(parts, "symbol", "timestamp").sortWithinPartitions("symbol", "timestamp").persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(F.col("part") == "train").drop("part")
    test = data.filter(F.col("part") == "test").drop("part")
    n_train, n_test = train.count(), test.count()
    ts = TrainingSet(p, vocab, train, test, n_train, n_test, contents, [p.series, split, data])
    _TRAINING_SETS[key] = ts
    return ts


def fitted(ts: TrainingSet, name: str, settings: CandidateSettings | None = None) -> Candidate:
    if name not in ts.fitted:
        settings = settings or CandidateSettings()
        ts.fitted[name] = fit_candidate(name, ts.train, settings)
    return ts.fitted[name]


def fit_all(ts: TrainingSet, names=CANDIDATE_NAMES, settings: CandidateSettings | None = None) -> dict:
    """Fit the candidates concurrently: each fit is a sequence of small Spark jobs, so running
    them side by side keeps the executors busy."""
    settings = settings or CandidateSettings()
    missing = [n for n in names if n not in ts.fitted]
    with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
        for name, model in zip(missing, pool.map(lambda n: fit_candidate(n, ts.train, settings), missing)):
            ts.fitted[name] = model
    return {n: ts.fitted[n] for n in names}


def test_predictions(ts: TrainingSet, model: Candidate) -> DataFrame:
    """symbol, timestamp, label, prediction, probabilities of every test row."""
    scored = model.probabilities(ts.test)
    action, _, pmap = decode(F.col("probs"))
    return scored.select("symbol", "timestamp", "label", action.alias("prediction"), pmap.alias("probabilities"))


def save_model(spark: SparkSession, data_dir: str, ts: TrainingSet, model: Candidate, kind: str = "models") -> str:
    path = output_dir(spark, kind, data_key(data_dir), model.name)
    meta = bundle_metadata(model.name, ts.vocabulary, ts.pooled.t1, ts.pooled.t2, RunParams().features,
                           ts.n_train, ts.n_test, version=f"{model.name}-{data_key(data_dir)}-{ts.contents}")
    save_bundle(spark, model, path, meta)
    return path


def _fit_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ts = training_set(spark, data_dir)
        model = fitted(ts, name)
        save_model(spark, data_dir, ts, model)
        return test_predictions(ts, model)

    job.__name__ = f"fit_{name}"
    job.__doc__ = f"Fit the ``{name}`` candidate on the training rows and score the test rows."
    return job


fit_logistic_regression = _fit_job("logreg")
fit_random_forest = _fit_job("rf")
fit_extra_trees = _fit_job("et")
fit_gradient_boosting = _fit_job("gb")
fit_hist_gradient_boosting = _fit_job("hgbt")
fit_mlp = _fit_job("mlp")
fit_rbf_svc = _fit_job("svc")


def leaderboard(ts: TrainingSet, models: dict) -> DataFrame:
    """model, position, f1_macro, acc, n_test of every candidate on the test rows.

    The per-model test predictions are kept in memory / disk until the caller has written the
    board; :func:`release` frees them."""
    parts = []
    for position, name in enumerate(models, start=1):
        # Each model's test predictions are small; keeping them stops the seven scoring plans
        # from being planned (and code-generated) as one.
        preds = test_predictions(ts, models[name]).select(
            F.lit(name).alias("model"), F.lit(position).alias("position"), "label", "prediction"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        preds.count()
        parts.append(preds)
    ts.kept.extend(parts)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    scores = macro_scores(union, group_cols=["model", "position"])
    return scores.select(
        "model", F.col("position").cast("int").alias("position"), "f1_macro", "acc", F.col("n").alias("n_test")
    )


def release(ts: TrainingSet) -> None:
    """Unpersist the test predictions kept while a leaderboard was computed."""
    while ts.kept:
        ts.kept.pop().unpersist()


def pick_champion(board: DataFrame) -> DataFrame:
    """The best row by macro F1, then accuracy, then position (null metrics last)."""
    order = [F.desc_nulls_last("f1_macro"), F.desc_nulls_last("acc"), F.asc("position")]
    return board.orderBy(*order).limit(1)


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out macro F1 and accuracy of all seven candidates; writes the leaderboard."""
    ts = training_set(spark, data_dir)
    board = leaderboard(ts, fit_all(ts))
    path = output_dir(spark, "reports", data_key(data_dir), "leaderboard")
    board.write.mode("overwrite").parquet(path)
    release(ts)
    return spark.read.parquet(path)


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion row of the candidate leaderboard."""
    board = candidate_leaderboard(spark, data_dir)
    return pick_champion(board).select("model", "position", "f1_macro", "acc")


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, "bundles", data_key(data_dir), "champion")


@dataclass
class TrainingResult:
    board: DataFrame
    champion: str
    bundle: Bundle
    training: TrainingSet


def train(spark: SparkSession, data_dir: str, bundle_dir: str | None = None, run: RunParams = RunParams()) -> TrainingResult:
    """Fit all candidates, rank them, and save the champion bundle to ``bundle_dir``."""
    ts = training_set(spark, data_dir, run)
    models = fit_all(ts)
    board_path = output_dir(spark, "reports", data_key(data_dir), "leaderboard")
    leaderboard(ts, models).write.mode("overwrite").parquet(board_path)
    release(ts)
    board = spark.read.parquet(board_path)
    champion = pick_champion(board).first()["model"]
    path = bundle_dir or bundle_path(spark, data_dir)
    meta = bundle_metadata(champion, ts.vocabulary, ts.pooled.t1, ts.pooled.t2, run.features,
                           ts.n_train, ts.n_test, version=f"{champion}-{data_key(data_dir)}-{ts.contents}")
    bundle = save_bundle(spark, models[champion], path, meta)
    return TrainingResult(board, champion, bundle, ts)


def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the seven candidates with the champion flagged; saves the champion."""
    result = train(spark, data_dir)
    return result.board.select(
        "model", "f1_macro", "acc", (F.col("model") == F.lit(result.champion)).alias("champion")
    )


def champion_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The saved champion bundle of a data folder, training it first when none is saved."""
    path = bundle_path(spark, data_dir)
    if bundle_exists(spark, path):
        return load_bundle(spark, path)
    return train(spark, data_dir).bundle
