"""The seven candidate classifiers, all giving probabilities over the five actions.

Every candidate is fitted on a DataFrame with a ``features`` vector and a
``label_idx`` double (the action's index in :data:`~barsignal.params.CLASS_ORDER`), and exposes
``probabilities(df)`` -> ``df`` with ``probs``: an array of five probabilities in that class order.

* ``logreg`` - multinomial L2 logistic regression, ``regParam = 1 / (C n)`` on unscaled inputs
* ``rf``     - random forest, bootstrap, sqrt(d) inputs per split, at most 30 levels, balanced row weights
* ``et``     - extremely randomised trees on all rows: random split points, sqrt(d) inputs per split, no
               depth limit, balanced row weights
* ``gb``     - gradient-boosted trees (depth 3), one per class and round on the multinomial deviance
* ``hgbt``   - as ``gb`` with depth 5 and at least 20 rows per leaf
* ``mlp``    - standardised inputs, one hidden layer of 100 units, softmax output
* ``svc``    - random Fourier features of a Gaussian kernel, one linear SVM per class,
               Platt-calibrated margins normalised to sum to one
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVCModel, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignal.models import boosted_trees, descent, extra_trees
from barsignal.params import CLASS_ORDER

CANDIDATE_NAMES = ("logreg", "rf", "et", "gb", "hgbt", "mlp", "svc")
N_CLASSES = len(CLASS_ORDER)
SEED = 42


@dataclass(frozen=True)
class CandidateSettings:
    """Sizes of the candidates. Defaults follow the usual library defaults."""

    trees: int = 100
    max_depth: int = 30
    leaf_rows: int = 1
    et_depth: int | None = None
    boost_rounds: int = 100
    boost_rate: float = 0.1
    boost_depth: int = 3
    hist_depth: int = 5
    hist_bins: int = 255
    hist_min_rows: int = 20
    mlp_hidden: int = 100
    mlp_iter: int = 500
    logreg_iter: int = 2000
    logreg_c: float = 1.0
    svc_c: float = 1.0
    svc_features: int = 300
    svc_iter: int = 100
    parallel_fits: int = 5
    extra: dict = field(default_factory=dict)


def label_index(action: Column | str) -> Column:
    """Index of an action in the alphabetical class order, as a double with class metadata."""
    a = F.col(action) if isinstance(action, str) else action
    idx = (F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), a) - 1).cast("double")
    meta = {"ml_attr": {"type": "nominal", "vals": list(CLASS_ORDER)}}
    return idx.alias("label_idx", metadata=meta)


def probs_from_vector(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))


class Candidate:
    """A fitted candidate: ``probabilities(df)`` adds ``probs`` (five doubles, class order)."""

    name: str

    def probabilities(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        raise NotImplementedError


class PipelineCandidate(Candidate):
    def __init__(self, name: str, model: PipelineModel):
        self.name = name
        self.model = model

    def probabilities(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        return out.withColumn("probs", probs_from_vector("probability")).drop(
            "probability", "rawPrediction", "prediction", "scaled"
        )

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/pipeline")

    @classmethod
    def load(cls, name: str, path: str) -> "PipelineCandidate":
        return cls(name, PipelineModel.load(f"{path}/pipeline"))


class OneVsRestCandidate(Candidate):
    """One binary model per class, as in bundles saved by earlier versions; scores are normalised to sum to one."""

    def __init__(self, name: str, models: list[PipelineModel | None], score_col: str = "probability"):
        self.name = name
        self.models = models

    def probabilities(self, df: DataFrame) -> DataFrame:
        out = df
        cols = []
        for i, m in enumerate(self.models):
            c = f"_p{i}"
            if m is None:
                out = out.withColumn(c, F.lit(0.0))
            else:
                out = m.transform(out).withColumn(c, vector_to_array(F.col("probability"))[1]).drop(
                    "probability", "rawPrediction", "prediction"
                )
            cols.append(F.col(c))
        total = sum(cols[1:], cols[0])
        even = F.lit(1.0 / N_CLASSES)
        probs = F.array(*[F.when(total > 0, c / total).otherwise(even) for c in cols])
        return out.withColumn("probs", probs).drop(*[f"_p{i}" for i in range(len(self.models))])

    def save(self, path: str) -> None:
        for i, m in enumerate(self.models):
            if m is not None:
                m.write().overwrite().save(f"{path}/class_{i}")

    @classmethod
    def load(cls, name: str, path: str, present: list[bool]) -> "OneVsRestCandidate":
        return cls(name, [PipelineModel.load(f"{path}/class_{i}") if p else None for i, p in enumerate(present)])


def _waves(x: np.ndarray, weights: np.ndarray, offsets: np.ndarray, kind: type = np.float64) -> np.ndarray:
    return math.sqrt(2.0 / weights.shape[1]) * np.cos((x @ weights + offsets).astype(kind))


def _sides(label: np.ndarray) -> np.ndarray:
    """For each row and class, 1 if the row is of that class and -1 otherwise."""
    return np.where(label[:, None] == np.arange(N_CLASSES), 1, -1).astype(np.float32)


@dataclass
class KernelSvcCandidate(Candidate):
    """Random Fourier features + one linear SVM per class + Platt calibration per class."""

    weights: np.ndarray
    offsets: np.ndarray
    svms: np.ndarray  # a row for each class: its coefficients and, last, its intercept
    platt: np.ndarray  # a row for each class: a and b of ``P(y=1 | margin m) = 1 / (1 + exp(a m + b))``
    present: list[bool]
    name = "svc"

    def shares(self, x: np.ndarray) -> np.ndarray:
        margins = _waves(x, self.weights, self.offsets) @ self.svms[:, :-1].T + self.svms[:, -1]
        found = np.where(self.present, 0.5 - 0.5 * np.tanh((self.platt[:, 0] * margins + self.platt[:, 1]) / 2), 0.0)
        total = found.sum(1, keepdims=True)
        return np.where(total > 0, found / np.where(total > 0, total, 1.0), 1.0 / N_CLASSES)

    def probabilities(self, df: DataFrame) -> DataFrame:
        model = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def shares(x: pd.Series) -> pd.Series:
            return pd.Series(list(model.value.shares(np.vstack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

        return df.withColumn("probs", shares(vector_to_array(F.col("features"))))

    def save(self, path: str) -> None:
        meta = {name: getattr(self, name).tolist() for name in ("weights", "offsets", "svms", "platt")}
        ss = SparkSession.getActiveSession()
        ss.createDataFrame([(json.dumps(meta | {"present": self.present}),)], "json string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/kernel")

    @classmethod
    def load(cls, path: str) -> "KernelSvcCandidate":
        ss = SparkSession.getActiveSession()
        meta = json.loads(ss.read.text(f"{path}/kernel").first()[0])
        if "svms" not in meta:  # bundles saved by earlier versions hold one model per class
            models = [LinearSVCModel.load(f"{path}/svm_{i}") if p else None for i, p in enumerate(meta["present"])]
            meta["svms"] = [[*m.coefficients.toArray(), m.intercept] if m else [0.0] * (len(meta["offsets"]) + 1) for m in models]
            meta["platt"] = [p or [0.0, 0.0] for p in meta["platt"]]
        return cls(*(np.array(meta[name]) for name in ("weights", "offsets", "svms", "platt")), meta["present"])


def fit_kernel_svc(train: DataFrame, settings: CandidateSettings, d: int, n: int) -> KernelSvcCandidate:
    """All classes are fitted side by side, with the same passes over the table."""
    variance = train.select(F.explode(vector_to_array("features")).alias("v")).select(F.var_pop("v")).first()[0]
    gamma = 1.0 / (d * variance) if variance and variance > 0 else 1.0
    rng = np.random.default_rng(SEED)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, settings.svc_features))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=settings.svc_features)
    kernel = train.sparkSession.sparkContext.broadcast((weights, offsets))
    blocks = descent.kept_blocks(train, n)

    def hinge(svms: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        waves, sides, svms = _waves(x, *kernel.value, np.float32), _sides(label), svms.astype(np.float32)
        short = np.maximum(1 - sides * (waves @ svms[:, :-1].T + svms[:, -1]), 0)
        slope = np.where(short > 0, -sides, 0)
        return np.column_stack([short.sum(0, dtype=float), slope.T @ waves, slope.sum(0, dtype=float)])

    def penalised(svms: np.ndarray) -> np.ndarray:
        free = np.column_stack([svms[:, :-1], np.zeros(len(svms))]) / (settings.svc_c * n)
        return descent.summed(blocks, hinge, svms) / n + np.column_stack([(free * svms).sum(1) / 2, free])

    svms = descent.lowest(penalised, np.zeros((N_CLASSES, settings.svc_features + 1)), settings.svc_iter)

    def deviance(platt: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        margins, sides = _waves(x, *kernel.value) @ svms[:, :-1].T + svms[:, -1], _sides(label)
        wrong = sides * (platt[:, 0] * margins + platt[:, 1])
        slope = sides * (0.5 + 0.5 * np.tanh(wrong / 2))
        return np.column_stack([np.logaddexp(0, wrong).sum(0), (slope * margins).sum(0), slope.sum(0)])

    platt = descent.lowest(lambda tried: descent.summed(blocks, deviance, tried) / n, np.zeros((N_CLASSES, 2)), 100)
    present = {int(row["label_idx"]) for row in train.select("label_idx").distinct().collect()}
    blocks.unpersist()
    return KernelSvcCandidate(weights, offsets, svms, platt, [k in present for k in range(N_CLASSES)])


def fit_network(train: DataFrame, settings: CandidateSettings, d: int, n: int) -> PipelineCandidate:
    """A network with one hidden layer on standardised inputs."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(train)
    scaled, hidden = scaler.transform(train), settings.mlp_hidden
    blocks = descent.kept_blocks(scaled, n, "scaled")

    def deviance(networks: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        x, place = x.astype(np.float32), np.arange(len(x))
        inward, shift, outward, last = np.split(networks[0].astype(np.float32), np.cumsum([d * hidden, hidden, hidden * N_CLASSES]))
        inward, outward = inward.reshape(d, hidden), outward.reshape(hidden, N_CLASSES)
        units = 0.5 + 0.5 * np.tanh((x @ inward + shift) / 2)
        scores = units @ outward + last
        scores -= scores.max(1, keepdims=True)
        shares = np.exp(scores)
        total = shares.sum(1, keepdims=True)
        loss = (np.log(total[:, 0]) - scores[place, label]).sum(dtype=float)
        shares /= total
        shares[place, label] -= 1
        back = shares @ outward.T * units * (1 - units)
        return np.concatenate([[loss], (x.T @ back).ravel(), back.sum(0), (units.T @ shares).ravel(), shares.sum(0)])[None]

    rng = np.random.default_rng(SEED)
    start = np.concatenate([rng.uniform(-2.4, 2.4, (ins + 1) * outs) / ins for ins, outs in ((d, hidden), (hidden, N_CLASSES))])
    found = descent.lowest(lambda tried: descent.summed(blocks, deviance, tried) / n, start[None], settings.mlp_iter)[0]
    blocks.unpersist()
    # Without iterations, the classifier takes the weights as they are.
    network = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label_idx", layers=[d, hidden, N_CLASSES], maxIter=0,
                                             initialWeights=Vectors.dense(found), seed=SEED).fit(scaled)
    return PipelineCandidate("mlp", PipelineModel(stages=[scaler, network]))


class TreesCandidate(Candidate):
    """Extremely randomised trees or a random forest of :mod:`~barsignal.models.extra_trees`."""

    def __init__(self, name: str, groups: list[extra_trees.Trees], weights: np.ndarray):
        self.name = name
        self.groups = groups
        self.weights = weights

    def probabilities(self, df: DataFrame) -> DataFrame:
        model = df.sparkSession.sparkContext.broadcast((self.groups, self.weights))  # loaded for fitting anyway

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def shares(x: pd.Series) -> pd.Series:
            return pd.Series(list(extra_trees.class_shares(*model.value, np.vstack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

        return df.withColumn("probs", shares(vector_to_array(F.col("features"))))

    def save(self, path: str) -> None:
        extra_trees.save_groups(SparkSession.getActiveSession(), self.groups, self.weights, f"{path}/trees")

    @classmethod
    def load(cls, name: str, path: str) -> "TreesCandidate":
        return cls(name, *extra_trees.load_groups(SparkSession.getActiveSession(), f"{path}/trees"))


class BoostedCandidate(Candidate):
    """Gradient-boosted trees of :mod:`~barsignal.models.boosted_trees`."""

    def __init__(self, name: str, model: boosted_trees.Boosted):
        self.name = name
        self.model = model

    def probabilities(self, df: DataFrame) -> DataFrame:
        model = df.sparkSession.sparkContext.broadcast(self.model)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def shares(x: pd.Series) -> pd.Series:
            return pd.Series(list(model.value.probabilities(np.vstack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

        return df.withColumn("probs", shares(vector_to_array(F.col("features"))))

    def save(self, path: str) -> None:
        boosted_trees.save_boosted(SparkSession.getActiveSession(), self.model, f"{path}/trees")

    @classmethod
    def load(cls, name: str, path: str) -> "BoostedCandidate":
        return cls(name, boosted_trees.load_boosted(SparkSession.getActiveSession(), f"{path}/trees"))


def fit_candidate(name: str, train: DataFrame, settings: CandidateSettings = CandidateSettings()) -> Candidate:
    """Fit candidate ``name`` on ``train`` (``features`` vector, ``label_idx``)."""
    n = train.count()
    d = len(train.first()["features"])
    if name == "logreg":
        lr = LogisticRegression(family="multinomial", regParam=1.0 / (settings.logreg_c * n), elasticNetParam=0.0,
                                standardization=False, maxIter=settings.logreg_iter, tol=1e-6, labelCol="label_idx")
        return PipelineCandidate(name, Pipeline(stages=[lr]).fit(train))
    if name in ("rf", "et"):
        depth = settings.max_depth if name == "rf" else settings.et_depth
        return TreesCandidate(name, *extra_trees.fit_groups(train, N_CLASSES, settings.trees, SEED, settings.leaf_rows, depth,
                                                            settings.parallel_fits, forest=name == "rf"))
    if name in ("gb", "hgbt"):
        depth, leaf_rows = (settings.boost_depth, 1) if name == "gb" else (settings.hist_depth, settings.hist_min_rows)
        return BoostedCandidate(name, boosted_trees.fit_boosted(train, N_CLASSES, settings.boost_rounds, settings.boost_rate,
                                                                depth, settings.hist_bins, leaf_rows))
    if name == "mlp":
        return fit_network(train, settings, d, n)
    if name == "svc":
        return fit_kernel_svc(train, settings, d, n)
    raise ValueError(f"unknown candidate {name!r}")


def save_candidate(model: Candidate, path: str) -> dict:
    """Persist a fitted candidate; returns the description needed to load it back."""
    model.save(path)
    if isinstance(model, OneVsRestCandidate):
        return {"kind": "ovr", "name": model.name, "present": [m is not None for m in model.models]}
    if isinstance(model, KernelSvcCandidate):
        return {"kind": "svc", "name": "svc"}
    if isinstance(model, TreesCandidate):
        return {"kind": "et", "name": model.name}
    if isinstance(model, BoostedCandidate):
        return {"kind": "boosted", "name": model.name}
    return {"kind": "pipeline", "name": model.name}


def load_candidate(desc: dict, path: str) -> Candidate:
    kind = desc["kind"]
    if kind == "ovr":
        return OneVsRestCandidate.load(desc["name"], path, desc["present"])
    if kind == "svc":
        return KernelSvcCandidate.load(path)
    if kind == "et":
        return TreesCandidate.load(desc["name"], path)
    if kind == "boosted":
        return BoostedCandidate.load(desc["name"], path)
    return PipelineCandidate.load(desc["name"], path)
