"""The model bundle: a fitted candidate saved together with everything needed to score.

Layout under the bundle folder: ``model/`` (the candidate's MLlib parts) and ``metadata/`` (one
JSON line: model name, feature order, symbol vocabulary, label thresholds, indicator windows,
dataset sizes, version). Both are written and read through Spark, so the folder may live on any
file system the cluster shares.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barsignal.models.candidates import Candidate, load_candidate, save_candidate
from barsignal.params import CLASS_ORDER, FEATURE_COLUMNS, FeatureParams


def one_hot_array(vocabulary: list[str], symbol: Column | str = "symbol") -> list[Column]:
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return [F.when(s == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocabulary]


def feature_array(vocabulary: list[str], symbol: Column | str = "symbol") -> Column:
    """The eleven features followed by the symbol one-hot; an unknown symbol is all zeros."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS], *one_hot_array(vocabulary, symbol))


def with_sparse_features(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``features``: the values of :func:`feature_array` as a vector that stores no zeros.

    A row takes the same room however long the vocabulary is.
    """
    symbols = StringIndexerModel.from_labels(vocabulary, inputCol="symbol", outputCol="_symbol", handleInvalid="keep")
    indexed = symbols.transform(rows)
    # The last index stands for unknown symbols, and the encoder drops it.
    encoded = OneHotEncoder(inputCol="_symbol", outputCol="_one_hot").fit(indexed).transform(indexed)
    inputs = VectorAssembler(inputCols=[*FEATURE_COLUMNS, "_one_hot"], outputCol="features")
    return inputs.transform(encoded).drop("_symbol", "_one_hot")


def decode(probs: Column) -> tuple[Column, Column, Column]:
    """(action, confidence, probability map) from a probability array in class order.
    The first largest probability wins, so ties go to the alphabetically first action."""
    classes = F.array(*[F.lit(c) for c in CLASS_ORDER])
    top = F.array_max(probs)
    action = F.element_at(classes, F.array_position(probs, top).cast("int"))
    return action, top, F.map_from_arrays(classes, probs)


@dataclass
class Bundle:
    model: Candidate
    meta: dict

    @property
    def vocabulary(self) -> list[str]:
        return list(self.meta["vocabulary"])

    @property
    def windows(self) -> FeatureParams:
        """The indicator windows the model was trained with."""
        return FeatureParams(**self.meta.get("windows", {}))

    @property
    def input_length(self) -> int:
        return len(FEATURE_COLUMNS) + len(self.vocabulary)

    def score_rows(self, rows: DataFrame) -> DataFrame:
        """Score rows carrying the feature columns and ``symbol``; adds action, confidence,
        probabilities (map) and probs (array)."""
        vec = rows.withColumn("features", array_to_vector(feature_array(self.vocabulary)))
        return self.score_vectors(vec)

    def score_vectors(self, rows: DataFrame) -> DataFrame:
        """Score rows carrying a ``features`` vector."""
        scored = self.model.probabilities(rows)
        action, conf, pmap = decode(F.col("probs"))
        return scored.withColumn("action", action).withColumn("confidence", conf).withColumn(
            "probabilities", pmap
        ).drop("features")


def save_bundle(spark: SparkSession, model: Candidate, path: str, meta: dict) -> Bundle:
    desc = save_candidate(model, f"{path}/model")
    full = dict(meta, model_desc=desc, model=model.name)
    spark.createDataFrame([(json.dumps(full),)], "json string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )
    return Bundle(model, full)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return Bundle(load_candidate(meta["model_desc"], f"{path}/model"), meta)


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete bundle (its metadata) is stored at ``path``."""
    try:
        return spark.read.text(f"{path}/metadata").limit(1).count() == 1
    except AnalysisException:
        return False


def bundle_metadata(name: str, vocabulary: list[str], t1: float, t2: float, params: FeatureParams,
                    n_train: int, n_test: int, version: str) -> dict:
    return {
        "model": name,
        "feature_columns": list(FEATURE_COLUMNS) + [f"sym_{v}" for v in vocabulary],
        "vocabulary": list(vocabulary),
        "t1": t1,
        "t2": t2,
        "windows": params._asdict(),
        "n_train": n_train,
        "n_test": n_test,
        "model_version": version,
        "classes": list(CLASS_ORDER),
    }
