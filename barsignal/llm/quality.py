"""A text quality classifier learnt from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.llm.words import shingle_hashes, text_slices, word_hashes

#: Rows of each kind that training reads at most; the model has about 100 weights.
SAMPLE_ROWS = 20_000

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".", ",", "!?", "'\"():;-"]
_OTHER, _WIDE = len(_KINDS), len(_KINDS) + 1
_COUNT = len(_KINDS) + 2
FEATURES = _COUNT * _COUNT + 3


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[128:] = _WIDE
    for kind, characters in enumerate(_KINDS):
        kinds[list(characters.encode())] = kind
    return kinds


def text_features(texts: pa.Array) -> np.ndarray:
    """Features of whole texts: how often each kind of byte follows each other kind, how many words
    repeat the word before, how many three-word runs occur again, and the mean word length."""
    kinds, words_of = _byte_kinds(), word_hashes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, value in enumerate(texts):
        data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
        words = words_of[0][words_of[1][row] : words_of[1][row + 1]]
        if len(data) > 1:
            found = kinds[data]
            pairs = np.bincount(found[:-1] * _COUNT + found[1:], minlength=_COUNT * _COUNT)
            out[row, : _COUNT * _COUNT] = np.sqrt(pairs / (len(data) - 1))
        if len(words) > 1:
            runs = shingle_hashes(words, 3)
            out[row, -3] = np.sqrt(np.mean(words[1:] == words[:-1]))
            out[row, -2] = np.sqrt(1 - len(np.unique(runs)) / len(runs))
            out[row, -1] = np.log1p(len(data) / len(words)) / 4
    return out


class NoTrustedTextError(ValueError):
    """No document is labelled as good, so there is nothing to learn from."""


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_nonnegative_risk(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500,
                         rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with the logistic loss.

    The risk of calling a good text bad is known from the trusted texts. The risk of calling a bad
    text good is the unlabelled texts' risk less the share that good texts have in it. Where
    that difference falls below zero the model has begun to fit the sample, so the step goes the
    other way.
    """
    both = np.vstack([trusted, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), np.maximum(both.std(0), 0.02)
    good, mixed = (trusted - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(both.shape[1]), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) for x in (good, mixed))
        bad_risk = -np.log(1 - p_mixed + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        on_good, on_mixed = prior * p_good / len(good), p_mixed / len(mixed)
        if bad_risk >= 0:
            slope_good, slope_mixed = prior * (p_good - 1) / len(good) - on_good, on_mixed
        else:
            slope_good, slope_mixed = on_good, -on_mixed
        slope = np.append(slope_good @ good + slope_mixed @ mixed + decay * weights, slope_good.sum() + slope_mixed.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Trusted texts are those labelled 1; the unlabelled ones are drawn from all documents. The class
    prior is the share of 1 among all labels. Each kind is a sample of at most ``most`` rows,
    chosen by a hash of ``doc_id``. Null labels and ids without a document are ignored. Raises
    :class:`NoTrustedTextError` if there is no trusted text.
    """
    labels = labels.where("quality is not null")
    prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    trusted = labels.where("quality = 1").select("doc_id").distinct().orderBy(*order).limit(most)
    mixed = docs.select("doc_id").distinct().orderBy(*order).limit(most)
    # At most 2 x ``most`` ids.
    chosen = trusted.withColumn("trusted", F.lit(True)).union(mixed.withColumn("trusted", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                features = [x.tobytes() for x in text_features(batch.column(1)[start:stop])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(features, pa.binary())], ["trusted", "features"]
                )

    rows = docs.join(F.broadcast(chosen), "doc_id").select("trusted", "text")
    found = rows.mapInArrow(run, "trusted boolean, features binary").collect()
    good, unlabelled = (
        np.array([np.frombuffer(r.features, np.float32) for r in found if r.trusted == kind]).reshape(-1, FEATURES)
        for kind in (True, False)
    )
    if not len(good):
        raise NoTrustedTextError("no document is labelled as good")
    return fit_nonnegative_risk(good, unlabelled, prior)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of the whole text from 0 to 1, higher if it is more likely good; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.scores(text_features(texts[start:stop])) for start, stop in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scores(text)


def learnt_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Score of ``text`` by a model fitted to ``docs`` and ``labels``.

    Without a trusted text, as in an empty table, nothing speaks against any text and all score 1.
    """
    try:
        return quality_score(fit_quality(docs, labels), F.col("text"))
    except NoTrustedTextError:
        return F.lit(1.0)
