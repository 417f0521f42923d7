"""Boosted trees on rows made up for these tests."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from barsignal.models import boosted_trees
from barsignal.models.candidates import CandidateSettings, fit_candidate

CLASSES = 5


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=(600, 3)), np.ones(600), rng.integers(0, 2, 600)])
    label = np.where(x[:, 0] > 0.3, 2, np.where(x[:, 4] > 0, 0, 4))
    rows = spark.createDataFrame(list(zip(x.tolist(), map(float, label))), "x array<double>, label_idx double")
    return rows.select(array_to_vector("x").alias("features"), "label_idx").persist(), x, label


def fit(rows):
    return boosted_trees.fit_boosted(rows, CLASSES, rounds=6, rate=0.3, depth=3, bins=64, leaf_rows=5)


def test_classes_are_learnt_and_absent_ones_have_no_share(data):
    model = fit(data[0])
    shares = model.probabilities(data[1])
    assert np.allclose(shares.sum(1), 1) and (shares[:, [1, 3]] == 0).all()
    assert (shares.argmax(1) == data[2]).mean() > 0.98
    trees, _ = model.rounds[0]
    assert trees.feature[2] == 0 and abs(trees.threshold[2] - 0.3) < 0.1


def test_trees_do_not_depend_on_how_rows_are_stored(data, monkeypatch):
    first = fit(data[0].coalesce(1))
    monkeypatch.setattr(boosted_trees, "FEWEST_ROWS", 50)
    monkeypatch.setattr(boosted_trees, "BLOCK_ROWS", 40)
    monkeypatch.setattr(boosted_trees, "FEW_PARTITIONS", 2)
    monkeypatch.setattr(boosted_trees, "ROUNDS_KEPT", 2)
    again = fit(data[0].repartition(7))
    for (trees, value), (others, other_value) in zip(first.rounds, again.rounds, strict=True):
        assert np.array_equal(trees.feature, others.feature) and np.array_equal(trees.threshold, others.threshold)
        assert np.array_equal(value, other_value)


def test_a_first_split_is_the_best_of_all(data):
    """The gain of the first threshold, against that of every value of every input."""
    _, x, label = data
    trees, _ = boosted_trees.fit_boosted(data[0], CLASSES, rounds=1, rate=1.0, depth=1, bins=256).rounds[0]
    share = np.bincount(label, minlength=CLASSES) / len(label)
    for k in (0, 2, 4):
        gradient, second = (label == k) - share[k], share[k] * (1 - share[k])
        gain = lambda side: gradient[side].sum() ** 2 / (second * side.sum() + boosted_trees.DAMPING)
        of = lambda i, cut: gain(x[:, i] > cut) + gain(x[:, i] <= cut)
        best = max(of(i, cut) for i in range(x.shape[1]) for cut in x[:, i])
        assert of(trees.feature[k], trees.threshold[k]) > 0.98 * best


def test_a_level_of_all_classes_takes_one_job(spark, data):
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = last_job()
    fit_candidate("gb", data[0], CandidateSettings(boost_rounds=8))
    assert last_job() - before <= 8 * 3 + 10
