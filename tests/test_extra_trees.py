"""Extremely randomised trees on rows made up for these tests."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from barsignal.models import extra_trees

CLASSES = 3


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=(400, 3)), np.ones(400), rng.integers(0, 2, 400)])
    label = np.where(x[:, 0] > 0.3, 2, 0)
    rows = spark.createDataFrame(list(zip(x.tolist(), map(float, label))), "x array<double>, label_idx double")
    return rows.select(array_to_vector("x").alias("features"), "label_idx"), x, label


@pytest.fixture(scope="module")
def fitted(data):
    return extra_trees.fit_groups(data[0].repartition(3), CLASSES, trees=6, seed=1)


def check_nodes(trees, x, label):
    """Every threshold lies within its node's values, and counts are those of the rows that pass by."""
    for root in range(trees.roots):
        waiting = [(root, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            assert trees.counts[node].tolist() == np.bincount(label[rows], minlength=CLASSES).tolist()
            if trees.feature[node] < 0:
                assert len(set(label[rows])) == 1
                continue
            values = x[rows, trees.feature[node]]
            assert values.min() <= trees.threshold[node] < values.max()
            right = values > trees.threshold[node]
            waiting += [(trees.left[node], rows[~right]), (trees.left[node] + 1, rows[right])]


def test_thresholds_are_drawn_within_each_node(data, fitted):
    groups, weights = fitted
    check_nodes(groups[0], *data[1:])
    first = {(f, t) for f, t in zip(groups[0].feature[:6], groups[0].threshold[:6])}
    assert len(first) == 6
    shares = extra_trees.class_shares(groups, weights, data[1])
    assert np.allclose(shares.sum(1), 1) and (shares.argmax(1) == data[2]).all()


def test_levels_over_the_table_grow_the_same_kind_of_tree(data, monkeypatch):
    monkeypatch.setattr(extra_trees, "BRANCH_ROWS", 120)
    groups, _ = extra_trees.fit_groups(data[0].repartition(3), CLASSES, trees=2, seed=1)
    check_nodes(groups[0], *data[1:])


def test_a_seed_gives_the_same_trees_however_rows_are_stored(spark, data, fitted, tmp_path):
    again, weights = extra_trees.fit_groups(data[0].orderBy("label_idx").coalesce(1), CLASSES, trees=6, seed=1)
    for name in ("feature", "threshold", "left", "counts"):
        assert np.array_equal(getattr(again[0], name), getattr(fitted[0][0], name))
    extra_trees.save_groups(spark, again, weights, str(tmp_path / "trees"))
    back, _ = extra_trees.load_groups(spark, str(tmp_path / "trees"))
    assert np.array_equal(back[0].threshold, again[0].threshold)
    other, _ = extra_trees.fit_groups(data[0], CLASSES, trees=6, seed=2)
    assert not np.array_equal(other[0].threshold[:6], again[0].threshold[:6])


def test_a_random_forest_draws_rows_and_tries_many_thresholds(data, monkeypatch):
    monkeypatch.setattr(extra_trees, "BRANCH_ROWS", 120)
    rows, x, label = data[0].repartition(3).persist(), *data[1:]
    groups, weights = extra_trees.fit_groups(rows, CLASSES, trees=6, seed=2, forest=True)
    drawn = groups[0].counts[:6].sum(1)
    assert len(set(drawn)) > 1 and (abs(drawn - len(x)) < 5 * len(x) ** 0.5).all()
    assert (extra_trees.class_shares(groups, weights, x).argmax(1) == label).mean() > 0.98
    # Trees that may try the input that decides the label split it at the best threshold at once.
    root = groups[0].feature[:6] == 0
    assert root.any() and (abs(groups[0].threshold[:6][root] - 0.3) < 0.1).all()
    again, _ = extra_trees.fit_groups(rows, CLASSES, trees=6, seed=2, forest=True)
    assert np.array_equal(again[0].threshold, groups[0].threshold)


def test_rows_are_drawn_once_on_average():
    times = extra_trees.times_drawn(np.arange(20_000), 3, [1, 0])
    assert np.allclose(times.mean(1), 1, atol=0.03) and np.allclose((times == 0).mean(1), np.exp(-1), atol=0.02)
    assert abs(np.corrcoef(times)[0, 1]) < 0.03


def test_saved_records_hold_few_nodes(spark, fitted, tmp_path, monkeypatch):
    monkeypatch.setattr(extra_trees, "SAVED_NODES", 7)
    groups, weights = fitted
    path = str(tmp_path / "trees")
    extra_trees.save_groups(spark, groups * 2, weights, path)
    assert max(len(row.feature) for row in spark.read.parquet(path).collect()) == 7 * 4
    back, same_weights = extra_trees.load_groups(spark, path)
    assert len(back) == 2 * len(groups) and np.array_equal(same_weights, weights)
    for name in ("roots", "feature", "threshold", "left", "counts"):
        assert np.array_equal(getattr(back[1], name), getattr(groups[0], name))


def test_forests_pass_through_the_heap_one_group_at_a_time(spark, fitted, tmp_path, monkeypatch):
    sent, create = [], type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, rows, *a, **b: sent.append(rows) or create(self, rows, *a, **b))
    groups, weights = fitted
    extra_trees.save_groups(spark, groups * 3, weights, str(tmp_path / "trees"))
    assert [{row[0] for row in rows} for rows in sent] == [{0}, {1}, {2}]
    assert len(extra_trees.load_groups(spark, str(tmp_path / "trees"))[0]) == 3 * len(groups)
