"""Fits that follow a slope, on rows made up for these tests."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from barsignal.models import descent
from barsignal.models.candidates import CandidateSettings, fit_candidate


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3))
    label = np.where(x[:, 0] ** 2 + x[:, 1] > 1, 3, np.where(x[:, 2] > 0, 1, 4))
    rows = spark.createDataFrame(list(zip(x.tolist(), map(float, label))), "x array<double>, label_idx double")
    return rows.select(array_to_vector("x").alias("features"), "label_idx").persist(), x, label


def test_the_lowest_points_of_several_functions_are_found_side_by_side():
    centres, widths = np.array([[1.0, -2.0], [30.0, 0.5]]), np.array([[1.0, 50.0], [0.01, 2.0]])

    def bowls(points):
        away = points - centres
        return np.column_stack([(widths * away**2).sum(1), 2 * widths * away])

    assert np.allclose(descent.lowest(bowls, np.zeros((2, 2)), 100, 1e-12), centres, atol=1e-4)


def test_sums_do_not_depend_on_where_blocks_lie(data):
    of_block = lambda points, x, label: np.concatenate([points[0] @ x.T, [label.sum()]])[-3:]
    blocks = descent.row_blocks(data[0].repartition(6, "label_idx"), block_rows=16)
    first = descent.summed(blocks, of_block, np.full((1, 3), 0.1))
    assert np.array_equal(first, descent.summed(blocks.coalesce(1), of_block, np.full((1, 3), 0.1)))


def test_kernel_machines_lie_as_low_as_those_fitted_one_by_one(data):
    train, x, label = data
    model = fit_candidate("svc", train, CandidateSettings(svc_features=20))
    waves = np.sqrt(2 / 20) * np.cos(x @ model.weights + model.offsets)
    rows = train.sparkSession.createDataFrame(
        [(z, float(k)) for z, k in zip(waves.tolist(), label)], "z array<double>, label double")
    rows = rows.select(array_to_vector("z").alias("features"), (F.col("label") == 3).cast("double").alias("label")).persist()
    alone = LinearSVC(regParam=1 / len(x), standardization=False).fit(rows)

    def objective(coefficients, intercept):
        short = np.maximum(1 - np.where(label == 3, 1, -1) * (waves @ coefficients + intercept), 0)
        return short.mean() + coefficients @ coefficients / (2 * len(x))

    assert objective(model.svms[3, :-1], model.svms[3, -1]) < 1.02 * objective(alone.coefficients.toArray(), alone.intercept)
    assert model.present == [False, True, False, True, True]


@pytest.mark.parametrize(("name", "most"), [("svc", 150), ("mlp", 60)])
def test_a_step_takes_one_short_job(spark, data, name, most):
    """Five machines with 20 steps each take about as many jobs as one."""
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = last_job()
    model = fit_candidate(name, data[0], CandidateSettings(svc_iter=20, svc_features=20, mlp_iter=20))
    assert last_job() - before <= most
    assert model.probabilities(data[0]).count() == 400
