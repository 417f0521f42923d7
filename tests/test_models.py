"""Model interface: probabilities over five classes sum to one, a separable set is learned,
save / load scores identically, an unseen symbol and an absent class work."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from barsignal.models.bundle import Bundle, decode, load_bundle, save_bundle
from barsignal.models.candidates import CandidateSettings, fit_candidate, label_index
from barsignal.params import CLASS_ORDER

FAST = CandidateSettings(trees=8, max_depth=5, boost_rounds=5, mlp_iter=50, logreg_iter=100, svc_features=40,
                         svc_iter=30)


@pytest.fixture(scope="module")
def separable(spark):
    rng = random.Random(5)
    rows = []
    # Made-up inputs: the label is set by the first input alone; one class is left out.
    for i in range(300):
        x = rng.uniform(-3, 3)
        label = "sell" if x < -1 else ("hold" if x < 1 else "buy")
        rows.append((i, [x, rng.gauss(0, 1), rng.gauss(0, 1)], label))
    df = spark.createDataFrame(rows, "id long, f array<double>, action string")
    return df.select("id", array_to_vector("f").alias("features"), label_index("action"), "action").cache()


@pytest.mark.parametrize("name", ["logreg", "rf", "et", "gb", "hgbt", "mlp", "svc"])
def test_candidate_interface(spark, separable, name):
    model = fit_candidate(name, separable, FAST)
    out = model.probabilities(separable).select("action", "probs", "features")
    action, conf, _ = decode(F.col("probs"))
    rows = out.select("action", "probs", action.alias("pred")).collect()
    probs = np.array([r["probs"] for r in rows])
    assert probs.shape[1] == len(CLASS_ORDER)
    assert np.all(probs >= 0) and np.all(probs <= 1)
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    accuracy = np.mean([r["action"] == r["pred"] for r in rows])
    assert accuracy > 0.6, accuracy
    path = tempfile.mkdtemp(prefix="bundle-")
    bundle = save_bundle(spark, model, os.path.join(path, "b"), {"vocabulary": [], "t1": 0.001, "t2": 0.003})
    back = load_bundle(spark, os.path.join(path, "b"))
    again = np.array([r["probs"] for r in back.model.probabilities(separable).select("probs").collect()])
    assert np.max(np.abs(again - probs)) == 0.0
    assert isinstance(bundle, Bundle)


def test_unseen_symbol_gets_zero_one_hot(spark):
    from barsignal.models.bundle import feature_array
    from barsignal.params import FEATURE_COLUMNS

    row = {c: 1.0 for c in FEATURE_COLUMNS}
    df = spark.createDataFrame([dict(row, symbol="NEW"), dict(row, symbol="BBB")])
    got = [r[0] for r in df.select(feature_array(["AAA", "BBB"]).alias("f")).orderBy(F.col("symbol")).collect()]
    assert got[0][-2:] == [0.0, 1.0] and got[1][-2:] == [0.0, 0.0]
    assert all(len(v) == len(FEATURE_COLUMNS) + 2 for v in got)


def test_macro_f1_counts_predicted_only_classes(spark):
    from barsignal.operators.metrics import classification_report

    pairs = spark.createDataFrame([("buy", "buy"), ("buy", "sell"), ("hold", "hold")], "label string, prediction string")
    rep = {r["name"]: r for r in classification_report(pairs).collect()}
    assert rep["sell"]["f1"] == 0.0 and rep["sell"]["support"] == 0.0
    assert abs(rep["macro avg"]["f1"] - (2 / 3 + 1.0 + 0.0) / 3) < 1e-12
    assert abs(rep["accuracy"]["precision"] - 2 / 3) < 1e-12


def test_gate_limits(spark):
    from barsignal.plans.monitoring import gate_row

    def report(drifted, f1):
        rows = [("drift", f"f{i}", None, None, i < drifted, None, None, None, None) for i in range(11)]
        rows.append(("quality", "macro avg", None, None, None, f1, f1, f1, 10.0))
        return spark.createDataFrame(
            rows, "kind string, name string, ks_stat double, p_value double, drift_flag boolean, precision double, "
                  "recall double, f1 double, support double")

    assert gate_row(report(10, 0.20)).first()["passed"] is True
    assert gate_row(report(11, 0.20)).first()["passed"] is False
    assert gate_row(report(0, 0.19)).first()["passed"] is False


def test_sparse_inputs_equal_the_arrays_and_take_no_room_for_other_symbols(spark):
    from barsignal.models.bundle import feature_array, with_sparse_features
    from barsignal.params import FEATURE_COLUMNS

    vocabulary = [f"S{i:04}" for i in range(3000)]
    df = spark.createDataFrame([dict({c: 1.5 for c in FEATURE_COLUMNS}, symbol=s) for s in ("S0000", "S2999", "NEW")])
    for row in with_sparse_features(df, vocabulary).select("symbol", "features").collect():
        assert len(row.features) == len(FEATURE_COLUMNS) + 3000 and len(row.features.indices) <= len(FEATURE_COLUMNS) + 1
        short = [row.symbol] if row.symbol in vocabulary else []
        want = df.where(F.col("symbol") == row.symbol).select(feature_array(short)).first()[0]
        assert [v for v in row.features.toArray() if v] == want
        assert not short or row.features[len(FEATURE_COLUMNS) + vocabulary.index(row.symbol)] == 1.0
