"""Repaired hours, quotes, the served model and the grid search; bars are made up for the tests."""

import os
from datetime import datetime

import numpy as np
from pyspark.ml.functions import array_to_vector

from barsignal.models.bundle import Bundle, bundle_metadata
from barsignal.models.candidates import CandidateSettings, fit_candidate, label_index
from barsignal.params import CLASS_ORDER, FEATURE_COLUMNS, FeatureParams
from barsignal.plans.market import quotes
from barsignal.plans.monitoring import publish, published_dir, published_model_signal
from barsignal.plans.repair import repaired_hours
from barsignal.session import output_dir

BARS = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double"


def at(hour, minute, day=3):
    """A winter time in UTC; New York opens at 14:30."""
    return datetime(2024, 1, day, hour, minute)


def test_missing_hours_are_built_from_the_shortest_interval(spark):
    rows = [
        ("A", "1h", at(14, 30), 1.0, 2.0, 0.5, 1.5, 10.0),
        ("A", "5m", at(14, 35), 9.0, 9.0, 9.0, 9.0, 9.0),
        ("A", "5m", at(15, 30), 2.0, 3.0, 1.0, 2.5, 5.0),
        ("A", "1m", at(15, 31), 4.0, 6.0, 3.0, 5.0, 1.0),
        ("A", "1m", at(15, 40), 5.0, 5.5, 2.0, 4.5, 2.0),
        ("B", "5m", at(20, 55), 7.0, 8.0, 6.0, 7.5, 3.0),
        ("B", "5m", at(21, 0), 7.5, 9.0, 7.0, 8.5, 4.0),
    ]
    out = repaired_hours(spark.createDataFrame(rows, BARS)).collect()
    assert sorted(map(tuple, out)) == [
        ("A", at(14, 30), 1.0, 2.0, 0.5, 1.5, 10.0, "1h", None),
        ("A", at(15, 30), 4.0, 6.0, 2.0, 4.5, 3.0, "1m", 2),
        ("B", at(20, 30), 7.0, 9.0, 6.0, 8.5, 7.0, "5m", 2),
    ]


def test_quotes_compare_the_two_newest_bars(spark):
    rows = [("A", "1h", at(15, 30, day), 1.0, 1.0, 1.0, close, 7.0) for day, close in ((2, 50.0), (3, 10.0), (4, 12.0))]
    rows.append(("B", "1h", at(15, 30), 1.0, 1.0, 1.0, 3.0, 8.0))
    found = {r.symbol: r for r in quotes(spark.createDataFrame(rows, BARS)).collect()}
    assert (found["A"].price, found["A"].change, found["A"].change_pct, found["A"].up) == (12.0, 2.0, 20.0, True)
    assert (found["B"].price, found["B"].volume, found["B"].change) == (3.0, 8.0, 0.0)


def test_the_published_model_serves(spark):
    rng = np.random.default_rng(3)
    rows = [(rng.normal(size=len(FEATURE_COLUMNS)).tolist(), CLASS_ORDER[i % 5]) for i in range(100)]
    train = spark.createDataFrame(rows, "f array<double>, action string").select(array_to_vector("f").alias("features"), label_index("action"))
    model = fit_candidate("logreg", train, CandidateSettings(logreg_iter=5))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    served = []
    for version, t1 in (("first", 0.001), ("second", 0.002)):
        meta = bundle_metadata("logreg", [], t1, 0.003, FeatureParams(), 100, 0, version)
        publish(spark, Bundle(model, meta), published_dir(spark, data), version)
        served.append(published_model_signal(spark, data).collect())
        report = spark.read.json(f"{output_dir(spark, 'reports')}/*/served_signal")
        assert {r.model_version for r in report.select("model_version").distinct().collect()} == {version}
    for rows in served:
        assert len(rows) > 10 and {r.source for r in rows} == {"published"}
        assert [r.rank for r in sorted(rows, key=lambda r: (-r.weight, r.symbol))] == list(range(1, len(rows) + 1))
        assert abs(sum(r.contrib for r in rows) - rows[0].wss) < 1e-9
