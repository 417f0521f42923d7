"""Training, publishing and the challenger gate follow their tables; changed rows are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsignal.models.candidates import CandidateSettings
from barsignal.params import RunParams
from barsignal.plans import modelling, monitoring

ANY = RunParams(drift_limit=11, f1_floor=0.0)


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Hourly bars of three symbols that move at random, and training of one quick candidate."""
    rng = random.Random(7)
    hours = [datetime(2024, 1, 1, 15) + timedelta(days=i // 6, hours=i % 6) for i in range(240)]
    rows = []
    for symbol in "ABC":
        close = 100.0
        for hour in hours:
            close *= 1 + rng.gauss(0, 0.004)
            rows.append((symbol, "1h", hour, close, close * 1.01, close * 0.99, close, rng.random(), hour + timedelta(hours=1)))
    bars = "symbol string, interval string, timestamp timestamp, open double, high double, low double, close double, volume double, ingested_at timestamp"
    page = "page_id long, url string, fetched_at timestamp, status int, html string"
    weights = [(i, symbol, 0.2 * i) for i, symbol in enumerate("ABC", 1)]
    for table, data, schema in (("bars", rows, bars), ("weights", weights, "line_no long, symbol string, weight double"),
                                ("holdings_pages", [(1, "u", hours[0], 200, "")], page)):
        spark.createDataFrame(data, schema).coalesce(2).write.parquet(f"{tmp_path}/{table}.parquet")
    quick = CandidateSettings(logreg_iter=5)
    monkeypatch.setattr(modelling, "fit_all", lambda ts: {"logreg": modelling.fitted(ts, "logreg", quick)})
    return str(tmp_path)


def change(spark, folder, table, rows):
    rows.write.parquet(f"{folder}/new")
    spark.read.parquet(f"{folder}/new").write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def published(spark, folder):
    bundle = monitoring.published_bundle(spark, monitoring.published_dir(spark, folder))
    return bundle and bundle.meta["model_version"]


def test_new_rows_train_and_publish_a_new_model(spark, folder):
    assert not monitoring.train_monitor_gate(spark, folder, RunParams(f1_floor=2.0)).first()["published"]
    assert published(spark, folder) is None
    assert monitoring.train_monitor_gate(spark, folder, ANY).first()["published"]
    first = published(spark, folder)
    before = modelling.training_set(spark, folder, ANY).n_train

    bars = spark.read.parquet(f"{folder}/bars.parquet")
    newest = bars.select(F.max("timestamp")).first()[0]
    change(spark, folder, "bars", bars.where(F.col("timestamp") < F.lit(newest) - F.expr("interval 5 days")))
    assert modelling.training_set(spark, folder, ANY).n_train < before
    assert monitoring.train_monitor_gate(spark, folder, ANY).first()["published"]
    assert published(spark, folder) != first


def test_a_losing_challenger_changes_nothing(spark, folder):
    first = monitoring.challenger_gate(spark, folder, run=ANY).first()
    assert first.promoted and first.incumbent_f1 is None and first.gain is None and first.n_test > 0
    old = published(spark, folder)
    # The same model again gains nothing, which is too little here.
    again = monitoring.challenger_gate(spark, folder, min_gain=0.5, run=ANY).first()
    assert not again.promoted and again.gain == 0.0 and again.incumbent_f1 == first.challenger_f1
    assert published(spark, folder) == old

    weights = spark.read.parquet(f"{folder}/weights.parquet")
    change(spark, folder, "weights", weights.where("line_no > 1"))
    assert monitoring.challenger_gate(spark, folder, min_gain=-2.0, run=ANY).first().promoted
    assert published(spark, folder) != old
    where = monitoring.published_dir(spark, folder)
    assert monitoring.restore_replaced(spark, where).meta["model_version"] == old == published(spark, folder)
    with pytest.raises(ValueError, match="no replaced model"):
        monitoring.restore_replaced(spark, where)
