"""The stages of the corpus pipeline on odd and empty tables, and the whole run on an empty one."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsignal.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, secret_base string"
LABELS = "doc_id long, quality int"


def _tables(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_an_empty_corpus_gives_no_sequences(spark):
    folder = _tables(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert jobs.document_quality(spark, folder).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up texts and a made-up password.
    rows = [(1, "A plain text about rivers and lakes.", "en", "web", 36, "x"), (2, None, None, None, None, None), (3, "", "", "", 0, ""),
            (None, "password = hunter2hunter2 here", "en", "web", 30, "x"), (4, "word " * 30_000, "en", "web", 150_000, "x")]
    return rows, _tables(spark, rows, [(1, None), (9, 1)])


def test_without_trusted_texts_every_document_stays(spark, odd):
    rows, folder = odd
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, corpus_pipeline.keep_good(spark, docs, folder).collect()), key=str) == sorted(rows, key=str)
    assert {r["score"] for r in jobs.document_quality(spark, folder).collect()} == {1.0}


def test_masking_changes_only_texts_with_secrets(spark, odd):
    rows, folder = odd
    out = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(rows, DOCS), folder)
    assert out.columns == [part.split()[0] for part in DOCS.split(", ")]
    changed = {tuple(r) for r in out.collect()} - set(rows)
    # A null text has no length, and the length of a masked text is counted again.
    assert changed == {(None, "[secret] here", "en", "web", 13, "x")}


def test_a_mixture_holds_only_rows_of_its_input(spark, odd):
    rows, folder = odd
    out = corpus_pipeline.sample_mixture(spark, spark.createDataFrame(rows, DOCS), folder)
    assert {tuple(r) for r in out.collect()} <= set(rows)
    assert corpus_pipeline.sample_mixture(spark, spark.createDataFrame([], DOCS), folder).count() == 0


def test_packing_takes_every_document(spark, odd):
    rows, folder = odd
    pieces = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, DOCS), folder)
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= 1024 for r in filled)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {row[0] for row in rows}
