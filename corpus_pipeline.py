"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.llm import mixture, near_duplicates, packing, quality, secret_scan
from barsignal.llm.id_filter import with_possibly_in
from barsignal.llm.jobs import GOOD, training_labels
from barsignal.session import stored
from barsignal.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7; without a trusted text all stay."""
    return docs.where(quality.learnt_quality(docs, training_labels(load(spark, sf_dir, "labels"))) >= GOOD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group that shares 80 % of its five-word runs.

    Of several rows with that id one is kept. Rows without an id are in no group and all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Nearly all texts that stay are in neither table, and pass without a shuffle.
    marked = with_possibly_in(docs, copies.union(repeated), "_checked")
    checked = marked.where("_checked").drop("_checked").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return marked.where("not _checked").drop("_checked").unionByName(checked)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    found = secret_scan.with_secret_spans(docs, secret_scan.structure_thresholds(docs))
    clean = found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics gain weight."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixture.kind_of_writing(F.col("text"))}
    mixed = mixture.with_sampling(docs, margins, F.ceil(F.octet_length("text") / 4))
    return mixed.where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(docs, ranks)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("secret scan", mask_secrets),
    ("source mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
