"""Jobs over the corpus tables of a data folder, one function each: ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.llm import best_fit, language_model, mixture, near_duplicates, nearest, packing, passages, quality, secret_scan, shards
from barsignal.sources.tables import load

SHARDS = 24
GOOD = 0.7


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024 tokens, with checksums.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack(load(spark, data_dir, "documents"), ranks)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fitted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie when as few sequences of 1,024 tokens as possible hold all
    documents and only longer ones are cut, with checksums of the tokens.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    docs = load(spark, data_dir, "documents")
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = best_fit.token_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return best_fit.pack_pieces(pieces, best_fit.group_count(docs)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 consecutive shards of nearly equal bytes, with the text's checksum.

    A document's size is its UTF-8 length plus 8 bytes of framing.
    """
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shards.byte_balanced_shards(rows, ["doc_id", "text_crc32"], "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from; a quarter, by a checksum of the id, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted to the labels that are not held out."""
    docs = load(spark, data_dir, "documents")
    score = quality.learnt_quality(docs, training_labels(load(spark, data_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys, long hexadecimal or other random strings."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_secret_spans(docs, secret_scan.structure_thresholds(docs)).select("doc_id", "secret_spans")
    names = F.array(*(F.lit(kind) for kind in secret_scan.KINDS))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    base = F.filter("secret_spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability in a sample that balances sources, languages and topics.

    Four bytes of text count as one token.
    """
    docs = load(spark, data_dir, "documents")
    tokens = F.ceil(F.octet_length("text") / 4)
    docs = docs.withColumns({"topic": mixture.kind_of_writing(F.col("text")), "tokens": tokens})
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("topic")}
    return mixture.with_sampling(docs, margins, F.col("tokens")).select(
        "doc_id", "source", "lang", "topic", "tokens", "sampling_probability", "sampled"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"), width=3, percent=90)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of all the others."""
    return language_model.backoff_scores(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products in 1/256 steps."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("scaled"),
        F.transform("embedding", lambda x: x.cast("double")).alias("raw"), (F.col("vec_id") % 50 == 0).alias("is_query"),
    )
    finite = "not exists(raw, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = vectors.where(finite).select("vec_id", F.col("scaled").alias("vector"), "is_query")
    return nearest.largest_inner_products(vectors, 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares, nearly word for word, with another."""
    return passages.repeated_passages(load(spark, data_dir, "documents"))
