"""Incremental bar ingest.

Each micro-batch is cleaned like the batch ingest (NaN to NULL, session hours, complete rows).
A row is late, and dropped, when it arrives more than ``lateness`` after its bar ends. Per bar key
the earliest surviving copy is kept and later copies (revisions included) are dropped.

The kept keys live in the clean table itself: a batch only needs the keys whose bars could still
receive a non-late copy, i.e. bars ending after ``min(arrival in batch) - lateness``, so the
lookup reads a bounded, recent slice. Every batch writes its rows under its own ``batch_id``
partition with overwrite, so a replayed batch replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsignal.functions.timecols import in_session, interval_seconds, nan_to_null
from barsignal.params import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, SessionParams
from barsignal.sources.bars import RAW_BAR_COLUMNS



def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def clean_rows(rows: DataFrame, lateness_hours: float = 6.0, session: SessionParams = SessionParams()) -> DataFrame:
    """Row-wise part of the cleaning: session hours, NaN to NULL, complete rows, not late."""
    rows = rows.filter(in_session("timestamp", session))
    rows = rows.select(*BAR_KEY, *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "ingested_at")
    rows = rows.dropna(subset=list(PRICE_COLUMNS))
    deadline = F.col("timestamp") + F.make_dt_interval(
        secs=(interval_seconds("interval") + F.lit(int(lateness_hours * 3600))).cast("decimal(18,6)")
    )
    return rows.filter(F.col("ingested_at") <= deadline)


def earliest_copies(rows: DataFrame) -> DataFrame:
    """Per bar key, the copy with the earliest arrival (the largest values break exact ties)."""
    return rows.groupBy(*BAR_KEY).agg(
        F.min_by(F.struct(*PRICE_COLUMNS, "ingested_at"), F.col("ingested_at")).alias("_b")
    ).select(*BAR_KEY, *[F.col(f"_b.{c}").alias(c) for c in (*PRICE_COLUMNS, "ingested_at")])


def kept_keys(spark: SparkSession, sink_path: str, since, before_batch: int) -> DataFrame | None:
    """Keys already in the clean table from earlier batches, for bars starting after ``since``."""
    table = existing_table(spark, sink_path)
    if table is None:
        return None
    return table.filter((F.col("batch_id") < before_batch) & (F.col("timestamp") >= since)).select(*BAR_KEY)


def ingest_batch(batch: DataFrame, batch_id: int, sink_path: str, lateness_hours: float = 6.0) -> None:
    """Clean one micro-batch and append its new bars to the clean table."""
    spark = batch.sparkSession
    fresh = earliest_copies(clean_rows(batch, lateness_hours)).persist()
    first_arrival, longest_bar = fresh.agg(F.min("ingested_at"), F.max(interval_seconds("interval"))).first()
    new = fresh
    if first_arrival is not None:
        since = F.lit(first_arrival) - F.make_dt_interval(secs=F.lit(lateness_hours * 3600 + float(longest_bar)))
        known = kept_keys(spark, sink_path, since, batch_id)
        if known is not None:
            new = fresh.join(known, list(BAR_KEY), "left_anti")
    (
        new.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(sink_path)
    )
    fresh.unpersist()


def start_ingest(raw_stream: DataFrame, sink_path: str, checkpoint_path: str, lateness_hours: float = 6.0,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``raw_stream`` (raw bar rows in arrival order)."""
    writer = raw_stream.select(*RAW_BAR_COLUMNS).writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(lambda df, bid: ingest_batch(df, bid, sink_path, lateness_hours))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_stream_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """The clean bars written by the ingest stream (one row per kept bar)."""
    return spark.read.parquet(sink_path).select(*BAR_COLUMNS)


def raw_bar_stream(spark: SparkSession, folder: str, table: str = "bars", files_per_trigger: int | None = None) -> DataFrame:
    """Files named ``<table>.parquet`` anywhere under ``folder`` as a stream of raw bar rows.

    Without such a file, ``<folder>/<table>.parquet`` is read as a folder of part files.
    """
    pattern = f"{table}.parquet"
    try:
        schema = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").parquet(folder).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        folder, pattern = f"{folder.rstrip('/')}/{pattern}", "*.parquet"
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").parquet(folder)
