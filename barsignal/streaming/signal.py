"""The index signal refreshed on every trigger as bars arrive.

Each micro-batch is ingested like :mod:`barsignal.streaming.ingest`; then, for every bar hour from
the batch's earliest new bar on, the job computes the signal the current-signal job would give on the clean bars
known up to that hour (each universe symbol's latest labelled row usable by then, scored with the
saved bundle). Scores are kept from trigger to trigger, so only bars that are new, or that follow a
new one, are scored. Rows are written under the batch id with overwrite, so a replay replaces its own
output; a later batch that revises an hour supersedes it, and readers take each hour's row from
the latest batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsignal.models.bundle import Bundle
from barsignal.operators.asof import asof_fill
from barsignal.params import BAR_COLUMNS, FEATURE_COLUMNS, SignalParams
from barsignal.plans.logged import signal_series
from barsignal.sources.bars import RAW_BAR_COLUMNS
from barsignal.streaming.ingest import existing_table, ingest_batch

SCORE_SCHEMA = "symbol string, usable_at timestamp, action string, confidence double, model_version string, batch_id long"


def _write(rows: DataFrame, batch_id: int, path: str) -> None:
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _scores(spark: SparkSession, path: str, version: str) -> DataFrame:
    table = existing_table(spark, path)
    if table is None:
        table = spark.createDataFrame([], SCORE_SCHEMA)
    return table.where(F.col("model_version") == version)


def update_scores(clean: DataFrame, batch_id: int, scores_path: str, bundle: Bundle) -> DataFrame:
    """Score what the bars of one trigger change, and return all scores (``symbol``, ``usable_at``,
    ``action``, ``confidence``) so far.

    The table at ``scores_path`` has a row for each symbol and bar time: the score that can be used from
    then on, or null. A new bar makes the bar before it usable and enters the indicators of those after
    it, so a symbol is scored again from its earliest new bar on. A symbol that this model has not
    scored yet is scored from its first bar.
    """
    from barsignal.plans.scoring import scorable_rows

    spark, version = clean.sparkSession, str(bundle.meta.get("model_version"))
    begun = _scores(spark, scores_path, version).where(F.col("batch_id") < batch_id).select("symbol").distinct()
    new = F.when(F.col("batch_id") == batch_id, F.col("timestamp"))
    starts = clean.groupBy("symbol").agg(F.min("timestamp").alias("first"), F.min(new).alias("new"))
    since = starts.join(begun, "symbol", "left_semi").select("symbol", F.col("new").alias("since")).unionByName(
        starts.join(begun, "symbol", "left_anti").select("symbol", F.col("first").alias("since"))
    )
    bars = clean.select(*BAR_COLUMNS).join(since.where("since is not null"), "symbol")
    changed = bars.where("timestamp >= since")
    # With one bar more than the longest window, the last bar before the change is scored and none before it.
    newest = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    before = bars.where("timestamp < since").withColumn("age", F.row_number().over(newest))
    before = before.where(F.col("age") <= bundle.windows.longest + 1).drop("age")
    rows = scorable_rows(before.unionByName(changed).drop("since"), bundle)
    scored = bundle.score_rows(rows.select("symbol", "next_timestamp", *FEATURE_COLUMNS)).select(
        "symbol", F.col("next_timestamp").alias("usable_at"), "action", "confidence"
    )
    times = changed.select("symbol", F.col("timestamp").alias("usable_at"))
    _write(times.join(scored, ["symbol", "usable_at"], "left").withColumn("model_version", F.lit(version)), batch_id, scores_path)
    known = _scores(spark, scores_path, version).where(F.col("batch_id") <= batch_id)
    latest = known.groupBy("symbol", "usable_at").agg(F.max_by(F.struct("action", "confidence"), "batch_id").alias("_s"))
    return latest.select("symbol", "usable_at", "_s.action", "_s.confidence").where("action is not null")


def hourly_batch(batch: DataFrame, batch_id: int, clean_path: str, signal_path: str, bundle: Bundle,
                 weights: DataFrame, symbols: list[str], interval: str = "1h",
                 params: SignalParams = SignalParams(), lateness_hours: float = 6.0) -> None:
    """Ingest one trigger's bars and write the signal of every hour that they add or change.

    Hours are those of all kept bars of ``interval``; only ``symbols`` are scored.
    """
    ingest_batch(batch, batch_id, clean_path, lateness_hours)
    clean = existing_table(batch.sparkSession, clean_path)
    if clean is None:
        return
    clean = clean.where((F.col("batch_id") <= batch_id) & (F.col("interval") == interval))
    # A bar that arrives out of order also changes the hours after it.
    first = clean.where(F.col("batch_id") == batch_id).agg(F.min("timestamp")).first()[0]
    if first is None:
        return
    hours = clean.where(F.col("timestamp") >= F.lit(first)).select(F.col("timestamp").alias("t")).distinct()
    scored = update_scores(clean.where(F.col("symbol").isin(symbols)), batch_id, f"{signal_path}_scores", bundle)
    hours, scored = (rows.persist(StorageLevel.MEMORY_AND_DISK) for rows in (hours, scored))
    aligned = asof_fill(hours, scored, "symbol", "usable_at", ["action", "confidence"], persist=False)
    series = signal_series(aligned, weights, params=params, with_predictions=False)
    _write(series.select(F.col("t").alias("hour"), "wss", "signal", F.col("num_symbols").alias("n")), batch_id, signal_path)
    for rows in (hours, scored):
        rows.unpersist()


def start_hourly_signal(raw_stream: DataFrame, clean_path: str, signal_path: str, checkpoint_path: str,
                        bundle: Bundle, weights: DataFrame, symbols: list[str],
                        available_now: bool = True) -> StreamingQuery:
    writer = raw_stream.select(*RAW_BAR_COLUMNS).writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(
        lambda df, bid: hourly_batch(df, bid, clean_path, signal_path, bundle, weights, symbols)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_signal_table(spark: SparkSession, signal_path: str) -> DataFrame:
    """Each hour's signal row from the latest batch that computed it."""
    table = spark.read.parquet(signal_path)
    latest = table.groupBy("hour").agg(F.max_by(F.struct("wss", "signal", "n"), F.col("batch_id")).alias("_r"))
    return latest.select("hour", "_r.wss", "_r.signal", "_r.n")
