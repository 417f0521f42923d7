"""Indicators of clean bars as they stream in, equal to the batch feature frame.

Each trigger runs the batch operator over the new bars of a series and its last bars so far. Those
last bars are the only state: a small table with one partition for each trigger. Output and state
are written under the trigger's batch id with overwrite, so a replayed trigger replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsignal.operators.indicators import SERIES_KEYS, feature_frame
from barsignal.params import BAR_COLUMNS, FeatureParams
from barsignal.streaming.ingest import existing_table


def _write(rows: DataFrame, batch_id: int, path: str) -> None:
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def indicator_batch(batch: DataFrame, batch_id: int, sink_path: str, tail_path: str,
                    params: FeatureParams = FeatureParams()) -> None:
    """Add the indicators of one trigger's bars.

    A bar that starts no later than one already written for its series is dropped, because written
    rows do not change.
    """
    new = batch.select(*BAR_COLUMNS).dropDuplicates([*SERIES_KEYS, "timestamp"])
    state = existing_table(batch.sparkSession, tail_path)
    if state is not None:
        earlier = state.where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        tails = earlier.where(F.col("batch_id") == F.lit(last)).select(*BAR_COLUMNS)
    else:
        tails = new.limit(0)
    ends = tails.groupBy(*SERIES_KEYS).agg(F.max("timestamp").alias("end"))
    fresh = new.join(ends, list(SERIES_KEYS), "left").where("end is null or timestamp > end").drop("end")
    bars = tails.unionByName(fresh).persist()
    shown = feature_frame(bars, params=params).join(ends, list(SERIES_KEYS), "left")
    _write(shown.where("end is null or timestamp > end").drop("end"), batch_id, sink_path)
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("timestamp"))
    kept = bars.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= params.longest + 1)
    _write(kept.drop("age"), batch_id, tail_path)
    bars.unpersist()


def start_indicators(clean_stream: DataFrame, sink_path: str, tail_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start the indicator stream over clean bars; it ends when all present bars are processed."""
    writer = clean_stream.writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(lambda df, batch_id: indicator_batch(df, batch_id, sink_path, tail_path))
    return writer.trigger(availableNow=True).start()


def read_indicators(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).drop("batch_id")
