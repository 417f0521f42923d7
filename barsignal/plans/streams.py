"""Streaming jobs run to completion over the stored bar table (``availableNow`` triggers).

Each job keeps its checkpoint and output under the shared output folder, so running it again
resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignal.plans.modelling import champion_bundle, data_key
from barsignal.session import output_dir
from barsignal.sources.tables import load
from barsignal.sources.weights import normalise_weights, universe
from barsignal.streaming.indicators import read_indicators, start_indicators
from barsignal.streaming.ingest import raw_bar_stream, read_clean_stream_table, start_ingest
from barsignal.streaming.signal import read_signal_table, start_hourly_signal


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    key = data_key(data_dir)
    # The checkpoint lives beside its output, so the two always move (and restart) together.
    return output_dir(spark, "streams", key, name), output_dir(spark, "streams", key, f"{name}_checkpoint")


def run_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    query = start_ingest(raw_bar_stream(spark, source), sink, checkpoint)
    query.awaitTermination()


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bar table as a stream into the clean table; returns the kept bars."""
    sink, ckpt = _paths(spark, data_dir, "clean")
    run_ingest(spark, data_dir, sink, ckpt)
    return read_clean_stream_table(spark, sink)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators computed incrementally over the ingest stream's output."""
    stream_bar_ingest(spark, data_dir)
    clean_sink = _paths(spark, data_dir, "clean")[0]
    sink, ckpt = _paths(spark, data_dir, "indicators")
    source = spark.readStream.schema(spark.read.parquet(clean_sink).schema).parquet(clean_sink)
    start_indicators(source, sink, f"{sink}_tails", ckpt).awaitTermination()
    return read_indicators(spark, sink)


def hourly_signal_stream(spark: SparkSession, data_dir: str, max_symbols: int = 10) -> DataFrame:
    """The index signal per processed bar hour, refreshed as bars stream in."""
    bundle = champion_bundle(spark, data_dir)
    weights_file = load(spark, data_dir, "weights")
    weights = normalise_weights(weights_file)
    symbols = [r["symbol"] for r in universe(weights_file, max_symbols).collect()]
    clean_sink, _ = _paths(spark, data_dir, "signal_clean")
    signal_sink, ckpt = _paths(spark, data_dir, "signal")
    query = start_hourly_signal(raw_bar_stream(spark, data_dir), clean_sink, signal_sink, ckpt,
                                bundle, weights, symbols)
    query.awaitTermination()
    return read_signal_table(spark, signal_sink)
