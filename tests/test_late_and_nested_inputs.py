"""Inputs that begin late, arrive out of shape or nest fields; all rows are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from barsignal.operators.asof import asof_fill
from barsignal.sources.holdings import parse_holdings
from barsignal.sources.requests import parse_bar_requests
from barsignal.streaming.ingest import raw_bar_stream

PAGE = "<table><tr><th>Symbol</th><th>Weight</th></tr><tr><td>ABC</td><td>60&nbsp;%</td></tr>{}</table>"


def test_key_that_begins_after_the_timeline_is_absent(spark):
    timeline = spark.createDataFrame([(datetime(2024, 1, 2, 10),)], "t timestamp")
    events = spark.createDataFrame([("A", datetime(2024, 1, 1, 9), 1), ("LATE", datetime(2024, 1, 9, 9), 2)], "k string, at timestamp, v int")
    assert [(r.k, r.v) for r in asof_fill(timeline, events, "k", "at", ["v"]).collect()] == [("A", 1)]


def test_short_table_row_makes_a_page_unparsed(spark):
    pages = [(1, 200, PAGE.format("")), (2, 200, PAGE.format("<tr><td>Total</td></tr>"))]
    found = parse_holdings(spark.createDataFrame(pages, "page_id long, status int, html string")).collect()
    assert [(r.page_id, r.symbol, r.weight) for r in found] == [(1, "ABC", 0.6)]


def test_only_top_level_fields_count(spark):
    prices = '"open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 10'
    bodies = [
        (1, f'{{"symbol": "ABC", "bars": [{{{prices}}}]}}', None),
        (2, f'{{"symbol": 5, "extra": {{"symbol": "ABC"}}, "bars": [{{{prices}}}]}}', "no_bars"),
        (3, f'{{"symbol": "ABC", "bars": [{{"prices": {{{prices}}}}}]}}', "bad_bar"),
        (4, '{"symbol": "ABC", "bars": [{"open": "1", "high": 2, "low": 1, "close": 1, "volume": 1}]}', "bad_bar"),
    ]
    parsed = parse_bar_requests(spark.createDataFrame([b[:2] for b in bodies], "request_id long, body string"))
    assert {r.request_id: r.reason for r in parsed.collect()} == {i: reason for i, _, reason in bodies}


def test_stream_reads_a_table_of_part_files(spark, tmp_path):
    spark.range(10).select(F.col("id").alias("volume")).repartition(3).write.parquet(f"{tmp_path}/bars.parquet")
    query = raw_bar_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("part_files").trigger(availableNow=True)
    query.start().awaitTermination()
    assert spark.table("part_files").count() == 10
