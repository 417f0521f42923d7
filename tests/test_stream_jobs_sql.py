"""The stream ingest job, run over the stored bar table, agrees with DuckDB SQL."""

import pytest
from helpers import assert_frames_match, duckdb_frame, job_sql, spark_frame

from barsignal.plans import streams


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_bar_ingest_matches_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    actual = spark_frame(streams.stream_bar_ingest(spark, data_dir))
    expected = duckdb_frame(data_dir, job_sql("barsignal.plans", "stream_bar_ingest"))
    assert_frames_match(actual, expected, key=("symbol", "interval", "timestamp"), tol=1e-12)
