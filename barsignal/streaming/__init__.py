"""Structured Streaming jobs: incremental bar ingest, incremental indicators and the hourly
index signal. Each job checkpoints its progress and writes idempotently per micro-batch, so a
stop and restart neither repeats nor loses rows."""
