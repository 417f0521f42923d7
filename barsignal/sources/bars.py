"""Raw provider bars -> the clean bar table.

Cleaning keeps, per (symbol, interval, timestamp), the copy that arrived last, turns NaN into
NULL, keeps bars that start inside the regular session and drops incomplete rows. The session
test depends only on the timestamp, which is part of the key, so it runs before the
de-duplication shuffle and shrinks it; the complete-row test runs after, so a later revision
replaces an earlier copy even when the revision itself is then dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.timecols import in_session, nan_to_null
from barsignal.params import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, SessionParams
from barsignal.sources.tables import require_columns

RAW_BAR_COLUMNS = BAR_COLUMNS + ("ingested_at",)


def select_bars(
    raw: DataFrame, intervals: Iterable[str] | None = None, symbols: Iterable[str] | None = None
) -> DataFrame:
    """Restrict raw bars to some intervals / symbols (pushed down to the scan)."""
    if intervals is not None:
        raw = raw.filter(F.col("interval").isin(list(intervals)))
    if symbols is not None:
        raw = raw.filter(F.col("symbol").isin(list(symbols)))
    return raw


def session_filter(raw: DataFrame, session: SessionParams = SessionParams()) -> DataFrame:
    """Rows whose bar starts within the session, all columns and repeats kept."""
    return raw.filter(in_session("timestamp", session))


def latest_copies(raw: DataFrame) -> DataFrame:
    """One row per bar key: the copy with the latest ``ingested_at``.

    A grouped ``max_by`` aggregates map-side before the shuffle, so repeated deliveries collapse
    early; the key includes the timestamp, so one busy symbol still spreads over many tasks.
    """
    return raw.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*PRICE_COLUMNS), F.col("ingested_at")).alias("_bar")
    ).select(*BAR_KEY, *[F.col(f"_bar.{c}").alias(c) for c in PRICE_COLUMNS])


def complete_rows(bars: DataFrame) -> DataFrame:
    """NaN to NULL, then drop rows with any missing price or volume."""
    return bars.select(*BAR_KEY, *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS]).dropna(
        subset=list(PRICE_COLUMNS)
    )


def clean_bars(
    raw: DataFrame,
    session: SessionParams = SessionParams(),
    intervals: Iterable[str] | None = None,
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """The clean bar table: latest copy per key, session hours only, complete rows only.

    Fails, listing them, when any of the eight bar columns is missing. Without ``ingested_at``
    all copies of a key count as arriving together.
    """
    require_columns(raw, BAR_COLUMNS)
    if "ingested_at" not in raw.columns:
        raw = raw.withColumn("ingested_at", F.lit(0).cast("timestamp"))
    raw = select_bars(raw, intervals, symbols)
    return complete_rows(latest_copies(session_filter(raw, session)))


def write_clean_bars(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by interval and symbol, replacing only the partitions
    present in ``clean``.

    Rows are spread by (interval, symbol, month) so a hot symbol is written by several tasks
    while each task still writes few files.
    """
    (
        clean.repartition("interval", "symbol", F.date_trunc("month", "timestamp"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("interval", "symbol")
        .parquet(path)
    )


def read_bar_files(spark, folder: str, interval: str = "1h", ingested_at=None) -> DataFrame:
    """Bars from per-symbol CSV files named ``<SYMBOL>_<interval>.csv`` under ``folder``.

    The symbol comes from the file name and the interval from the argument. Columns are read as
    text and picked by (lower-cased) header name. Spark binds CSV columns by position across
    files, so every file's header is checked against the first one (``enforceSchema`` off): a
    file with another header fails loudly instead of loading shifted columns. Times without a
    zone are UTC; unparseable values become NULL. Missing bar columns fail before any job runs.
    ``ingested_at`` defaults to the file's modification time.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("pathGlobFilter", f"*_{interval}.csv")
        .option("recursiveFileLookup", True)
        .csv(folder)
        .select("*", "_metadata.file_name", "_metadata.file_modification_time")
    )
    names = {c.strip().lower(): c for c in raw.columns}
    needed = ["timestamp", "open", "high", "low", "close", "volume"]
    require_columns(raw.toDF(*[c.strip().lower() for c in raw.columns]), needed)
    arrived = F.col("file_modification_time") if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return raw.select(
        F.regexp_extract("file_name", rf"^(.+)_{interval}\.csv$", 1).alias("symbol"),
        F.lit(interval).alias("interval"),
        F.try_to_timestamp(F.col(f"`{names['timestamp']}`")).alias("timestamp"),
        *[F.col(f"`{names[c]}`").try_cast("double").alias(c) for c in PRICE_COLUMNS],
        arrived.alias("ingested_at"),
    )
