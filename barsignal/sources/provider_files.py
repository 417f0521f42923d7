"""Bars from the provider's CSV files, each with a header of its own."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignal.params import PRICE_COLUMNS
from barsignal.sources.provider import normalised_name

#: Names that files give the start of a bar.
TIME_NAMES = ("timestamp", "datetime", "date")
#: Most columns that a file may have; further ones are ignored.
WIDTH = 64
FILE_NAME = r"^(.+)_([^_.]+)\.csv$"


class NoFileLoadedError(ValueError):
    """Raised when no file of a folder has all required columns."""


@F.udf(T.ArrayType(T.StringType()))
def header_names(line: str | None) -> list[str]:
    """Normalised column names of a header line."""
    return [normalised_name(name) for name in next(csv.reader([line]), [])] if line else []


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(folder)
    return lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
                        F.col("_metadata.file_modification_time").alias("modified"))


def _place(names: Column, wanted: tuple[str, ...]) -> Column:
    """Position (from 1) of the first of ``wanted`` that a file has; null without any."""
    return F.coalesce(*(F.nullif(F.array_position(names, name), F.lit(0)) for name in wanted))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``*.csv`` file under ``folder``: ``path``, ``file``, ``symbol``, ``interval``, where its columns
    are (``at``) and which required ones it lacks (``missing``).

    The header is the first line with price names; lines of tickers above or below it don't count.
    ``close`` is taken from the adjusted close only where a file has no ``close``. A file that is not
    named ``<SYMBOL>_<interval>.csv`` lacks ``symbol`` and ``interval``.
    """
    # Bars hold numbers. A ticker may be named like one price, so the line with most names counts.
    found = sum(F.col("value").rlike(rf"(?i)\b{name}\b").cast("int") for name in PRICE_COLUMNS)
    named = F.when(F.col("value").rlike("[A-Za-z]{3}"), F.nullif(found, F.lit(0)))
    files = _lines(spark, folder).groupBy("path", "file").agg(F.max_by("value", named).alias("header"))
    names = files.withColumn("names", header_names("header"))
    wanted = {"timestamp": TIME_NAMES, **{c: (c,) for c in PRICE_COLUMNS}, "close": ("close", "adj_close")}
    places = {c: _place(F.col("names"), options) for c, options in wanted.items()}
    places["ingested_at"] = _place(F.col("names"), ("ingested_at",))
    out = names.select(
        "path", "file", *(F.nullif(F.regexp_extract("file", FILE_NAME, i), F.lit("")).alias(c) for i, c in ((1, "symbol"), (2, "interval"))),
        F.struct(*(place.cast("int").alias(c) for c, place in places.items())).alias("at"),
    )
    needed = [("symbol", F.col("symbol")), ("interval", F.col("interval")), *((c, F.col(f"at.{c}")) for c in wanted)]
    return out.withColumn("missing", F.array_compact(F.array(*(F.when(col.isNull(), name) for name, col in needed))))


def file_bars(spark: SparkSession, folder: str, headers: DataFrame) -> DataFrame:
    """Raw bars of the files in ``headers`` that lack nothing, each value found by its column's name.

    Times without a zone are UTC. A value that does not parse is null, and a line without a readable
    time is no bar. Without an ``ingested_at`` column, bars arrived when their file was written. Files
    are split between tasks like any text, so a large one does not hold up the rest.
    """
    fields = F.from_csv("value", F.lit(", ".join(f"c{i} string" for i in range(WIDTH))))
    cells = _lines(spark, folder).withColumn("row", fields).withColumn("row", F.array(*(F.col(f"row.c{i}") for i in range(WIDTH))))
    good = headers.where(F.size("missing") == 0).select("path", "symbol", "interval", "at")
    value = lambda name: F.trim(F.get("row", F.col(f"at.{name}") - 1))
    bars = cells.join(good, "path").select(
        "symbol", "interval", F.try_to_timestamp(value("timestamp")).alias("timestamp"),
        *(value(c).try_cast("double").alias(c) for c in PRICE_COLUMNS),
        F.coalesce(F.try_to_timestamp(value("ingested_at")), "modified").alias("ingested_at"),
    )
    return bars.where("timestamp is not null")
