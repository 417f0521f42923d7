"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.session import prepare


class MissingColumnsError(ValueError):
    """Raised before any job starts when an input lacks required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) in a UTC session."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def contents_key(spark: SparkSession, data_dir: str, names: Iterable[str], *settings) -> str:
    """A short key of the rows of some tables and of the settings of a run over them.

    It changes when any value does, and stays the same when equal rows are written again or in
    another order.
    """
    seen = []
    for name in names:
        table = load(spark, data_dir, name)
        row = F.xxhash64(*table.columns).cast("decimal(38,0)")
        seen.append((name, *table.agg(F.count("*"), F.sum(row)).first()))
    return hashlib.sha1(repr((seen, settings)).encode()).hexdigest()[:12]
