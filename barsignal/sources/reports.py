"""JSON reports: written with their time, read back with their last-updated time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a JSON report stamped with ``written_at`` and return it read back
    (with the written schema, so maps, arrays and times survive)."""
    stamped = df.withColumn("written_at", F.current_timestamp())
    stamped.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(stamped.schema).json(path).drop("written_at")


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON report with ``last_updated``: the modification time of its files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path).select("*", F.col("_metadata.file_modification_time").alias("last_updated"))
