"""Index weights: the weights file, universe selection and holdings pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignal.sources.tables import require_columns


def strip_space(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_symbol(col: Column | str) -> Column:
    """Upper-case a ticker and strip surrounding white space."""
    return F.upper(strip_space(col))


def normalise_weights(weights: DataFrame) -> DataFrame:
    """One weight per symbol: lines of a symbol summed (null as 0), divided by the file total
    when that total is positive. Columns: symbol, first_line, weight."""
    require_columns(weights, ["line_no", "symbol", "weight"])
    per_symbol = weights.groupBy(clean_symbol("symbol").alias("symbol")).agg(
        F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("raw"),
        F.min("line_no").alias("first_line"),
    )
    total = per_symbol.select(F.sum("raw")).scalar()
    return per_symbol.select(
        "symbol",
        "first_line",
        F.when(total > 0, F.col("raw") / total).otherwise(F.col("raw")).alias("weight"),
    )


def universe(weights: DataFrame, max_symbols: int | None = 10) -> DataFrame:
    """The run's symbols: distinct cleaned symbols at their first line, in file order, capped
    at ``max_symbols``. Columns: position, symbol."""
    require_columns(weights, ["line_no", "symbol"])
    firsts = weights.groupBy(clean_symbol("symbol").alias("symbol")).agg(
        F.min("line_no").alias("first_line")
    )
    ordered = firsts.orderBy("first_line", "symbol")
    if max_symbols is not None:
        ordered = ordered.limit(max_symbols)
    # The selection is capped, so numbering it in one partition is bounded by max_symbols.
    return ordered.select(
        F.row_number().over(Window.orderBy("first_line", "symbol")).cast("int").alias("position"),
        "symbol",
    )


def read_weights_file(spark: SparkSession, path: str) -> DataFrame:
    """A ``symbol, weight`` CSV weights file as the weights table: line_no follows file order.

    ``symbol`` is required; a missing or unparseable weight is NULL. Line numbers come from a
    row index over the file, which is small (one line per holding).
    """
    raw = spark.read.option("header", True).csv(path)
    lowered = raw.toDF(*[c.strip().lower() for c in raw.columns])
    require_columns(lowered, ["symbol"])
    weight = F.col("weight").try_cast("double") if "weight" in lowered.columns else F.lit(None).cast("double")
    indexed = lowered.withColumn("_i", F.monotonically_increasing_id())
    return indexed.select(
        F.row_number().over(Window.orderBy("_i")).cast("long").alias("line_no"),
        "symbol",
        weight.alias("weight"),
    )
