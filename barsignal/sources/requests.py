"""Logged scoring requests: bar-history bodies and ready-made input vectors.

A bar-history body is valid when it is JSON with a string ``symbol`` and an array ``bars`` whose
every element has numeric ``open``, ``high``, ``low``, ``close`` and ``volume`` (``timestamp`` is
optional). Only an object's own fields count, not fields nested deeper. Each ``bars`` element is kept
as its raw JSON text, so that a value's JSON type can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.sources.weights import clean_symbol

BAR_FIELDS = ("open", "high", "low", "close", "volume")
REQUEST_SCHEMA = "struct<symbol:string,interval:string,bars:array<string>>"


def _json_type(text: Column, field: str) -> Column:
    """Type of a top-level field of a JSON object; empty if it is absent or null."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def _bar_ok(element: Column) -> Column:
    ok = element.startswith("{")
    for f in BAR_FIELDS:
        ok = ok & _json_type(element, f).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return ok


def parse_bar_requests(requests: DataFrame) -> DataFrame:
    """Per request: request_id, reason (null when valid), symbol, interval and the raw bars."""
    body = F.col("body")
    parsed = requests.select(
        "request_id",
        "body",
        F.from_json(body, REQUEST_SCHEMA).alias("j"),
        F.get_json_object(body, "$").isNotNull().alias("_json"),
        (_json_type(body, "symbol") == "STRING").alias("_str_symbol"),
    )
    bars = F.col("j.bars")
    reason = (
        F.when(body.isNull() | (F.trim(body) == ""), "empty")
        .when(~F.col("_json"), "not_json")
        .when(bars.isNull() | F.col("j.symbol").isNull() | ~F.col("_str_symbol"), "no_bars")
        .when(~F.forall(bars, _bar_ok), "bad_bar")
    )
    return parsed.select(
        "request_id",
        reason.alias("reason"),
        clean_symbol(F.col("j.symbol")).alias("symbol"),
        F.coalesce(F.col("j.interval"), F.lit("1h")).alias("interval"),
        bars.alias("bars"),
    )


def explode_bars(valid: DataFrame) -> DataFrame:
    """One row per bar of valid requests: request_id, position, symbol, interval, ts and prices.
    ``ts`` is the bar time as an instant (no zone means UTC), null when absent or unparseable."""
    exploded = valid.select("request_id", "symbol", "interval", F.posexplode("bars").alias("position", "_e"))
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "symbol",
        "interval",
        F.try_to_timestamp(F.get_json_object("_e", "$.timestamp")).alias("ts"),
        *[F.get_json_object("_e", f"$.{f}").cast("double").alias(f) for f in BAR_FIELDS],
    )


def validate_bar_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars of valid requests, quarantine rows (request_id, reason))."""
    parsed = parse_bar_requests(requests)
    valid = parsed.filter(F.col("reason").isNull())
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return explode_bars(valid), quarantine


def vector_status(features: Column, length: int) -> Column:
    """``ok`` for a vector of ``length`` finite-or-infinite numbers without null or NaN, else
    ``invalid``."""
    bad = F.exists(features, lambda x: x.isNull() | F.isnan(x))
    return F.when(features.isNull() | (F.size(features) != length) | bad, "invalid").otherwise("ok")
