"""Provider bar-file headers -> the bar table's column names.

Providers deliver headers such as ``Open``, ``Adj Close`` or two-level headers flattened as
``('Close', 'AAPL')`` / ``Close|AAPL``. The price level is picked, names are lower-cased with
spaces turned into underscores, and ``close`` is taken from ``adj_close`` only when the file has no
``close`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_LEVEL = ("open", "high", "low", "close", "adj close", "adj_close", "volume", "date", "datetime",
               "timestamp")


def _levels(name: str) -> list[str]:
    tuple_form = re.fullmatch(r"\(\s*'([^']*)'\s*,\s*'([^']*)'\s*\)", name.strip())
    if tuple_form:
        return [tuple_form.group(1), tuple_form.group(2)]
    for sep in ("|", "/"):
        if sep in name:
            return name.split(sep)
    return [name]


def normalised_name(name: str) -> str:
    """The price-level part of a header, lower-cased, trimmed, spaces as underscores."""
    levels = _levels(name)
    pick = next((lv for lv in levels if lv.strip().lower() in PRICE_LEVEL), levels[0])
    return re.sub(r"\s+", "_", pick.strip().lower())


def normalise_provider_columns(df: DataFrame) -> DataFrame:
    """Rename provider columns; derive ``close`` from ``adj_close`` when ``close`` is absent."""
    names = [normalised_name(c) for c in df.columns]
    out = df.toDF(*names)
    if "close" not in names and "adj_close" in names:
        out = out.withColumn("close", F.col("adj_close"))
    return out
