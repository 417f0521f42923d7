"""Holdings extraction from stored HTML pages of the index's holdings.

A page parses when the first table's header row (a row of ``<th>`` cells) has cells exactly
``Symbol`` and ``Weight`` (case-sensitive, surrounding white space ignored), and every weight cell
becomes a number once ``%`` and white space are removed. Its body rows then give
``(position, symbol, weight / 100)``. Scripts, styles and comments are removed before looking
for the first table. The work runs as Spark column expressions; only HTML entity decoding of the
extracted cells uses a small Arrow-batched helper.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignal.sources.tables import require_columns
from barsignal.params import DEFAULT_HOLDINGS

_NOISE = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_FIRST_TABLE = r"(?is)<table\b.*?</table\s*>"
_ROW = r"(?is)<tr\b.*?</tr\s*>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"
_HEADER_CELL = r"(?is)<th\b"
_DATA_CELL = r"(?is)<td\b"


@F.pandas_udf(T.StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML entities (``&amp;``, ``&#39;``, ...) of short cell texts."""
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


def _cell_text(cell: Column) -> Column:
    no_tags = F.regexp_replace(cell, r"<[^>]*>", "")
    no_tags = F.regexp_replace(F.regexp_replace(no_tags, r"(?i)&nbsp;|&#160;|&#xa0;|\u00a0", " "), r"&#37;|&percnt;", "%")
    return F.trim(F.regexp_replace(no_tags, r"\s+", " "))


def parse_holdings(pages: DataFrame) -> DataFrame:
    """Per page: ``parsed`` (bool) and the extracted rows of pages that parse.

    Returns one row per body row of a parsing page: page_id, position, symbol, weight; pages that
    do not parse give no rows.
    """
    require_columns(pages, ["page_id", "status", "html"])
    usable = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    table = usable.select(
        "page_id",
        F.regexp_extract(F.regexp_replace("html", _NOISE, ""), _FIRST_TABLE, 0).alias("table"),
    ).filter(F.col("table") != "")
    rows = table.select(
        "page_id", F.posexplode(F.regexp_extract_all("table", F.lit(_ROW), 0)).alias("row_no", "row")
    )
    cells = rows.select(
        "page_id",
        "row_no",
        F.regexp_extract_all("row", F.lit(_CELL), 1).alias("cells"),
        F.col("row").rlike(_HEADER_CELL).alias("has_th"),
        F.col("row").rlike(_DATA_CELL).alias("has_td"),
    ).withColumn("cells", F.transform("cells", _cell_text))
    # Header: the first row of the table, when it is made of <th> cells.
    header = cells.filter((F.col("row_no") == 0) & F.col("has_th") & ~F.col("has_td")).select(
        "page_id",
        F.array_position("cells", "Symbol").alias("sym_idx"),
        F.array_position("cells", "Weight").alias("w_idx"),
    ).filter((F.col("sym_idx") > 0) & (F.col("w_idx") > 0))
    body = cells.filter(F.col("has_td") & (F.col("row_no") > 0)).join(header, "page_id")
    body = body.select(
        "page_id",
        "row_no",
        F.try_element_at("cells", F.col("sym_idx").cast("int")).alias("symbol_raw"),
        F.try_element_at("cells", F.col("w_idx").cast("int")).alias("weight_raw"),
    ).withColumn(
        "pct", F.regexp_replace("weight_raw", r"[%\s]", "").try_cast("double")
    )
    page_ok = body.groupBy("page_id").agg(
        F.bool_and(F.col("pct").isNotNull() & ~F.isnan(F.coalesce("pct", F.lit(0.0)))).alias("ok")
    )
    good = body.join(page_ok.filter("ok"), "page_id")
    w = Window.partitionBy("page_id").orderBy("row_no")
    return good.select(
        "page_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.trim(unescape_html(F.col("symbol_raw"))).alias("symbol"),
        (F.col("pct") / 100.0).alias("weight"),
    )


def holdings_literal(holdings=DEFAULT_HOLDINGS) -> Column:
    """A fixed holdings list as an array of (position, symbol, weight) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(sym).alias("symbol"),
                F.lit(float(w)).alias("weight"),
            )
            for i, (sym, w) in enumerate(holdings)
        ]
    )


def normalise_per_page(rows: DataFrame) -> DataFrame:
    """Divide each page's weights by the page total when that total is positive."""
    total = F.sum("weight").over(Window.partitionBy("page_id"))
    return rows.select(
        "page_id",
        "position",
        "symbol",
        F.when(total > 0, F.col("weight") / total).otherwise(F.col("weight")).alias("weight"),
        "source",
    )


def weights_per_page(pages: DataFrame, defaults=DEFAULT_HOLDINGS) -> DataFrame:
    """For every page: its parsed holdings, or the default list when it does not parse; weights
    divided by the page's total when that is positive. Columns: page_id, position, symbol,
    weight, source (``page`` or ``fallback``)."""
    parsed = parse_holdings(pages).withColumn("source", F.lit("page"))
    unparsed = pages.select("page_id").join(parsed.select("page_id").distinct(), "page_id", "left_anti")
    fallback = unparsed.select("page_id", F.inline(holdings_literal(defaults))).withColumn(
        "source", F.lit("fallback")
    )
    return normalise_per_page(parsed.unionByName(fallback))


def latest_page(pages: DataFrame) -> DataFrame:
    """The stored page with the latest fetch time (largest page_id on a tie)."""
    newest = pages.agg(F.max_by(F.struct(*pages.columns), F.struct("fetched_at", "page_id")).alias("p"))
    return newest.select("p.*")
