"""Jobs over the bar table: cleaning, retention, indicators, labels and quote views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignal.functions.actions import label_action, rule_action
from barsignal.functions.timecols import nan_to_null, outside_hours, plus_interval
from barsignal.operators.indicators import SERIES_KEYS, feature_frame as _feature_frame, series_frame
from barsignal.operators.positions import POS
from barsignal.params import (
    BAR_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_THRESHOLDS,
    PRICE_COLUMNS,
    RETENTION_BARS,
    RETENTION_DEFAULT,
    FeatureParams,
    SessionParams,
)
from barsignal.session import folder_key, output_dir, stored
from barsignal.sources import bars as bar_source
from barsignal.sources import provider_files
from barsignal.sources.reports import write_report
from barsignal.sources.tables import load


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bars")


def clean(spark: SparkSession, data_dir: str, intervals=None, symbols=None) -> DataFrame:
    """The clean bar table computed from the raw bars."""
    return bar_source.clean_bars(raw_bars(spark, data_dir), intervals=intervals, symbols=symbols)


def bar_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load raw bars into the clean table (one current bar per key, session hours, complete rows)
    and write it partitioned by interval and symbol, replacing only the partitions present."""
    cleaned = stored(clean(spark, data_dir), "clean-bars")
    path = out_path or output_dir(spark, "tables", folder_key(data_dir), "clean_bars")
    bar_source.write_clean_bars(cleaned, path)
    return cleaned


def provider_file_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Load the provider's ``<SYMBOL>_<interval>.csv`` files under ``folder`` into the clean table,
    whatever their headers look like, by the rules of :func:`bar_ingest`.

    A file without a required column is set aside and the others load; if none loads, the job fails
    with the columns that are missing. Writes a report of all files (``status``, ``missing``) and a
    summary of loaded and total files beside the table.
    """
    path = out_path or output_dir(spark, "tables", folder_key(folder), "clean_bars")
    headers = stored(provider_files.file_headers(spark, folder), "file-headers")
    status = F.when(F.size("missing") == 0, "loaded").otherwise("set aside")
    report = write_report(headers.select("file", "symbol", "interval", status.alias("status"), "missing"), f"{path}_files")
    counts = report.agg(F.count_if(F.col("status") == "loaded").alias("loaded"), F.count("*").alias("total"))
    if not write_report(counts, f"{path}_summary").first()["loaded"]:
        missing = headers.select(F.explode("missing").alias("column")).distinct().orderBy("column")
        names = ", ".join(row["column"] for row in missing.collect())
        raise provider_files.NoFileLoadedError(f"no file under {folder} has all columns; missing: {names or 'any file'}")
    cleaned = stored(bar_source.clean_bars(provider_files.file_bars(spark, folder, headers)), "clean-bars")
    bar_source.write_clean_bars(cleaned, path)
    return cleaned


def session_filter(spark: SparkSession, data_dir: str, session: SessionParams = SessionParams()) -> DataFrame:
    """Raw bars that start within the regular session, repeats kept."""
    return bar_source.session_filter(raw_bars(spark, data_dir), session)


def lookback_filter(spark: SparkSession, data_dir: str, as_of=None, days: int = 30, floor_days: int = 14) -> DataFrame:
    """Clean bars with ``as_of - max(days, floor_days) days < timestamp <= as_of``."""
    bars = clean(spark, data_dir)
    end = F.lit(as_of).cast("timestamp") if as_of is not None else bars.select(F.max("timestamp")).scalar()
    span = max(days, floor_days)
    start = end - F.make_dt_interval(days=F.lit(span))
    return bars.filter((F.col("timestamp") > start) & (F.col("timestamp") <= end))


def retain_recent(bars: DataFrame, per_interval=None, default: int = RETENTION_DEFAULT) -> DataFrame:
    """The newest N bars of each (symbol, interval). The literal cap lets Spark take a per-task
    top-N before the shuffle, so a long series never moves whole."""
    per_interval = dict(RETENTION_BARS if per_interval is None else per_interval)
    cap = max([default, *per_interval.values()])
    n = F.lit(default)
    for interval, k in per_interval.items():
        n = F.when(F.col("interval") == interval, F.lit(k)).otherwise(n)
    w = Window.partitionBy("symbol", "interval").orderBy(F.desc("timestamp"))
    ranked = bars.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") <= cap).filter(F.col("_rn") <= n).drop("_rn")


def bar_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent 220 (1h) / 820 (other) clean bars of each series."""
    return retain_recent(clean(spark, data_dir)).select(*BAR_COLUMNS)


def feature_frame(spark: SparkSession, data_dir: str, params: FeatureParams = FeatureParams()) -> DataFrame:
    """The eleven indicators (plus atr) of every clean bar."""
    return _feature_frame(clean(spark, data_dir), SERIES_KEYS, params)


def _series(spark, data_dir, params=FeatureParams(), intervals=None):
    return series_frame(clean(spark, data_dir, intervals=intervals), SERIES_KEYS, params)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "log_return")


def moving_average_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "ma_s", "ma_l", "ma_cross")


def close_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "volatility")


def simple_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "rsi")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "tr", "atr", "atr_rel")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "bb_width")


def candle_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and body relative to close; no window needed."""
    bars = clean(spark, data_dir)
    return bars.select(
        *SERIES_KEYS,
        "timestamp",
        F.try_divide(F.col("high") - F.col("low"), F.col("close")).alias("range_rel"),
        F.try_divide(F.col("close") - F.col("open"), F.col("close")).alias("body_rel"),
    )


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "r_next")


def action_labels(spark: SparkSession, data_dir: str, thresholds=LABEL_THRESHOLDS) -> DataFrame:
    """Five-class label of every bar with a forward return."""
    fr = _series(spark, data_dir).select(*SERIES_KEYS, "timestamp", "r_next")
    return fr.filter(F.col("r_next").isNotNull()).withColumn("action", label_action("r_next", *thresholds))


def warmup_trim(spark: SparkSession, data_dir: str, params: FeatureParams = FeatureParams()) -> DataFrame:
    """Feature rows after each series' first ``warmup`` bars."""
    sf = _series(spark, data_dir, params)
    return sf.filter(F.col(POS) > params.longest).select(
        *SERIES_KEYS, "timestamp", "close", "log_return", "ma_l", "rsi", "bb_width"
    )


LABELLED_COLUMNS = (
    "symbol",
    "timestamp",
    "close",
    *FEATURE_COLUMNS[:8],
    "atr",
    *FEATURE_COLUMNS[8:],
    "r_next",
    "action",
)


def labelled_rows(bars: DataFrame, params: FeatureParams = FeatureParams(), thresholds=LABEL_THRESHOLDS) -> DataFrame:
    """Training rows of clean bars of one interval: indicators after warm-up, forward return and
    label, complete rows only."""
    sf = series_frame(bars, SERIES_KEYS, params)
    rows = sf.filter(F.col(POS) > params.longest)
    rows = rows.withColumn("action", label_action("r_next", *thresholds))
    return rows.dropna(subset=["r_next", *FEATURE_COLUMNS])


def labelled_dataset(spark: SparkSession, data_dir: str, interval: str = "1h",
                     params: FeatureParams = FeatureParams(), thresholds=LABEL_THRESHOLDS) -> DataFrame:
    bars = clean(spark, data_dir, intervals=[interval])
    return labelled_rows(bars, params, thresholds).select(*LABELLED_COLUMNS)


def latest_usable_row(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    """Per symbol the labelled row with the latest timestamp (what current predictions score)."""
    rows = labelled_dataset(spark, data_dir, interval)
    cols = ["timestamp", "log_return", "ma_cross", "rsi", "r_next", "action"]
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("timestamp")).alias("_r"))
    return latest.select("symbol", *[F.col(f"_r.{c}").alias(c) for c in cols])


def next_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, interval): latest raw bar start plus the bar length."""
    raw = raw_bars(spark, data_dir)
    last = raw.groupBy("symbol", "interval").agg(F.max("timestamp").alias("_last"))
    return last.select("symbol", "interval", plus_interval("_last", "interval").alias("timestamp_next"))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys delivered more than once: copies, distinct versions, first and last arrival."""
    raw = raw_bars(spark, data_dir)
    version = F.struct(*PRICE_COLUMNS)
    per_key = raw.groupBy("symbol", "interval", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return per_key.filter(F.col("copies") > 1)


def quality_counts(raw: DataFrame, expected: int = 195) -> DataFrame:
    """Per (symbol, interval): coverage, bar count, missing bars, repeated times, off-hours."""
    complete = F.lit(True)
    for c in PRICE_COLUMNS:
        complete = complete & nan_to_null(c).isNotNull()
    agg = raw.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("total_bars"),
        F.count_if(complete).alias("_complete"),
        F.count_distinct("timestamp").alias("_distinct_ts"),
        F.count_if(outside_hours("timestamp")).alias("outside_hours"),
    )
    return agg.select(
        "symbol",
        "interval",
        F.lit("ok").alias("status"),
        F.round(F.lit(100.0) * F.col("_complete") / F.col("total_bars"), 2).alias("coverage_pct"),
        F.col("total_bars").cast("long").alias("total_bars"),
        F.greatest(F.lit(expected) - F.col("total_bars"), F.lit(0)).cast("long").alias("missing_bars"),
        (F.col("total_bars") - F.col("_distinct_ts")).cast("long").alias("duplicate_timestamps"),
        F.col("outside_hours").cast("long").alias("outside_hours"),
    )


def data_quality_report(spark: SparkSession, data_dir: str, expected: int = 195) -> DataFrame:
    return quality_counts(raw_bars(spark, data_dir), expected)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean bar per interval and overall, with the number of symbols."""
    bars = clean(spark, data_dir)
    per = bars.rollup("interval").agg(
        F.max("timestamp").alias("latest"), F.count_distinct("symbol").alias("symbols")
    )
    return per.select(
        F.coalesce(F.col("interval"), F.lit("all")).alias("interval"),
        "latest",
        F.col("symbols").cast("long").alias("symbols"),
    )


def change_frame(bars_1h: DataFrame) -> DataFrame:
    """Per clean bar: percent change from the previous bar of its series (0 on the first bar,
    null when the previous close is 0) and the rule-based action."""
    sf = series_frame(bars_1h, SERIES_KEYS)
    pct = F.when(
        F.col("prev_close").isNull(), F.lit(0.0)
    ).otherwise(F.lit(100.0) * F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")))
    return sf.select("symbol", "interval", "timestamp", "next_timestamp", POS, "close", pct.alias("change_pct")).withColumn(
        "action", rule_action("change_pct")
    )


def rule_based_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_frame(clean(spark, data_dir, intervals=["1h"])).select(
        "symbol", "timestamp", "change_pct", "action"
    )


def quotes(bars_1h: DataFrame) -> DataFrame:
    """Latest price, volume and change from the previous bar per symbol.

    Each task keeps the two newest bars of a symbol before the shuffle, so a symbol with many bars
    moves few rows.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    ranked = bars_1h.withColumn("_age", F.row_number().over(newest)).where("_age <= 2")
    latest = F.max(F.when(F.col("_age") == 1, F.struct("timestamp", F.col("close").alias("price"), "volume")))
    previous = F.max(F.when(F.col("_age") == 2, F.col("close")))
    q = ranked.groupBy("symbol").agg(latest.alias("_l"), previous.alias("_prev")).select("symbol", "_l.*", "_prev")
    change = F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(F.col("price") - F.col("_prev"))
    pct = F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(
        F.lit(100.0) * F.try_divide(F.col("price") - F.col("_prev"), F.col("_prev"))
    )
    return q.select(
        "symbol", "timestamp", "price", "volume", change.alias("change"), pct.alias("change_pct"),
        (change >= 0).alias("up"),
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes(clean(spark, data_dir, intervals=["1h"]))


def volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest volume and price per symbol, ranked by volume (nulls last), then symbol."""
    q = latest_quotes(spark, data_dir)
    order = [F.desc_nulls_last("volume"), F.asc("symbol")]
    # One row per symbol: ranking the quote table is bounded by the number of symbols.
    return q.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "symbol", "volume", "price"
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest absolute percent change over symbols with a positive price."""
    q = latest_quotes(spark, data_dir).filter((F.col("price") > 0) & F.col("change_pct").isNotNull())
    agg = q.agg(
        F.avg(F.abs("change_pct")).alias("avg_abs_change"),
        F.max(F.abs("change_pct")).alias("max_abs_change"),
        F.count(F.lit(1)).alias("n"),
    )
    level = (
        F.when(F.col("avg_abs_change").isNull(), F.lit(None).cast("string"))
        .when(F.col("avg_abs_change") > 3, "high")
        .when(F.col("avg_abs_change") < 1, "low")
        .otherwise("normal")
    )
    return agg.select("avg_abs_change", "max_abs_change", level.alias("level"), F.col("n").cast("long"))


def price_change_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Latest percent changes in ``bins`` equal-width bins between their min and max."""
    x = latest_quotes(spark, data_dir).filter(F.col("change_pct").isNotNull()).select("change_pct")
    lo = x.select(F.min("change_pct")).scalar()
    hi = x.select(F.max("change_pct")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor(F.try_divide(F.col("change_pct") - lo, width)).cast("int") + 1, F.lit(bins))
    )
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = x.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (lo + (F.col("id") - 1) * width).alias("lower"),
        (lo + F.col("id") * width).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
