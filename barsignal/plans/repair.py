"""Completing the hourly series from finer bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.functions.timecols import interval_seconds, local_minute_of_day, local_time
from barsignal.params import PRICE_COLUMNS, SessionParams
from barsignal.plans.market import clean


def repaired_hours(bars: DataFrame, session: SessionParams = SessionParams()) -> DataFrame:
    """Hourly clean bars, with missing hours built from the symbol's finer clean bars.

    Hours count from the session's opening; a bar that starts at the close belongs to the last hour.
    A missing hour is built from the shortest interval present in it, even if that covers only part of
    the hour. ``source`` names the interval and ``bars`` the number of bars used (null for a bar that
    was there). Bars are combined by (symbol, hour, interval) before anything else, so a symbol
    with very many fine bars spreads over its hours.
    """
    hourly = bars.where("interval = '1h'").select(
        "symbol", "timestamp", *PRICE_COLUMNS, F.col("interval").alias("source"), F.lit(None).cast("long").alias("bars")
    )
    last = (session.close_minute - session.open_minute - 1) // 60
    hour = F.least(F.floor((local_minute_of_day("timestamp", session.timezone) - session.open_minute) / 60), F.lit(last))
    start = F.date_trunc("day", local_time("timestamp", session.timezone)) + F.make_dt_interval(
        mins=(session.open_minute + 60 * hour).cast("int")
    )
    finer = bars.where(interval_seconds("interval") < 3600)
    built = finer.groupBy("symbol", F.to_utc_timestamp(start, session.timezone).alias("hour"), "interval").agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
        F.first("interval").alias("source"), F.count("*").alias("bars"),
    )
    shortest = built.groupBy("symbol", F.col("hour").alias("timestamp")).agg(
        F.min_by(F.struct(*PRICE_COLUMNS, "source", "bars"), interval_seconds("interval")).alias("bar")
    )
    missing = shortest.join(hourly, ["symbol", "timestamp"], "left_anti").select("symbol", "timestamp", "bar.*")
    return hourly.unionByName(missing)


def hourly_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series that training reads, completed from finer bars."""
    return repaired_hours(clean(spark, data_dir))
