"""Stretches of missing bars, to be downloaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignal.functions.timecols import interval_seconds
from barsignal.operators.running import with_running
from barsignal.params import SessionParams
from barsignal.plans.market import clean

CALENDAR_BUCKET = 16  # trading days whose bars share a window


def missing_stretches(bars: DataFrame, session: SessionParams = SessionParams()) -> DataFrame:
    """Runs of expected bar starts without a clean bar, per (symbol, interval).

    A trading day is one on which any series has a bar. On each, bars are expected from the opening on,
    one interval after another, before the close. All expected starts of a series are numbered across
    nights and days off, so a run of missing ones is a jump between the numbers of neighbouring bars.
    A series is checked from its first bar to the end of the last trading day. Bars at other times
    neither fill nor break a run.
    """
    local = F.from_utc_timestamp("timestamp", session.timezone)
    opening, closing = 60 * session.open_minute, 60 * session.close_minute
    step = interval_seconds("interval")
    after = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local) - opening
    seen = bars.select("symbol", "interval", F.to_date(local).alias("day"), after.alias("after"), step.cast("long").alias("step"))
    # One row per trading day.
    calendar = seen.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")) - 1)

    per_day = F.ceil((closing - opening) / F.col("step"))
    slot = F.greatest(F.least(F.ceil(F.col("after") / F.col("step")), per_day), F.lit(0))
    placed = seen.join(calendar, "day").select("symbol", "interval", "step", per_day.alias("per_day"), (F.col("number") * per_day + slot).alias("at"),
                                               ((F.col("after") % F.col("step") == 0) & (F.col("after") >= 0) & (slot < per_day)).alias("expected"))
    # A series begins before its first expected start and ends after the last one of the calendar.
    series = placed.groupBy("symbol", "interval", "step", "per_day").agg(F.min("at").alias("first"))
    days = calendar.agg(F.count("*").alias("days"))
    ends = series.crossJoin(F.broadcast(days)).select("symbol", "interval", "step", "per_day", F.explode(F.array(F.col("first") - 1, F.col("days") * F.col("per_day"))).alias("at"))
    marks = placed.where("expected").drop("expected").union(ends).withColumn("before", F.col("at"))
    marks = with_running(marks, ["symbol", "interval"], ["at"], F.floor(F.col("at") / (CALENDAR_BUCKET * F.col("per_day"))), "max", ["before"], before=True)
    gaps = marks.where("at > before + 1").select("symbol", "interval", "step", "per_day", (F.col("before") + 1).alias("first"), (F.col("at") - 1).alias("last"))

    def start(at: str, day: str):
        seconds = opening + F.col(at) % F.col("per_day") * F.col("step")
        return F.to_utc_timestamp(F.col(day).cast("timestamp") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")), session.timezone)

    for at in ("first", "last"):
        days = calendar.select(F.col("day").alias(f"{at}_day"), F.col("number").cast("long").alias(f"{at}_number"))
        gaps = gaps.join(days, F.floor(F.col(at) / F.col("per_day")) == F.col(f"{at}_number"))
    return gaps.select("symbol", "interval", start("first", "first_day").alias("gap_start"), start("last", "last_day").alias("gap_end"),
                       (F.col("last") - F.col("first") + 1).cast("long").alias("missing_bars"))


def bar_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of missing bars in every series, so that exactly these can be downloaded again."""
    return missing_stretches(clean(spark, data_dir))
