"""Bounded-memory summaries: heavy hitters and distinct-count estimates."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.dates import day_key


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.005,
                  epsilon: float = 0.001) -> DataFrame:
    """Values of ``column`` (non-NULL) with at least ``phi`` of the rows, and estimated counts.

    Spark's frequent-items sketch tracks enough values that an estimate exceeds
    the true count by at most ``epsilon`` of the rows.  So every value with
    ``phi`` of the rows is reported, and none below ``phi - epsilon``.
    """
    tracked = math.ceil(5 / epsilon)
    reported = math.ceil(1 / (phi - epsilon))
    name = column.replace("`", "``")
    found = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{name}`, {reported}, {tracked})").alias("top"))
    # Exact decimal threshold, so a count on the boundary is not lost to rounding.
    share = F.lit(Decimal(str(phi))).cast("decimal(20,18)")
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.col("total") * share)
            .select(F.col("top.item").alias(column), F.col("top.count").alias("estimated_count")))


def distinct_per_group(df: DataFrame, group_cols: list, column: str,
                       relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values per group."""
    return df.groupBy(*group_cols).agg(
        F.approx_count_distinct(column, rsd=relative_sd).alias("estimate"))


def distinct_videos_by_channel_month(activity: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct videos per channel and month (``yyyyMM``); NULL keys form groups."""
    keyed = activity.select("channel_id", day_key("date", "yyyyMM").alias("month"), "video_id")
    return (distinct_per_group(keyed, ["channel_id", "month"], "video_id", relative_sd)
            .withColumnRenamed("estimate", "videos_estimate"))


def daily_video_sketches(activity: DataFrame, precision: int = 13) -> DataFrame:
    """One mergeable HyperLogLog sketch of the active videos per channel and day; rows without a date are left out.

    With 2 ** 13 registers an estimate has a standard error of about 1 %.
    """
    return (activity.where("date IS NOT NULL").groupBy("channel_id", "date")
            .agg(F.hll_sketch_agg("video_id", precision).alias("videos")))


def active_videos(sketches: DataFrame, first, last, *by: str) -> DataFrame:
    """Estimated distinct videos over an inclusive range of days, from stored daily sketches alone.

    ``by`` names the columns to report on: ``"channel_id"`` for each channel, none for all together.
    """
    return (sketches.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("videos_estimate")))


def trailing_active_videos(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For each stored channel and day, estimated distinct videos over the ``days`` days that end on it."""
    window = f"PARTITION BY channel_id ORDER BY date RANGE BETWEEN INTERVAL {days - 1} DAYS PRECEDING AND CURRENT ROW"
    return (sketches.withColumn("merged", F.expr(f"hll_union_agg(videos) OVER ({window})"))
            .select("channel_id", "date", F.hll_sketch_estimate("merged").alias("videos_estimate")))
