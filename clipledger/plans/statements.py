"""Revenue statements: totals at every level, and revenue by the catalogue of its own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipledger.functions.dates import day_key
from clipledger.sources import tables as T

LEVELS = ("channel_id", "program_title", "video_id")
REVENUE = "CAST(estimated_partner_revenue AS DOUBLE)"


def revenue_statement(revenue: DataFrame) -> DataFrame:
    """Rows and revenue per month, channel, program and video, with the totals of each coarser level.

    ``level`` names what a row totals, which keeps a NULL id of the report apart
    from a total.  ``converted_revenue`` is worked out row by row.  The report is
    first summed per video, so only those sums are counted again for the totals.
    """
    videos = revenue.groupBy(day_key("date", "yyyyMM").alias("month"), *LEVELS).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.expr(REVENUE)).alias("estimated_partner_revenue"),
        F.sum(F.expr(f"{REVENUE} * exchange_rates")).alias("converted_revenue"))
    sets = [["month", *LEVELS[:n]] for n in range(len(LEVELS) + 1)]
    # One bit for each column that is totalled, the last column lowest.
    level = F.when(F.grouping_id() == 0, "video").when(F.grouping_id() == 1, "program").when(
        F.grouping_id() == 3, "channel").otherwise("month")
    return (videos.groupingSets([[F.col(c) for c in columns] for columns in sets], "month", *LEVELS)
            .agg(level.alias("level"), F.sum("row_count").alias("row_count"),
                 F.sum("estimated_partner_revenue").alias("estimated_partner_revenue"),
                 F.sum("converted_revenue").alias("converted_revenue"))
            .select("level", "month", *LEVELS, "row_count", "estimated_partner_revenue", "converted_revenue"))


def catalogue_days(snapshots: DataFrame) -> DataFrame:
    """The days that have a landed catalogue, each with its last run and the span of dates it is valid for.

    The first catalogue also holds for all days before it.  One row a day.
    """
    days = snapshots.groupBy("snapshot_day").agg(F.max("landed_at").alias("landed_at"))
    order = Window.orderBy("snapshot_day")
    return days.select("snapshot_day", "landed_at",
                       F.when(F.row_number().over(order) > 1, F.col("snapshot_day")).otherwise("").alias("valid_from"),
                       F.lead("snapshot_day").over(order).alias("valid_to"))


def revenue_by_content_as_recorded(revenue: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows and revenue per content code and month, by the catalogue that was valid on each row's date.

    A video whose catalogue lists no code or several, and a row without a date
    or id, have a NULL code.  Each report date is matched with its catalogue day
    once; revenue, summed per date and video, then joins on equal keys.
    """
    days = catalogue_days(snapshots)
    codes = (snapshots.join(days.select("snapshot_day", "landed_at"), ["snapshot_day", "landed_at"], "left_semi")
             .groupBy("snapshot_day", "channel_id", "video_id")
             .agg(F.min("cnts_cd").alias("cnts_cd"), F.max("cnts_cd").alias("other")).where("cnts_cd = other").drop("other"))
    day = day_key("date", "yyyyMMdd")
    valid = (revenue.select("date", day.alias("day")).distinct()
             .join(days, F.expr("day >= valid_from AND (valid_to IS NULL OR day < valid_to)"))
             .select("date", "snapshot_day"))
    sums = revenue.groupBy("date", "channel_id", "video_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.expr(REVENUE)).alias("revenue"))
    return (sums.join(valid, "date", "left").join(codes, ["snapshot_day", "channel_id", "video_id"], "left")
            .groupBy("cnts_cd", day_key("date", "yyyyMM").alias("month"))
            .agg(F.sum("rows").alias("row_count"), F.sum("revenue").alias("estimated_partner_revenue")))


def revenue_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue statement of the stored report."""
    return revenue_statement(T.read_table(spark, tables_dir, T.REVENUE))


def revenue_by_content_as_recorded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per content code, by the catalogue snapshots of the time."""
    return revenue_by_content_as_recorded(T.read_table(spark, tables_dir, T.REVENUE),
                                          T.read_table(spark, tables_dir, T.SNAPSHOTS))


# Reference SQL (DuckDB) over the stored tables.
REVENUE_STATEMENT_SQL = """
WITH r AS (SELECT *, strftime(date, '%Y%m') AS month, CAST(estimated_partner_revenue AS DOUBLE) AS v,
                  CAST(estimated_partner_revenue AS DOUBLE) * CAST(exchange_rates AS DOUBLE) AS w FROM revenue_report)
SELECT 'month' AS level, month, NULL AS channel_id, NULL AS program_title, NULL AS video_id,
       count(*) AS row_count, sum(v) AS estimated_partner_revenue, sum(w) AS converted_revenue FROM r GROUP BY month
UNION ALL SELECT 'channel', month, channel_id, NULL, NULL, count(*), sum(v), sum(w) FROM r GROUP BY month, channel_id
UNION ALL SELECT 'program', month, channel_id, program_title, NULL, count(*), sum(v), sum(w) FROM r
GROUP BY month, channel_id, program_title
UNION ALL SELECT 'video', month, channel_id, program_title, video_id, count(*), sum(v), sum(w) FROM r
GROUP BY month, channel_id, program_title, video_id
"""

REVENUE_BY_CONTENT_AS_RECORDED_SQL = """
WITH last_run AS (SELECT snapshot_day, max(landed_at) AS landed_at FROM catalog_snapshots GROUP BY 1),
codes AS (
  SELECT snapshot_day, channel_id, video_id, CASE WHEN count(DISTINCT cnts_cd) = 1 THEN min(cnts_cd) END AS cnts_cd
  FROM catalog_snapshots SEMI JOIN last_run USING (snapshot_day, landed_at) GROUP BY 1, 2, 3),
r AS (
  SELECT *, CASE WHEN date IS NOT NULL THEN coalesce(
    (SELECT max(snapshot_day) FROM last_run WHERE snapshot_day <= strftime(date, '%Y%m%d')),
    (SELECT min(snapshot_day) FROM last_run)) END AS snapshot_day FROM revenue_report)
SELECT c.cnts_cd, strftime(r.date, '%Y%m') AS month, count(*) AS row_count,
       sum(CAST(r.estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue
FROM r LEFT JOIN codes c ON r.snapshot_day = c.snapshot_day AND r.channel_id = c.channel_id AND r.video_id = c.video_id
GROUP BY 1, 2
"""
