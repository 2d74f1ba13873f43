"""Jobs on the audience (age and gender) table: change merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clipledger import schemas
from clipledger.functions.conform import conform
from clipledger.functions.dates import month_number
from clipledger.operators.changes import apply_changes, parse_change_text
from clipledger.sources import tables as T


def audience_table(report: DataFrame) -> DataFrame:
    """The stored audience table: the 21 feed columns plus ``month`` (INT month number)."""
    return report.select(*schemas.DEMOGRAPHICS.fieldNames()).withColumn(
        "month", month_number("date"))


def typed_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows read as the audience table's types, by name, plus their ``type``."""
    target = audience_table(report).schema
    with_type = StructType(target.fields + [StructField("type", StringType())])
    return conform(parse_change_text(changes), with_type)


def merge_audience_changes(report: DataFrame, changes: DataFrame,
                           rederive_month: bool = False) -> DataFrame:
    """Apply change rows to the audience table on channel, video, title and country.

    Updates take the change's ``month`` as given, even where it disagrees with
    the change's date; ``rederive_month`` recomputes ``month`` from ``date`` for
    every resulting row instead, so rows land in the partition their date names.
    """
    merged = apply_changes(audience_table(report), parse_change_text(changes),
                           schemas.CHANGE_KEY, "type")
    return merged.withColumn("month", month_number("date")) if rederive_month else merged


def audience_profile(report: DataFrame) -> DataFrame:
    """Mean audience share and row count per channel, age group and gender."""
    return (report.groupBy("channel_id", "age_group", "gender")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("views_percentage").alias("mean_views_percentage")))


def audience_restatement(report: DataFrame) -> DataFrame:
    """Per date, age group and gender: the mean audience share as first delivered and in full.

    Rows from the file of the row's own day (or earlier) are on time; rows in
    later files are late.  ``on_time_share`` averages the on-time rows,
    ``final_share`` all rows, and ``change`` is their difference, showing how
    much late files moved the day's audience mix.  Rows with a NULL date are
    left out.
    """
    file_day = F.try_to_date(
        F.regexp_extract("source_file", r"_(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd")
    late = F.coalesce(file_day > F.col("date"), F.lit(False))
    share = F.col("views_percentage")
    sums = (report.where(F.col("date").isNotNull())
            .groupBy("date", "age_group", "gender")
            .agg(F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"),
                 F.avg(F.when(~late, share)).alias("on_time_share"),
                 F.avg(share).alias("final_share")))
    return sums.withColumn("change", F.col("final_share") - F.col("on_time_share"))


def audience_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late audience files moved each day's age and gender mix."""
    return audience_restatement(T.read_table(spark, tables_dir, T.DEMOGRAPHICS))


def audience_profile_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean audience share and rows per channel, age group and gender."""
    return audience_profile(T.read_table(spark, tables_dir, T.DEMOGRAPHICS))


def conform_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change rows typed like the audience table, as the merge reads them."""
    return typed_changes(T.read_table(spark, tables_dir, T.DEMOGRAPHICS),
                         T.read_table(spark, tables_dir, T.CHANGES))


def apply_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience table after applying the change rows; fails on conflicting edits."""
    return merge_audience_changes(T.read_table(spark, tables_dir, T.DEMOGRAPHICS),
                                  T.read_table(spark, tables_dir, T.CHANGES))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY_MATCH = " AND ".join(f"{{a}}.{k} = {{b}}.{k}" for k in schemas.CHANGE_KEY)

APPLY_CHANGES_SQL = f"""
WITH t AS (
  SELECT * EXCLUDE (source_file), CAST(month(date) AS INTEGER) AS month
  FROM demographics_report),
c AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, channel_id, video_id, claimed_status,
         uploader_type, live_or_on_demand, subscribed_status, country_code, age_group, gender,
         views_percentage, video_title, channel_title, program_id, program_title,
         matching_method, total_view_count, total_comment_count, total_like_count,
         total_dislike_count,
         try_strptime(video_publish_datetime, '%Y-%m-%dT%H:%M:%S.%g%z') AS video_publish_datetime,
         month, type
  FROM demographics_changes),
e AS (SELECT * FROM c WHERE type IN ('update', 'delete'))
SELECT * FROM t
WHERE NOT EXISTS (SELECT 1 FROM e WHERE {_KEY_MATCH.format(a='e', b='t')})
UNION ALL
SELECT e.* EXCLUDE (type) FROM t JOIN e ON {_KEY_MATCH.format(a='e', b='t')}
WHERE e.type = 'update'
UNION ALL
SELECT c.* EXCLUDE (type) FROM c
WHERE c.type = 'insert' AND NOT EXISTS (SELECT 1 FROM t WHERE {_KEY_MATCH.format(a='c', b='t')})
"""

AUDIENCE_PROFILE_BY_CHANNEL_SQL = """
SELECT channel_id, age_group, gender, count(*) AS rows,
       avg(views_percentage) AS mean_views_percentage
FROM demographics_report GROUP BY ALL
"""

CONFORM_TYPES_SQL = """
SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, channel_id, video_id, claimed_status,
       uploader_type, live_or_on_demand, subscribed_status, country_code, age_group, gender,
       views_percentage, video_title, channel_title, program_id, program_title, matching_method,
       total_view_count, total_comment_count, total_like_count, total_dislike_count,
       try_strptime(video_publish_datetime, '%Y-%m-%dT%H:%M:%S.%g%z') AS video_publish_datetime,
       month, type
FROM demographics_changes
"""

AUDIENCE_RESTATEMENT_SQL = """
WITH r AS (
  SELECT date, age_group, gender, views_percentage AS share,
         coalesce(CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE)
                  > date, false) AS late
  FROM demographics_report WHERE date IS NOT NULL)
SELECT date, age_group, gender, count(*) FILTER (WHERE NOT late) AS on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows,
       avg(share) FILTER (WHERE NOT late) AS on_time_share, avg(share) AS final_share,
       avg(share) - avg(share) FILTER (WHERE NOT late) AS change
FROM r GROUP BY ALL
"""
