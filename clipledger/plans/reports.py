"""Reporting jobs over the revenue, activity and audience tables.

Each function takes DataFrames and returns a lazy DataFrame; grouping is left
to Spark's partial (map-side) plus final aggregation, so a hot channel or
label is pre-aggregated before any shuffle.  Job functions at the bottom open
the stored tables of a tables folder and run the report over all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipledger import schemas
from clipledger.functions.dates import day_key
from clipledger.session import fresh_folder
from clipledger.sinks.tables import create_table_if_absent, replace_json
from clipledger.sources import tables as T

# Parameters of the revenue ranking used by the scheduled job.
RANKING_CHANNEL = "UCTCSTVqPlGFDEF7-TNO9m3M"
RANKING_CONTENT_CODE = "K44569G"
RANKING_FROM = dt.date(2023, 9, 1)
RANKING_TO = dt.date(2023, 9, 2)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _month_numbers(lo: dt.date, hi: dt.date) -> list[int]:
    months, year, month = [], lo.year, lo.month
    while (year, month) <= (hi.year, hi.month) and len(months) < 12:
        months.append(month)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return sorted(set(months))


def date_range_filter(lo, hi, date_col: str = "date", derived_keys: Sequence[str] = ()) -> Column:
    """Inclusive date range as a typed predicate, plus bounds on month partition keys.

    A typed ``between`` on the DATE column is pushed into the Parquet scan as
    two bounds.  ``derived_keys`` names the partition keys that the caller knows
    to be derived from the date (``month`` as the month number, ``partition_dt``
    as ``yyyyMM``); only the partitions of the range are then listed and read.
    Without it no such column is trusted, since a merged table may store a month
    that disagrees with the date.
    """
    lo, hi = _as_date(lo), _as_date(hi)
    cond = F.col(date_col).between(F.lit(lo), F.lit(hi))
    if "month" in derived_keys:
        cond = cond & F.col("month").isin(_month_numbers(lo, hi))
    if "partition_dt" in derived_keys:
        cond = cond & F.col("partition_dt").between(lo.strftime("%Y%m"), hi.strftime("%Y%m"))
    return cond


def revenue_by_video(revenue: DataFrame, catalogue: DataFrame, channel_id: str,
                     content_code: str, date_from, date_to,
                     derived_keys: Sequence[str] = ()) -> DataFrame:
    """Partner revenue per video and title for one channel and content code, highest first.

    A revenue row counts once per catalogue row with the same channel and video
    whose content code is ``content_code``; a video under another channel, or
    missing from the catalogue, is left out.  A retitled video gives one row per
    title.  Sums are of the delivered FLOAT values, widened to DOUBLE.  Revenue is
    summed per video before the join, so only those sums are shuffled.
    ``derived_keys`` is that of ``date_range_filter``.
    """
    revenue_sum = F.sum(F.col("estimated_partner_revenue").cast("double")).alias("estimated_partner_revenue")
    facts = (revenue
             .where(date_range_filter(date_from, date_to, derived_keys=derived_keys)
                    & (F.col("channel_id") == channel_id))
             .groupBy("channel_id", "video_id", "video_title").agg(revenue_sum))
    videos = (catalogue
              .where((F.col("channel_id") == channel_id) & (F.col("cnts_cd") == content_code))
              .select("channel_id", "video_id", "cnts_cd"))
    return (facts.join(videos, ["channel_id", "video_id"], "inner")
            .groupBy("video_id", "video_title", "channel_id", "cnts_cd").agg(revenue_sum)
            .orderBy(F.desc_nulls_last("estimated_partner_revenue"),
                     F.asc_nulls_first("video_id"), F.asc_nulls_first("video_title")))


def publish_ranking(ranking: DataFrame, json_folder: str, table_name: str,
                    table_location: str) -> None:
    """Export a ranking as JSON lines (replacing the folder) and keep a table of it.

    The table is created from the exported rows only if it does not exist yet.
    """
    replace_json(ranking, json_folder)
    exported = read_ranking_json(ranking.sparkSession, json_folder)
    create_table_if_absent(exported, table_name, table_location,
                           comment="Partner revenue per video and title, highest first")


def read_ranking_json(spark: SparkSession, json_folder: str) -> DataFrame:
    """Read an exported ranking back with its declared types."""
    return spark.read.schema(
        "video_id STRING, video_title STRING, channel_id STRING, cnts_cd STRING, "
        "estimated_partner_revenue DOUBLE").json(json_folder)


def revenue_by_channel_month(revenue: DataFrame) -> DataFrame:
    """Rows and partner revenue per channel and calendar month (``yyyyMM``)."""
    return (revenue
            .groupBy("channel_id", day_key("date", "yyyyMM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col("estimated_partner_revenue").cast("double"))
                 .alias("estimated_partner_revenue")))


def activity_by_channel_month(activity: DataFrame) -> DataFrame:
    """Views, watch time, likes, comments and shares per channel and month (``yyyyMM``)."""
    return (activity
            .groupBy("channel_id", day_key("date", "yyyyMM").alias("month"))
            .agg(F.sum(F.col("views").cast("bigint")).alias("views"),
                 F.sum(F.col("watch_time_minutes").cast("double")).alias("watch_time_minutes"),
                 F.sum(F.col("likes").cast("bigint")).alias("likes"),
                 F.sum(F.col("comments").cast("bigint")).alias("comments"),
                 F.sum(F.col("shares").cast("bigint")).alias("shares")))


def net_subscribers_by_channel_day(activity: DataFrame) -> DataFrame:
    """Subscribers gained, lost and the net change per channel and day."""
    sums = (activity.groupBy("channel_id", "date")
            .agg(F.sum(F.col("subscribers_gained").cast("bigint")).alias("gained"),
                 F.sum(F.col("subscribers_lost").cast("bigint")).alias("lost")))
    return sums.withColumn("net", F.col("gained") - F.col("lost"))


def views_by_program_day(activity: DataFrame) -> DataFrame:
    """Daily views and distinct videos per program label (labelled rows only)."""
    return (activity.where(F.col("program_title").isNotNull())
            .groupBy("program_title", "date")
            .agg(F.sum(F.col("views").cast("bigint")).alias("views"),
                 F.count_distinct("video_id").alias("videos")))


DAILY_KEY = ("date", "channel_id", "video_id", "country_code")


def daily_video_country_report(activity: DataFrame, revenue: DataFrame) -> DataFrame:
    """Activity and revenue measures per (date, channel, video, country).

    The two feeds are stacked with NULL measures for the other side and
    grouped once: one shuffle instead of two aggregations and an outer join,
    and NULL keys match NULL keys, as grouping treats them as equal.  A measure
    is NULL where its feed has no row for the key.
    """
    nothing_long = F.lit(None).cast("bigint")
    nothing_double = F.lit(None).cast("double")
    left = activity.select(
        *DAILY_KEY,
        F.col("views").cast("bigint").alias("views"),
        F.col("likes").cast("bigint").alias("likes"),
        F.col("subscribers_gained").cast("bigint").alias("subscribers_gained"),
        F.col("watch_time_minutes").cast("double").alias("watch_time_minutes"),
        nothing_double.alias("estimated_partner_revenue"),
        nothing_double.alias("ad_impressions"))
    right = revenue.select(
        *DAILY_KEY,
        nothing_long.alias("views"), nothing_long.alias("likes"),
        nothing_long.alias("subscribers_gained"), nothing_double.alias("watch_time_minutes"),
        F.col("estimated_partner_revenue").cast("double").alias("estimated_partner_revenue"),
        F.col("ad_impressions").cast("double").alias("ad_impressions"))
    measures = ["views", "likes", "subscribers_gained", "watch_time_minutes",
                "estimated_partner_revenue", "ad_impressions"]
    return (left.unionByName(right).groupBy(*DAILY_KEY)
            .agg(*[F.sum(m).alias(m) for m in measures]))


def retitled_videos(revenue: DataFrame) -> DataFrame:
    """Videos reported under two or more distinct titles, with their date span."""
    return (revenue.groupBy("channel_id", "video_id")
            .agg(F.count_distinct("video_title").alias("titles"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .where(F.col("titles") >= 2))


def revenue_without_catalogue(revenue: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Revenue whose (channel, video) pair is missing from the catalogue.

    Unmatched rows are found with an anti join (a NULL id never matches), then
    aggregated; only the aggregated pairs are checked against the catalogue's
    distinct video ids to tell a known video under the wrong channel from an
    unknown one.
    """
    pairs = catalogue.select("channel_id", "video_id").where(
        F.col("channel_id").isNotNull() & F.col("video_id").isNotNull()).distinct()
    unmatched = (revenue.groupBy("channel_id", "video_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.col("estimated_partner_revenue").cast("double"))
                      .alias("estimated_partner_revenue"))
                 .join(pairs, ["channel_id", "video_id"], "left_anti"))
    known = (catalogue.select("video_id").where(F.col("video_id").isNotNull()).distinct()
             .withColumn("known_video", F.lit(True)))
    return (unmatched.join(known, "video_id", "left")
            .select("channel_id", "video_id", "rows", "estimated_partner_revenue",
                    F.coalesce(F.col("known_video"), F.lit(False)).alias("known_video")))


def labelled_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, tagged with the table's name."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def landing_inventory(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Landed files per feed and report day, with row counts and the span of row dates.

    A file's rows whose dates fall before its report day are late rows.
    """
    stacked = None
    for df in reports.values():
        part = df.select("source_file", "date")
        stacked = part if stacked is None else stacked.unionByName(part)
    grouped = (stacked.groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("date").isNull()).alias("null_date_rows"),
                    F.min("date").alias("min_date"), F.max("date").alias("max_date")))
    return grouped.select(
        "source_file",
        F.regexp_extract("source_file", r"^(.*)_[^_]*$", 1).alias("feed"),
        F.try_to_date(F.regexp_extract("source_file", r"_(\d{4}-\d{2}-\d{2})\.csv$", 1),
                      "yyyy-MM-dd").alias("report_day"),
        "rows", "null_date_rows", "min_date", "max_date")


def _canonical(df: DataFrame) -> list:
    """Columns with -0.0 folded into 0.0 and every NaN made one NaN, so equal values hash alike."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            c = (F.when(F.isnan(c), F.lit(float("nan")).cast(field.dataType))
                 .when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c))
        cols.append(c)
    return cols


def row_hashes(df: DataFrame) -> dict[str, Column]:
    """Two 64-bit hashes of a whole row, equal for equal rows (NULL = NULL, NaN = NaN, 0 = -0).

    Which columns are NULL is hashed too, as the hash functions skip NULL values.
    """
    values = [*_canonical(df), *[F.col(c).isNull() for c in df.columns]]
    return {"h1": F.xxhash64(*values), "h2": F.xxhash64(F.lit(1), *values)}


def repeated_rows(tables: Mapping[str, DataFrame], file_col: str = "source_file") -> DataFrame:
    """Per table and landed file: rows, and rows minus distinct rows (NULL = NULL, NaN = NaN).

    Every row is reduced to its table, file and two 64-bit hashes, and rows with
    the same ones count as equal; whole rows are never shuffled.
    """
    narrow = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), file_col,
                         *[h.alias(column) for column, h in row_hashes(df).items()])
        narrow = part if narrow is None else narrow.unionByName(part)
    return (narrow.groupBy("table_name", file_col, "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("table_name", file_col)
            .agg(F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows")))


def duplicate_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Landed files that repeat rows exactly (a file delivered twice), per report table."""
    return repeated_rows(reports).where(F.col("repeated_rows") > 0)


def late_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed and lateness: days between a row's date and the day its file landed for.

    Rows with a NULL date are left out.  Lateness 0 is on time; large values
    reveal reports delivered or corrected long after the day they describe.
    """
    stacked = None
    for df in reports.values():
        part = df.select("source_file", "date")
        stacked = part if stacked is None else stacked.unionByName(part)
    day = F.try_to_date(F.regexp_extract("source_file", r"_(\d{4}-\d{2}-\d{2})\.csv$", 1),
                        "yyyy-MM-dd")
    return (stacked.where(F.col("date").isNotNull())
            .select(F.regexp_extract("source_file", r"^(.*)_[^_]*$", 1).alias("feed"),
                    F.datediff(day, F.col("date")).alias("days_late"))
            .groupBy("feed", "days_late").agg(F.count(F.lit(1)).alias("rows")))


def ad_manager_performance(revenue: DataFrame) -> DataFrame:
    """Ad-manager impressions, clicks and revenue per channel and month, next to partner revenue.

    Only rows with a value in some ``admanager_`` column count.  ``ctr`` is clicks
    by impressions of the whole group, NULL without impressions.
    """
    carried = F.coalesce(*[F.col(c).cast("string") for c in revenue.columns if c.startswith("admanager_")])
    total = {"impressions": "admanager_total_impressions", "clicks": "admanager_total_clicks",
             "ad_manager_revenue": "admanager_total_cpm_cpc_revenue",
             "estimated_partner_revenue": "estimated_partner_revenue"}
    return (revenue.where(carried.isNotNull())
            .groupBy("channel_id", day_key("date", "yyyyMM").alias("month"))
            .agg(*[F.sum(F.col(c).cast("double")).alias(name) for name, c in total.items()])
            .select("channel_id", "month", "impressions", "clicks",
                    F.try_divide("clicks", "impressions").alias("ctr"),
                    "ad_manager_revenue", "estimated_partner_revenue"))


def tag_performance(catalogue: DataFrame, activity: DataFrame, revenue: DataFrame) -> DataFrame:
    """Videos, views and partner revenue per catalogue tag, tags without any report row included.

    A video is a channel and video id; its tags are the non-empty texts between
    the commas of ``video_tags``, each counted once.  A video's figures count in
    full for each of its tags.  Reports are summed per video before the join.
    """
    video = ["channel_id", "video_id"]
    tags = (catalogue.select(*video, F.explode(F.split("video_tags", ",")).alias("tag"))
            .where(F.col("tag") != "").distinct())
    views, earned = F.col("views").cast("bigint"), F.col("estimated_partner_revenue").cast("double")
    figures = (activity.select(*video, views.alias("views"), F.lit(None).cast("double").alias("revenue"))
               .unionByName(revenue.select(*video, F.lit(None).cast("bigint").alias("views"), earned.alias("revenue")))
               .groupBy(*video).agg(F.sum("views").alias("views"), F.sum("revenue").alias("revenue")))
    return (tags.join(figures, video, "left").groupBy("tag")
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"),
                 F.sum("revenue").alias("estimated_partner_revenue")))


def revenue_per_thousand_views(activity: DataFrame, revenue: DataFrame) -> DataFrame:
    """Views, partner revenue and revenue per thousand views per channel and month.

    Both feeds are stacked and grouped once on (channel, ``yyyyMM``); NULL keys
    form their own groups.  The rate is NULL without views.
    """
    month = day_key("date", "yyyyMM").alias("month")
    left = activity.select("channel_id", month, F.col("views").cast("bigint").alias("views"),
                           F.lit(None).cast("double").alias("revenue"))
    right = revenue.select("channel_id", month, F.lit(None).cast("bigint").alias("views"),
                           F.col("estimated_partner_revenue").cast("double").alias("revenue"))
    sums = (left.unionByName(right).groupBy("channel_id", "month")
            .agg(F.sum("views").alias("views"),
                 F.sum("revenue").alias("estimated_partner_revenue")))
    rate = F.when(F.col("views") > 0,
                  F.col("estimated_partner_revenue") * 1000.0 / F.col("views"))
    return sums.withColumn("revenue_per_thousand_views", rate)


def program_revenue_by_month(revenue: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Partner revenue and rows per content (program) code and name and month.

    Revenue rows join catalogue rows on channel and video (a video catalogued
    twice under one channel counts twice, as in the ranking); uncatalogued
    revenue is left out.  The catalogue side is projected to three columns, so
    adaptive execution can broadcast it once its size is known, and revenue is
    pre-aggregated per (channel, video, month) before the join.
    """
    facts = (revenue.groupBy("channel_id", "video_id", day_key("date", "yyyyMM").alias("month"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.col("estimated_partner_revenue").cast("double")).alias("revenue")))
    videos = catalogue.select("channel_id", "video_id", "cnts_cd", "cnts_nm")
    return (facts.join(videos, ["channel_id", "video_id"], "inner")
            .groupBy("cnts_cd", "cnts_nm", "month")
            .agg(F.sum("rows").alias("rows"),
                 F.sum("revenue").alias("estimated_partner_revenue")))


def channel_revenue_trend(revenue: DataFrame, days: int = 7) -> DataFrame:
    """Daily partner revenue per channel with its trailing ``days``-day total.

    Rows are first summed per channel and day (partial aggregation absorbs a
    hot channel), then a window per channel adds the total over the ``days``
    calendar days ending that day; days without revenue rows are not filled.
    Rows with a NULL date are left out.
    """
    daily = (revenue.where(F.col("date").isNotNull())
             .groupBy("channel_id", "date")
             .agg(F.sum(F.col("estimated_partner_revenue").cast("double")).alias("revenue")))
    trailing = (Window.partitionBy("channel_id").orderBy(F.unix_date("date"))
                .rangeBetween(-(days - 1), 0))
    return daily.withColumn(f"revenue_{days}d", F.sum("revenue").over(trailing))


def revenue_restatement(revenue: DataFrame) -> DataFrame:
    """Per report date: revenue and rows delivered on time versus in later (late) files.

    A row is on time when the day in its file name is not after its date, and
    late otherwise; ``late_share`` is the late part of the day's revenue (NULL
    when the day's total is 0 or unknown).  Rows with a NULL date are left out.
    """
    file_day = F.try_to_date(F.regexp_extract("source_file", r"_(\d{4}-\d{2}-\d{2})\.csv$", 1),
                             "yyyy-MM-dd")
    late = F.coalesce(file_day > F.col("date"), F.lit(False))
    amount = F.col("estimated_partner_revenue").cast("double")
    sums = (revenue.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"),
                 F.sum(F.when(~late, amount)).alias("on_time_revenue"),
                 F.sum(F.when(late, amount)).alias("late_revenue")))
    total = F.coalesce(F.col("on_time_revenue"), F.lit(0.0)) + \
        F.coalesce(F.col("late_revenue"), F.lit(0.0))
    return sums.withColumn(
        "late_share", F.when(total != 0, F.coalesce(F.col("late_revenue"), F.lit(0.0)) / total))


def channel_country_mix(activity: DataFrame) -> DataFrame:
    """Each country's views and watch time per channel and month, and its share of them.

    Sums per (channel, month, country) come first; the shares divide by the
    channel-month total through a window over those sums, so a window
    partition holds one row per country, however many rows the channel has.
    Shares are NULL when the channel-month total is 0 or unknown.
    """
    sums = (activity.groupBy("channel_id", day_key("date", "yyyyMM").alias("month"),
                             "country_code")
            .agg(F.sum(F.col("views").cast("bigint")).alias("views"),
                 F.sum(F.col("watch_time_minutes").cast("double")).alias("watch_time_minutes")))
    group = Window.partitionBy("channel_id", "month")
    views_total = F.sum("views").over(group)
    watch_total = F.sum("watch_time_minutes").over(group)
    return sums.select(
        "channel_id", "month", "country_code", "views", "watch_time_minutes",
        F.when(views_total != 0, F.col("views") / views_total).alias("views_share"),
        F.when(watch_total != 0, F.col("watch_time_minutes") / watch_total)
        .alias("watch_time_share"))


def subscriber_churn_by_video(activity: DataFrame, top: int = 10) -> DataFrame:
    """Per channel and month, the ``top`` videos with the largest net subscriber loss.

    Gains and losses are summed per video first; videos are then ranked inside
    each (channel, month) by net change, most negative first, ties by video id.
    Only videos that lost more subscribers than they gained are listed.  The
    window partitions hold one row per video of a channel-month, bounded by
    the catalogue, not by the number of report rows.
    """
    per_video = (activity.where(F.col("video_id").isNotNull())
                 .groupBy("channel_id", day_key("date", "yyyyMM").alias("month"), "video_id")
                 .agg(F.sum(F.col("subscribers_gained").cast("bigint")).alias("gained"),
                      F.sum(F.col("subscribers_lost").cast("bigint")).alias("lost"),
                      F.sum(F.col("views").cast("bigint")).alias("views"))
                 .withColumn("net", F.coalesce(F.col("gained"), F.lit(0))
                             - F.coalesce(F.col("lost"), F.lit(0)))
                 .where(F.col("net") < 0))
    order = Window.partitionBy("channel_id", "month").orderBy(F.col("net").asc(),
                                                              F.col("video_id").asc())
    return (per_video.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("channel_id", "month", "rank", "video_id", "gained", "lost", "net", "views"))


# ---------------------------------------------------------------- jobs over a tables folder

def revenue_by_video_job(spark: SparkSession, tables_dir: str, channel: str = RANKING_CHANNEL,
                         content_code: str = RANKING_CONTENT_CODE, date_from: dt.date | str = RANKING_FROM,
                         date_to: dt.date | str = RANKING_TO) -> DataFrame:
    """Revenue ranking: export as JSON, keep a table, return the exported rows.

    The ranking runs once, into the export; the table and the rows returned are
    the export read back, so the revenue table is not scanned twice.
    """
    ranking = revenue_by_video(T.read_table(spark, tables_dir, T.REVENUE),
                               T.read_table(spark, tables_dir, T.CATALOGUE),
                               channel, content_code, date_from, date_to)
    out = fresh_folder(spark, "revenue_by_video")
    publish_ranking(ranking, f"{out}/json", "revenue_by_video", f"{out}/table")
    return read_ranking_json(spark, f"{out}/json").orderBy(
        F.desc_nulls_last("estimated_partner_revenue"), F.asc_nulls_first("video_id"),
        F.asc_nulls_first("video_title"))


def revenue_by_channel_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and rows per channel and month, for channel-level revenue tracking."""
    return revenue_by_channel_month(T.read_table(spark, tables_dir, T.REVENUE))


def activity_by_channel_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, watch time, likes, comments and shares per channel and month."""
    return activity_by_channel_month(T.read_table(spark, tables_dir, T.ACTIVITY))


def net_subscribers_by_channel_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers gained, lost and net per channel and day."""
    return net_subscribers_by_channel_day(T.read_table(spark, tables_dir, T.ACTIVITY))


def views_by_program_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views and distinct videos per program label."""
    return views_by_program_day(T.read_table(spark, tables_dir, T.ACTIVITY))


def daily_video_country_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily per-video, per-country activity and revenue table that modelling reads."""
    return daily_video_country_report(T.read_table(spark, tables_dir, T.ACTIVITY),
                                      T.read_table(spark, tables_dir, T.REVENUE))


def retitled_videos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos reported under several titles, which split the revenue ranking."""
    return retitled_videos(T.read_table(spark, tables_dir, T.REVENUE))


def revenue_without_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue whose channel and video pair the catalogue lacks, per pair."""
    return revenue_without_catalogue(T.read_table(spark, tables_dir, T.REVENUE),
                                     T.read_table(spark, tables_dir, T.CATALOGUE))


def labelled_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per input table, to check loads against their sources."""
    return labelled_row_counts({name: T.read_table(spark, tables_dir, name)
                                for name in T.INPUT_TABLES})


def _reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: T.read_table(spark, tables_dir, name)
            for name in (T.ACTIVITY, T.REVENUE, T.DEMOGRAPHICS)}


def landing_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed report files per feed and day, with row counts and date spans."""
    return landing_inventory(_reports(spark, tables_dir))


def program_revenue_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per content code, content name and month, through the catalogue."""
    return program_revenue_by_month(T.read_table(spark, tables_dir, T.REVENUE),
                                    T.read_table(spark, tables_dir, T.CATALOGUE))


def channel_revenue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per channel with its trailing seven-day total."""
    return channel_revenue_trend(T.read_table(spark, tables_dir, T.REVENUE))


def revenue_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, revenue delivered on time versus in late files."""
    return revenue_restatement(T.read_table(spark, tables_dir, T.REVENUE))


def channel_country_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country shares of each channel's monthly views and watch time."""
    return channel_country_mix(T.read_table(spark, tables_dir, T.ACTIVITY))


def subscriber_churn_by_video_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos losing the most subscribers per channel and month."""
    return subscriber_churn_by_video(T.read_table(spark, tables_dir, T.ACTIVITY), 10)


def late_report_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed by how many days after their date their file arrived."""
    return late_report_rows(_reports(spark, tables_dir))


def revenue_per_thousand_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, revenue and revenue per thousand views per channel and month."""
    return revenue_per_thousand_views(T.read_table(spark, tables_dir, T.ACTIVITY),
                                      T.read_table(spark, tables_dir, T.REVENUE))


def ad_manager_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-manager figures per channel and month, next to the partner revenue of the same rows."""
    return ad_manager_performance(T.read_table(spark, tables_dir, T.REVENUE))


def tag_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos, views and partner revenue per catalogue tag."""
    return tag_performance(T.read_table(spark, tables_dir, T.CATALOGUE), T.read_table(spark, tables_dir, T.ACTIVITY),
                           T.read_table(spark, tables_dir, T.REVENUE))


def duplicate_report_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat rows exactly, per report table."""
    return duplicate_report_rows(_reports(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a job's result over the stored tables registered as
# views under their table names; tests compare the Spark job against it.

REVENUE_BY_VIDEO_SQL = f"""
SELECT r.video_id, r.video_title, r.channel_id, v.cnts_cd,
       sum(CAST(r.estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue
FROM revenue_report r JOIN video_catalog v
  ON r.channel_id = v.channel_id AND r.video_id = v.video_id
WHERE r.date BETWEEN DATE '{RANKING_FROM}' AND DATE '{RANKING_TO}'
  AND r.channel_id = '{RANKING_CHANNEL}' AND v.cnts_cd = '{RANKING_CONTENT_CODE}'
GROUP BY ALL
"""

REVENUE_BY_CHANNEL_MONTH_SQL = """
SELECT channel_id, strftime(date, '%Y%m') AS month, count(*) AS rows,
       sum(CAST(estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue
FROM revenue_report GROUP BY ALL
"""

ACTIVITY_BY_CHANNEL_MONTH_SQL = """
SELECT channel_id, strftime(date, '%Y%m') AS month, sum(views)::BIGINT AS views,
       sum(watch_time_minutes) AS watch_time_minutes, sum(likes)::BIGINT AS likes,
       sum(comments)::BIGINT AS comments, sum(shares)::BIGINT AS shares
FROM activity_report GROUP BY ALL
"""

NET_SUBSCRIBERS_BY_CHANNEL_DAY_SQL = """
SELECT channel_id, date, sum(subscribers_gained)::BIGINT AS gained,
       sum(subscribers_lost)::BIGINT AS lost,
       (sum(subscribers_gained) - sum(subscribers_lost))::BIGINT AS net
FROM activity_report GROUP BY ALL
"""

VIEWS_BY_PROGRAM_DAY_SQL = """
SELECT program_title, date, sum(views)::BIGINT AS views, count(DISTINCT video_id) AS videos
FROM activity_report WHERE program_title IS NOT NULL GROUP BY ALL
"""

DAILY_VIDEO_COUNTRY_REPORT_SQL = """
WITH a AS (
  SELECT date, channel_id, video_id, country_code, sum(views)::BIGINT AS views,
         sum(likes)::BIGINT AS likes, sum(subscribers_gained)::BIGINT AS subscribers_gained,
         sum(watch_time_minutes) AS watch_time_minutes
  FROM activity_report GROUP BY ALL),
r AS (
  SELECT date, channel_id, video_id, country_code,
         sum(CAST(estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue,
         sum(CAST(ad_impressions AS DOUBLE)) AS ad_impressions
  FROM revenue_report GROUP BY ALL)
SELECT coalesce(a.date, r.date) AS date, coalesce(a.channel_id, r.channel_id) AS channel_id,
       coalesce(a.video_id, r.video_id) AS video_id,
       coalesce(a.country_code, r.country_code) AS country_code,
       a.views, a.likes, a.subscribers_gained, a.watch_time_minutes,
       r.estimated_partner_revenue, r.ad_impressions
FROM a FULL OUTER JOIN r
  ON a.date IS NOT DISTINCT FROM r.date AND a.channel_id IS NOT DISTINCT FROM r.channel_id
 AND a.video_id IS NOT DISTINCT FROM r.video_id
 AND a.country_code IS NOT DISTINCT FROM r.country_code
"""

RETITLED_VIDEOS_SQL = """
SELECT channel_id, video_id, count(DISTINCT video_title) AS titles,
       min(date) AS first_date, max(date) AS last_date
FROM revenue_report GROUP BY ALL HAVING count(DISTINCT video_title) >= 2
"""

REVENUE_WITHOUT_CATALOGUE_SQL = """
SELECT r.channel_id, r.video_id, count(*) AS rows,
       sum(CAST(r.estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue,
       coalesce(r.video_id IN (SELECT video_id FROM video_catalog WHERE video_id IS NOT NULL),
                false) AS known_video
FROM revenue_report r
WHERE NOT EXISTS (SELECT 1 FROM video_catalog v
                  WHERE v.channel_id = r.channel_id AND v.video_id = r.video_id)
GROUP BY r.channel_id, r.video_id
"""

LABELLED_ROW_COUNTS_SQL = """
SELECT 'video_catalog' AS table_name, count(*) AS rows FROM video_catalog
UNION ALL SELECT 'catalog_snapshots', count(*) FROM catalog_snapshots
UNION ALL SELECT 'activity_report', count(*) FROM activity_report
UNION ALL SELECT 'revenue_report', count(*) FROM revenue_report
UNION ALL SELECT 'demographics_report', count(*) FROM demographics_report
UNION ALL SELECT 'demographics_changes', count(*) FROM demographics_changes
"""

LANDING_INVENTORY_SQL = """
WITH f AS (
  SELECT source_file, date FROM activity_report
  UNION ALL SELECT source_file, date FROM revenue_report
  UNION ALL SELECT source_file, date FROM demographics_report)
SELECT source_file, regexp_extract(source_file, '^(.*)_[^_]*$', 1) AS feed,
       CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE) AS report_day,
       count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_date_rows,
       min(date) AS min_date, max(date) AS max_date
FROM f GROUP BY source_file
"""

DUPLICATE_REPORT_ROWS_SQL = """
WITH d AS (
  SELECT 'activity_report' AS table_name, source_file, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_report x
                                           WHERE x.source_file = a.source_file)) AS repeated_rows
  FROM activity_report a GROUP BY source_file
  UNION ALL
  SELECT 'revenue_report', source_file, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM revenue_report x
                                           WHERE x.source_file = a.source_file))
  FROM revenue_report a GROUP BY source_file
  UNION ALL
  SELECT 'demographics_report', source_file, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics_report x
                                           WHERE x.source_file = a.source_file))
  FROM demographics_report a GROUP BY source_file)
SELECT * FROM d WHERE repeated_rows > 0
"""

LATE_REPORT_ROWS_SQL = """
WITH f AS (
  SELECT source_file, date FROM activity_report
  UNION ALL SELECT source_file, date FROM revenue_report
  UNION ALL SELECT source_file, date FROM demographics_report)
SELECT regexp_extract(source_file, '^(.*)_[^_]*$', 1) AS feed,
       datediff('day', date,
                CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE))
         AS days_late,
       count(*) AS rows
FROM f WHERE date IS NOT NULL GROUP BY ALL
"""

REVENUE_PER_THOUSAND_VIEWS_SQL = """
WITH a AS (SELECT channel_id, strftime(date, '%Y%m') AS month, sum(views)::BIGINT AS views
           FROM activity_report GROUP BY ALL),
r AS (SELECT channel_id, strftime(date, '%Y%m') AS month,
             sum(CAST(estimated_partner_revenue AS DOUBLE)) AS revenue
      FROM revenue_report GROUP BY ALL)
SELECT coalesce(a.channel_id, r.channel_id) AS channel_id, coalesce(a.month, r.month) AS month,
       a.views, r.revenue AS estimated_partner_revenue,
       CASE WHEN a.views > 0 THEN r.revenue * 1000.0 / a.views END AS revenue_per_thousand_views
FROM a FULL OUTER JOIN r
  ON a.channel_id IS NOT DISTINCT FROM r.channel_id AND a.month IS NOT DISTINCT FROM r.month
"""

PROGRAM_REVENUE_BY_MONTH_SQL = """
SELECT v.cnts_cd, v.cnts_nm, strftime(r.date, '%Y%m') AS month, count(*) AS rows,
       sum(CAST(r.estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue
FROM revenue_report r JOIN video_catalog v
  ON r.channel_id = v.channel_id AND r.video_id = v.video_id
GROUP BY ALL
"""

CHANNEL_REVENUE_TREND_SQL = """
WITH d AS (
  SELECT channel_id, date, sum(CAST(estimated_partner_revenue AS DOUBLE)) AS revenue
  FROM revenue_report WHERE date IS NOT NULL GROUP BY ALL)
SELECT channel_id, date, revenue,
       sum(revenue) OVER (PARTITION BY channel_id ORDER BY date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
"""

REVENUE_RESTATEMENT_SQL = """
WITH r AS (
  SELECT date, CAST(estimated_partner_revenue AS DOUBLE) AS amount,
         coalesce(CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1) AS DATE)
                  > date, false) AS late
  FROM revenue_report WHERE date IS NOT NULL),
s AS (
  SELECT date, count(*) FILTER (WHERE NOT late) AS on_time_rows,
         count(*) FILTER (WHERE late) AS late_rows,
         sum(amount) FILTER (WHERE NOT late) AS on_time_revenue,
         sum(amount) FILTER (WHERE late) AS late_revenue
  FROM r GROUP BY date)
SELECT *, CASE WHEN coalesce(on_time_revenue, 0) + coalesce(late_revenue, 0) <> 0
               THEN coalesce(late_revenue, 0)
                    / (coalesce(on_time_revenue, 0) + coalesce(late_revenue, 0)) END AS late_share
FROM s
"""

CHANNEL_COUNTRY_MIX_SQL = """
WITH s AS (
  SELECT channel_id, strftime(date, '%Y%m') AS month, country_code,
         sum(views)::BIGINT AS views, sum(watch_time_minutes) AS watch_time_minutes
  FROM activity_report GROUP BY ALL)
SELECT *,
       CASE WHEN sum(views) OVER w <> 0 THEN views / sum(views) OVER w END AS views_share,
       CASE WHEN sum(watch_time_minutes) OVER w <> 0
            THEN watch_time_minutes / sum(watch_time_minutes) OVER w END AS watch_time_share
FROM s WINDOW w AS (PARTITION BY channel_id, month)
"""

SUBSCRIBER_CHURN_BY_VIDEO_SQL = """
WITH v AS (
  SELECT channel_id, strftime(date, '%Y%m') AS month, video_id,
         sum(subscribers_gained)::BIGINT AS gained, sum(subscribers_lost)::BIGINT AS lost,
         sum(views)::BIGINT AS views
  FROM activity_report WHERE video_id IS NOT NULL GROUP BY ALL),
n AS (SELECT *, coalesce(gained, 0) - coalesce(lost, 0) AS net FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id, month ORDER BY net, video_id) AS rank
      FROM n WHERE net < 0)
SELECT channel_id, month, rank, video_id, gained, lost, net, views FROM r WHERE rank <= 10
"""

_AD_MANAGER_ROW = " OR ".join(
    f"{c} IS NOT NULL" for c in schemas.REVENUE.fieldNames() if c.startswith("admanager_"))

AD_MANAGER_PERFORMANCE_SQL = f"""
SELECT channel_id, strftime(date, '%Y%m') AS month,
       sum(CAST(admanager_total_impressions AS DOUBLE)) AS impressions,
       sum(CAST(admanager_total_clicks AS DOUBLE)) AS clicks,
       sum(CAST(admanager_total_clicks AS DOUBLE))
         / nullif(sum(CAST(admanager_total_impressions AS DOUBLE)), 0) AS ctr,
       sum(CAST(admanager_total_cpm_cpc_revenue AS DOUBLE)) AS ad_manager_revenue,
       sum(CAST(estimated_partner_revenue AS DOUBLE)) AS estimated_partner_revenue
FROM revenue_report WHERE {_AD_MANAGER_ROW}
GROUP BY ALL
"""

TAG_PERFORMANCE_SQL = """
WITH t AS (
  SELECT DISTINCT channel_id, video_id, tag
  FROM (SELECT channel_id, video_id, unnest(string_split(video_tags, ',')) AS tag FROM video_catalog)
  WHERE tag <> ''),
a AS (SELECT channel_id, video_id, sum(views) AS views FROM activity_report GROUP BY ALL),
r AS (SELECT channel_id, video_id, sum(CAST(estimated_partner_revenue AS DOUBLE)) AS revenue
      FROM revenue_report GROUP BY ALL)
SELECT tag, count(*) AS videos, sum(views)::BIGINT AS views, sum(revenue) AS estimated_partner_revenue
FROM t LEFT JOIN a USING (channel_id, video_id) LEFT JOIN r USING (channel_id, video_id)
GROUP BY tag
"""
