"""Reports against rows worked out by hand, for the rules that the stored tables hardly touch."""

from __future__ import annotations

import datetime as dt

from clipledger import schemas
from clipledger.plans import audience, reports
from tests.compare import normalise

SEP_1, SEP_2, SEP_3, SEP_9 = (dt.date(2023, 9, day) for day in (1, 2, 3, 9))
OCT_1 = dt.date(2023, 10, 1)
FIRST, SECOND, THIRD = (dt.datetime(2023, 11, day, 5, tzinfo=dt.timezone.utc) for day in (1, 2, 2))
LATER = dt.datetime(2023, 11, 2, 9, tzinfo=dt.timezone.utc)


def _same(df, wanted):
    assert normalise(df.collect()) == normalise(wanted)


def _revenue(spark, rows):
    """Rows of (date, channel, video, revenue)."""
    return spark.createDataFrame(rows, "date date, channel_id string, video_id string, estimated_partner_revenue float")


def _snapshots(spark, rows):
    """Rows of (day, landed, video, name, update day); the other attributes are all alike."""
    names = ["snapshot_day", "landed_at", *schemas.VIDEO.fieldNames()]
    full = [(day, landed, video, "c", "K", name, "2023-01-01", updated, None) for day, landed, video, name, updated in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} {'timestamp' if n == 'landed_at' else 'string'}" for n in names))


def test_daily_report_matches_null_keys_and_keeps_one_sided_ones(spark):
    key = "date date, channel_id string, video_id string, country_code string"
    activity = spark.createDataFrame(
        [(SEP_1, "c", "v", None, 5, 1, 1, 2.0), (SEP_1, "c", "v", None, 6, None, 0, 3.0), (SEP_2, "c", "v", "KR", 1, 1, 1, 1.0)],
        f"{key}, views int, likes int, subscribers_gained int, watch_time_minutes double")
    revenue = spark.createDataFrame(
        [(SEP_1, "c", "v", None, 0.5, 10.0), (SEP_3, "c", "v", "KR", 0.25, None)],
        f"{key}, estimated_partner_revenue float, ad_impressions float")
    _same(reports.daily_video_country_report(activity, revenue),
          [(SEP_1, "c", "v", None, 11, 1, 1, 5.0, 0.5, 10.0), (SEP_2, "c", "v", "KR", 1, 1, 1, 1.0, None, None),
           (SEP_3, "c", "v", "KR", None, None, None, None, 0.25, None)])


def test_retitled_videos_count_known_titles_only(spark):
    rows = [(SEP_2, "c", "v", "one"), (SEP_1, "c", "v", None), (SEP_3, "c", "v", "two"), (SEP_3, "c", "v", "two"),
            (SEP_1, "c", "w", "one"), (SEP_2, "c", "w", None), (SEP_1, "d", "v", "three")]
    _same(reports.retitled_videos(spark.createDataFrame(
        rows, "date date, channel_id string, video_id string, video_title string")), [("c", "v", 2, SEP_1, SEP_3)])


def test_uncatalogued_revenue_tells_known_videos_apart(spark):
    revenue = _revenue(spark, [(SEP_1, "c", "v", 1.0), (SEP_1, "d", "v", 2.0), (SEP_2, "d", "v", 0.5), (SEP_1, "c", "x", None),
                               (SEP_1, None, "v", 4.0), (SEP_1, "c", None, 8.0)])
    videos = spark.createDataFrame([("c", "v"), ("c", "v"), (None, "y"), ("c", None)], "channel_id string, video_id string")
    _same(reports.revenue_without_catalogue(revenue, videos),
          [("d", "v", 2, 2.5, True), ("c", "x", 1, None, False), (None, "v", 1, 4.0, True), ("c", None, 1, 8.0, False)])


def test_program_revenue_counts_once_per_catalogue_row(spark):
    revenue = _revenue(spark, [(SEP_1, "c", "v", 1.0), (SEP_2, "c", "v", 2.0), (OCT_1, "c", "v", 4.0), (SEP_1, "d", "v", 8.0)])
    videos = spark.createDataFrame([("c", "v", "K1", "n"), ("c", "v", "K1", "n"), ("c", "v", "K2", None)],
                                   "channel_id string, video_id string, cnts_cd string, cnts_nm string")
    _same(reports.program_revenue_by_month(revenue, videos),
          [("K1", "n", "202309", 4, 6.0), ("K1", "n", "202310", 2, 8.0), ("K2", None, "202309", 2, 3.0), ("K2", None, "202310", 1, 4.0)])


def test_revenue_trend_spans_calendar_days(spark):
    rows = [(SEP_1, "c", "v", 1.0), (SEP_3, "c", "v", 2.0), (SEP_3, "c", "w", 4.0), (SEP_9, "c", "v", 8.0), (None, "c", "v", 16.0),
            (SEP_3, "d", "v", 32.0)]
    _same(reports.channel_revenue_trend(_revenue(spark, rows)),
          [("c", SEP_1, 1.0, 1.0), ("c", SEP_3, 6.0, 7.0), ("c", SEP_9, 8.0, 14.0), ("d", SEP_3, 32.0, 32.0)])


def test_lateness_is_the_file_day_less_the_row_day(spark):
    rows = [("partner_feed_2023-09-03.csv", SEP_3), ("partner_feed_2023-09-03.csv", SEP_1), ("partner_feed_2023-09-09.csv", None),
            ("partner_feed_2023-09-01.csv", SEP_2)]
    table = spark.createDataFrame(rows, "source_file string, date date")
    _same(reports.late_report_rows({"a": table, "b": table.limit(0)}),
          [("partner_feed", 0, 1), ("partner_feed", 2, 1), ("partner_feed", -1, 1)])


def test_restated_revenue_separates_late_files(spark):
    rows = [("f_2023-09-01.csv", SEP_1, 3.0), ("f_2023-09-02.csv", SEP_1, 1.0), ("unnamed", SEP_1, None),
            ("f_2023-09-03.csv", SEP_2, None), ("f_2023-09-03.csv", None, 5.0)]
    _same(reports.revenue_restatement(spark.createDataFrame(
        rows, "source_file string, date date, estimated_partner_revenue float")),
        [(SEP_1, 2, 1, 3.0, 1.0, 0.25), (SEP_2, 0, 1, None, None, None)])


def test_restated_audience_shows_what_late_files_changed(spark):
    rows = [("f_2023-09-01.csv", SEP_1, "18-24", "f", 10.0), ("f_2023-09-02.csv", SEP_1, "18-24", "f", 20.0),
            ("f_2023-09-02.csv", SEP_1, "18-24", None, 5.0), ("f_2023-09-02.csv", None, "18-24", "f", 99.0)]
    _same(audience.audience_restatement(spark.createDataFrame(
        rows, "source_file string, date date, age_group string, gender string, views_percentage double")),
        [(SEP_1, "18-24", "f", 1, 1, 10.0, 15.0, 5.0), (SEP_1, "18-24", None, 0, 1, None, 5.0, None)])


def test_country_shares_are_of_the_channel_month(spark):
    rows = [(SEP_1, "c", "KR", 3, 0.0), (SEP_2, "c", "KR", 3, 0.0), (SEP_2, "c", None, 2, 0.0), (OCT_1, "c", "KR", 7, 1.0)]
    _same(reports.channel_country_mix(spark.createDataFrame(
        rows, "date date, channel_id string, country_code string, views int, watch_time_minutes double")),
        [("c", "202309", "KR", 6, 0.0, 0.75, None), ("c", "202309", None, 2, 0.0, 0.25, None), ("c", "202310", "KR", 7, 1.0, 1.0, 1.0)])


def test_churn_lists_the_largest_losses_first(spark):
    rows = [(SEP_1, "c", "b", 0, 5, 1), (SEP_2, "c", "b", 2, None, 1), (SEP_1, "c", "a", None, 3, 1), (SEP_1, "c", "worst", 0, 9, 1),
            (SEP_1, "c", "even", 4, 4, 1), (SEP_1, "c", None, 0, 50, 1), (OCT_1, "c", "even", 0, 1, 1)]
    activity = spark.createDataFrame(
        rows, "date date, channel_id string, video_id string, subscribers_gained int, subscribers_lost int, views int")
    _same(reports.subscriber_churn_by_video(activity, top=2),
          [("c", "202309", 1, "worst", 0, 9, -9, 1), ("c", "202309", 2, "a", None, 3, -3, 1), ("c", "202310", 1, "even", 0, 1, -1, 1)])
