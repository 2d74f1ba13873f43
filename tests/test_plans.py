"""Physical plans: filters reach the scan, month partitions are pruned, top-K is broadcast."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from clipledger.functions.dates import month_number
from clipledger.operators.profiling import top_k_rows
from clipledger.plans.reports import revenue_by_video
from clipledger.sources import tables as T


def plan_of(df) -> str:
    """The formatted physical plan, with each scan's full pushed filters and schema."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_revenue_ranking_pushes_date_and_channel_bounds(spark, sf001):
    df = revenue_by_video(T.read_table(spark, sf001, T.REVENUE),
                          T.read_table(spark, sf001, T.CATALOGUE),
                          "UCx", "Kx", dt.date(2023, 9, 1), dt.date(2023, 9, 2))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(date,2023-09-01)" in plan
    assert "LessThanOrEqual(date,2023-09-02)" in plan
    assert "EqualTo(channel_id,UCx)" in plan and "EqualTo(cnts_cd,Kx)" in plan
    # Only the five needed revenue columns are read.
    assert "ReadSchema: struct<date:date,channel_id:string,video_id:string," \
           "estimated_partner_revenue:float,video_title:string>" in plan


def test_revenue_ranking_prunes_month_partitions(spark, sf001, scratch):
    revenue = T.read_table(spark, sf001, T.REVENUE).withColumn("month", month_number("date"))
    revenue.write.partitionBy("month").parquet(f"{scratch}/revenue")
    stored = spark.read.parquet(f"{scratch}/revenue")
    df = revenue_by_video(stored, T.read_table(spark, sf001, T.CATALOGUE), "UCx", "Kx",
                          dt.date(2023, 9, 28), dt.date(2023, 10, 2), derived_keys=["month"])
    plan = plan_of(df)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("month" in line and "IN (9,10)" in line.replace(", ", ",") for line in filters)


def test_top_k_rows_broadcasts_only_the_chosen_labels(spark, sf001):
    df = top_k_rows(T.read_table(spark, sf001, T.ACTIVITY), 200)
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "Arguments: 200," in plan
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_revenue_ranking_golden_case(spark):
    revenue = spark.createDataFrame([
        (dt.date(2023, 9, 1), "UC1", "v1", "first title", 1.5),
        (dt.date(2023, 9, 2), "UC1", "v1", "second title", 2.0),   # retitled
        (dt.date(2023, 9, 2), "UC1", "v1", "second title", 2.0),   # repeated row
        (dt.date(2023, 9, 3), "UC1", "v1", "first title", 100.0),  # outside the range
        (dt.date(2023, 9, 1), "UC1", "v9", "uncatalogued", 50.0),
        (dt.date(2023, 9, 1), "UC2", "v1", "other channel", 70.0),
        (None, "UC1", "v1", "first title", 30.0),
        (dt.date(2023, 9, 1), "UC1", "v2", None, None),
    ], "date date, channel_id string, video_id string, video_title string, "
       "estimated_partner_revenue float")
    catalogue = spark.createDataFrame([
        ("v1", "UC1", "K1", "name", None, None, None),
        ("v2", "UC1", "K1", "name", None, None, None),
        ("v1", "UC2", "K1", "name", None, None, None),
        ("v3", "UC1", "K2", "name", None, None, None),
    ], "video_id string, channel_id string, cnts_cd string, cnts_nm string, "
       "regi_date date, updt_date date, video_tags string")
    got = [tuple(r) for r in revenue_by_video(revenue, catalogue, "UC1", "K1",
                                              dt.date(2023, 9, 1), dt.date(2023, 9, 2)).collect()]
    assert got == [("v1", "second title", "UC1", "K1", 4.0),
                   ("v1", "first title", "UC1", "K1", 1.5),
                   ("v2", None, "UC1", "K1", None)]


def test_revenue_ranking_prunes_year_month_text_partitions(spark, sf001, scratch):
    from clipledger.functions.dates import day_key
    revenue = T.read_table(spark, sf001, T.REVENUE).withColumn("partition_dt",
                                                               day_key("date", "yyyyMM"))
    revenue.write.partitionBy("partition_dt").parquet(f"{scratch}/revenue")
    stored = spark.read.schema(revenue.schema).parquet(f"{scratch}/revenue")
    df = revenue_by_video(stored, T.read_table(spark, sf001, T.CATALOGUE), "UCx", "Kx",
                          dt.date(2023, 9, 28), dt.date(2023, 10, 2), derived_keys=["partition_dt"])
    filters = [line for line in plan_of(df).splitlines() if line.startswith("PartitionFilters")]
    assert any("partition_dt" in line and "202309" in line and "202310" in line
               for line in filters)
    assert df.collect() == []


def test_date_range_ignores_a_month_that_disagrees_with_the_date(spark):
    from clipledger.plans.reports import date_range_filter
    rows = [(dt.date(2023, 10, 5), 10), (dt.date(2023, 10, 6), 9), (dt.date(2023, 9, 30), 10)]
    table = spark.createDataFrame(rows, "date date, month int")
    found = table.where(date_range_filter("2023-10-01", "2023-10-31")).collect()
    assert sorted(r["month"] for r in found) == [9, 10]
