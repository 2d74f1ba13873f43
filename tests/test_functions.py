"""Date keys, lenient date reading and type conforming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clipledger.functions.conform import conform
from clipledger.functions.dates import (business_day_key, day_key, lenient_date, month_number,
                                        unparsed_date_counts, utc_midnight, utc_timestamp_text)
from clipledger.schemas import struct


def test_business_day_key_shifts_zone_before_subtracting(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 14, 59, 59),), (dt.datetime(2024, 3, 10, 15, 0, 0),)],
        "ts timestamp")
    seoul = [r[0] for r in df.select(business_day_key("ts", "Asia/Seoul", 1)).collect()]
    utc = [r[0] for r in df.select(business_day_key("ts", "UTC", 1)).collect()]
    assert seoul == ["20240309", "20240310"]
    assert utc == ["20240309", "20240309"]


def test_lenient_date_reads_three_patterns_and_counts_failures(spark):
    texts = ["2024-03-05", "20240305", "2024-03-05 16:02:03", "junk", "", None, "2023-02-30",
             "0000-00-00", "2024-03-05 ", "N/A", "2024-3-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    day = dt.date(2024, 3, 5)
    assert got == [day, day, day] + [None] * 8
    counts = unparsed_date_counts(df, ["t"]).first()
    # junk, impossible day, zero date, trailing space, N/A, single-digit month
    assert counts["t_unparsed"] == 6


def test_day_keys_and_month_number(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 7),), (None,)], "d date")
    rows = df.select(day_key("d", "yyyyMM"), day_key("d", "yyyyMMdd"), day_key("d", "MM"),
                     day_key("d", "yyyy-MM-dd"), month_number("d")).collect()
    assert tuple(rows[0]) == ("202309", "20230907", "09", "2023-09-07", 9)
    assert tuple(rows[1]) == (None, None, None, None, None)


def test_utc_timestamp_text_and_midnight(spark):
    df = spark.createDataFrame([("2023-10-05T12:34:56.789+0000", dt.date(2023, 10, 5)),
                                ("not a time", None)], "t string, d date")
    rows = df.select(utc_timestamp_text("t").alias("ts"), utc_midnight(F.col("d")).alias("m"),
                     F.unix_timestamp(utc_midnight(F.col("d"))).alias("epoch")).collect()
    assert rows[0]["ts"] == dt.datetime(2023, 10, 5, 12, 34, 56, 789000)
    assert rows[0]["epoch"] == int(dt.datetime(2023, 10, 5, tzinfo=dt.timezone.utc).timestamp())
    assert rows[1]["ts"] is None and rows[1]["m"] is None


def test_conform_casts_by_name_and_fills_missing(spark):
    df = spark.createDataFrame([("7", "x", 1.5)], "B string, extra string, c double")
    out = conform(df, struct("a STRING, b INT, c DOUBLE"))
    assert out.dtypes == [("a", "string"), ("b", "int"), ("c", "double")]
    assert tuple(out.first()) == (None, 7, 1.5)


def test_lenient_date_rejects_signed_years(spark):
    from clipledger.functions.dates import lenient_date
    rows = spark.createDataFrame([("-2023-10-05",), ("+12023-10-05",), ("2023-10-05",)], "t string")
    assert [r[0] is None for r in rows.select(lenient_date("t")).collect()] == [True, True, False]
