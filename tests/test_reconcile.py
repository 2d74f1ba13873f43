"""NOT IN rules, key count differences and newest-run selection."""

from __future__ import annotations

import datetime as dt

from clipledger.operators.reconcile import (key_count_differences, newest_run_rows, not_in,
                                            total_counts)


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k int")


def result(df):
    return sorted((r[0] for r in df.collect()), key=lambda v: (v is None, v))


def test_not_in_follows_sql_null_rules(spark):
    left = keys(spark, [1, 2, None])
    assert result(not_in(left, "k", keys(spark, [1]))) == [2]
    assert result(not_in(left, "k", keys(spark, [1, None]))) == []
    assert result(not_in(left, "k", keys(spark, []))) == [1, 2, None]


def test_key_count_differences_include_one_sided_and_null_keys(spark):
    left = keys(spark, [1, 1, 2, None, 4])
    right = keys(spark, [1, 2, 3, None, None, 4])
    got = sorted((tuple(r) for r in key_count_differences(left, right, "k").collect()),
                 key=lambda r: (r[0] is None, r[0]))
    assert got == [(1, 2, 1), (3, 0, 1), (None, 1, 2)]
    totals = total_counts(left, right).first()
    assert tuple(totals) == (5, 6, -1)


def test_newest_run_is_latest_landing_of_latest_day(spark):
    t = dt.datetime
    rows = [("20231029", t(2023, 10, 30, 1), "a"), ("20231030", t(2023, 10, 31, 1), "b"),
            ("20231030", t(2023, 10, 31, 10), "c"), ("20231030", t(2023, 10, 31, 10), "c")]
    df = spark.createDataFrame(rows, "snapshot_day string, landed_at timestamp, video_id string")
    assert [r.video_id for r in newest_run_rows(df).collect()] == ["c", "c"]
