"""Landed CSV: lossless round trips, feed loads, schema-less scans, catalogue extracts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clipledger import schemas
from clipledger.plans import loads
from clipledger.sinks.tables import create_table_if_absent

# Awkward text made up for the test: separators, quotes, line breaks, spaces,
# Korean, emoji, empty text, NULL.
AWKWARD = ["a,b", 'say "hi"', "line\nbreak", "  outer  ", "한국어 제목 😀", "", None,
           "back\\slash", "cr\r\nlf", "'single'"]


def test_create_table_if_absent_runs_once(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")
    assert create_table_if_absent(first, "once_only", f"{scratch}/t1", comment="c")
    assert not create_table_if_absent(spark.createDataFrame([(2,)], "x int"), "once_only",
                                      f"{scratch}/t2")
    assert [r.x for r in spark.table("once_only").collect()] == [1]


def test_json_export_round_trip_and_empty_table(spark, scratch):
    from clipledger.sinks.tables import create_empty_table, replace_json
    from clipledger.sources.tables import read_json
    df = spark.createDataFrame([('a, "b"', dt.date(2023, 9, 1), 1.5), (None, None, None)],
                               "t string, d date, x double")
    replace_json(df, f"{scratch}/json")
    replace_json(df, f"{scratch}/json")
    back = read_json(spark, f"{scratch}/json", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert create_empty_table(spark, "empty_audience", schemas.DEMOGRAPHICS, f"{scratch}/e",
                              comment="empty")
    assert spark.table("empty_audience").count() == 0
    assert spark.table("empty_audience").columns == schemas.DEMOGRAPHICS.fieldNames()
