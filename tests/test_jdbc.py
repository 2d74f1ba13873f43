"""JDBC reads: the options and queries sent to the database (no database is started)."""

from __future__ import annotations

import datetime as dt

from clipledger.sources import jdbc


class RecordingReader:
    """Stands in for ``spark.read``: records format and options, returns itself."""

    def __init__(self):
        self.calls = {}

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def load(self):
        return self


class FakeContext:
    defaultParallelism = 16


class FakeSpark:
    def __init__(self):
        self.reader = RecordingReader()
        self.sparkContext = FakeContext()

    @property
    def read(self):
        return self.reader


def test_table_read_is_split_into_slices():
    spark = FakeSpark()
    # Connection values are made up for the test.
    jdbc.read_table(spark, "jdbc:example://db/catalogue", "(SELECT * FROM videos) v",
                    {"user": "reader", "password": "not-a-real-secret"},
                    partition_column="UPDT_DATE", lower_bound=dt.date(2020, 1, 1),
                    upper_bound=dt.date(2023, 11, 1))
    calls = spark.reader.calls
    assert calls["format"] == "jdbc" and calls["dbtable"] == "(SELECT * FROM videos) v"
    assert calls["partitionColumn"] == "UPDT_DATE"
    assert calls["lowerBound"] == "2020-01-01" and calls["upperBound"] == "2023-11-01"
    assert calls["numPartitions"] == 16 and calls["fetchsize"] == 10_000
    assert calls["user"] == "reader"


def test_unsliced_read_sets_no_bounds():
    spark = FakeSpark()
    jdbc.read_table(spark, "jdbc:example://db/catalogue", "videos")
    assert "partitionColumn" not in spark.reader.calls


def test_changed_since_sends_only_a_count_query(monkeypatch):
    sent = {}

    class Result:
        def selectExpr(self, *exprs):
            sent["select"] = exprs
            return self

    def fake_read_query(spark, url, query, properties=None):
        sent["query"] = query
        return Result()

    monkeypatch.setattr(jdbc, "read_query", fake_read_query)
    jdbc.count_changed_since(None, "jdbc:example://db", "VIDEOS", "UPDT_DATE", dt.date(2023, 10, 1))
    assert sent["query"] == ("SELECT COUNT(*) AS changed_rows FROM VIDEOS "
                             "WHERE UPDT_DATE >= {d '2023-10-01'}")
    assert sent["select"] == ("CAST(changed_rows AS BIGINT) AS changed_rows",)
