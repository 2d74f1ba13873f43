"""Layout rewrites keep every row and change only the files; layout and load reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clipledger.functions.dates import day_key
from clipledger.operators import layout
from clipledger.sources import tables as T

KEY = ["partition_dt"]


def small_files_table(spark, sf001, location):
    rows = T.read_table(spark, sf001, T.ACTIVITY).withColumn("partition_dt",
                                                             day_key("date", "yyyyMM"))
    rows.repartition(40, "source_file").write.partitionBy("partition_dt").parquet(location)
    return spark.read.parquet(location)


def multiset(df):
    return sorted(map(repr, map(tuple, df.select(sorted(df.columns)).collect())))


def files_per_partition(df):
    return {r.partition_dt: r.files for r in layout.partition_layout(df, KEY).collect()}


def test_compact_keeps_rows_and_cuts_files(spark, sf001, scratch):
    before = small_files_table(spark, sf001, f"{scratch}/v1")
    layout.compact(before, f"{scratch}/v2", KEY)
    after = spark.read.parquet(f"{scratch}/v2")
    assert multiset(after) == multiset(before)
    old, new = files_per_partition(before), files_per_partition(after)
    assert set(old) == set(new)
    assert all(new[p] <= old[p] for p in old)
    assert sum(new.values()) < sum(old.values())


def test_cluster_gives_files_disjoint_channel_ranges(spark, sf001, scratch):
    before = small_files_table(spark, sf001, f"{scratch}/v1")
    layout.cluster(before, f"{scratch}/v2", KEY, ["channel_id"], files=6)
    after = spark.read.parquet(f"{scratch}/v2")
    assert multiset(after) == multiset(before)
    ranges = layout.column_ranges(after, KEY, "channel_id").collect()
    by_part = {}
    for r in ranges:
        by_part.setdefault(r.partition_dt, []).append((r.lo, r.hi))
    for spans in by_part.values():
        spans = sorted(s for s in spans if s[0] is not None)
        for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
            assert hi1 <= lo2


def test_multi_column_clustering_narrows_ranges(spark, scratch):
    rows = [(f"c{i % 97:03d}", (i * 7919) % 1000, "p") for i in range(6000)]
    df = spark.createDataFrame(rows, "channel_id string, views int, partition_dt string")
    df.repartition(8).write.partitionBy("partition_dt").parquet(f"{scratch}/plain")
    plain = spark.read.parquet(f"{scratch}/plain")
    layout.cluster(plain, f"{scratch}/z", KEY, ["channel_id", "views"], files=8, bits=4)
    clustered = spark.read.parquet(f"{scratch}/z")
    assert multiset(clustered) == multiset(plain)

    def mean_span(t):
        spans = (t.select(F.col("_metadata.file_path").alias("f"), "views")
                 .groupBy("f").agg((F.max("views") - F.min("views")).alias("s")))
        return spans.agg(F.avg("s")).first()[0]
    assert mean_span(clustered) < mean_span(plain)


def test_partition_layout_counts_rows_and_null_partition(spark, sf001, scratch):
    table = small_files_table(spark, sf001, f"{scratch}/v1")
    report = {r.partition_dt: r for r in layout.partition_layout(table, KEY).collect()}
    expected = {r[0]: r[1] for r in table.groupBy("partition_dt").count().collect()}
    assert {k: v.rows for k, v in report.items()} == expected
    assert None in report
    assert all(r.files > 0 and r.bytes > 0 for r in report.values())


def test_load_history_per_stamp(spark):
    t1, t2 = dt.datetime(2023, 9, 1), dt.datetime(2023, 9, 2)
    df = spark.createDataFrame([(t1, dt.date(2023, 8, 30)), (t1, None), (t2, None)],
                               "record_insert_dt timestamp, date date")
    got = {r[0]: tuple(r[1:]) for r in layout.load_history(df).collect()}
    assert got == {t1: (2, dt.date(2023, 8, 30), dt.date(2023, 8, 30)), t2: (1, None, None)}


def test_cluster_spreads_a_hot_channel_over_several_files(spark, scratch):
    # A third of the rows share one channel.
    rows = [("hot" if i % 3 == 0 else f"c{i % 50:02d}", i, "p") for i in range(9000)]
    df = spark.createDataFrame(rows, "channel_id string, n int, partition_dt string")
    layout.cluster(df, f"{scratch}/c", KEY, ["channel_id"], files=6)
    out = spark.read.parquet(f"{scratch}/c")
    assert multiset(out) == multiset(df)
    ranges = sorted((r.lo, r.hi) for r in layout.column_ranges(out, KEY, "channel_id").collect())
    hot_files = [r for r in ranges if r[0] <= "hot" <= r[1]]
    assert len(hot_files) > 1
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_cluster_gives_a_large_table_more_tasks(spark, scratch):
    df = spark.range(2_400_000).select(F.format_string("c%04d", F.col("id") % 5000).alias("channel_id"),
                                       F.lit("p").alias("partition_dt"), "id")
    layout.cluster(df, f"{scratch}/c", KEY, ["channel_id"])
    files = layout.file_layout(spark.read.parquet(f"{scratch}/c"), KEY)
    total, largest = files.agg(F.sum("rows"), F.max("rows")).first()
    assert total == 2_400_000
    assert largest < 1.4 * layout.TASK_ROWS
