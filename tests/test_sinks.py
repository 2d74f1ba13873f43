"""Table writers: replace with partitions and comment, positional insert, and layout properties."""

from __future__ import annotations

import glob
import itertools
import os
from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from clipledger.operators import layout
from clipledger.sinks.tables import insert_into, replace_table, table_comment, write_new


def test_replace_table_sets_partitions_schema_and_comment(spark, scratch):
    first = spark.createDataFrame([(1, "a", 7), (2, None, None)], "id int, t string, m int")
    replace_table(first, "sink_test", f"{scratch}/t1", partition_by=["m"], comment="first")
    assert spark.table("sink_test").count() == 2
    assert table_comment(spark, "sink_test") == "first"
    second = spark.createDataFrame([("x", 1.5)], "name string, value double")
    replace_table(second, "sink_test", f"{scratch}/t2", comment="it's replaced")
    assert spark.table("sink_test").columns == ["name", "value"]
    assert table_comment(spark, "sink_test") == "it's replaced"


def test_insert_into_binds_by_table_order(spark, scratch):
    spark.createDataFrame([(1, "a")], "id int, t string").write.option(
        "path", f"{scratch}/ins").saveAsTable("insert_test")
    insert_into(spark.createDataFrame([("b", 2)], "t string, id int"), "insert_test")
    assert sorted(tuple(r) for r in spark.table("insert_test").collect()) == [(1, "a"), (2, "b")]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["UCa", "UCb", "UCc", None]), st.integers(0, 5),
              st.sampled_from(["202309", "202310", None])),
    min_size=1, max_size=30)

counter = itertools.count()


@settings(max_examples=6, deadline=None)
@given(rows_strategy)
@example([("UCa", 0, None)])
def test_rewrites_keep_the_row_multiset(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp(f"rewrite{next(counter)}"))
    df = spark.createDataFrame(rows, "channel_id string, views int, partition_dt string")
    df.write.partitionBy("partition_dt").parquet(f"{folder}/in")
    # Read back with the declared schema: a partition holding only NULLs has no
    # type of its own to infer.
    table = spark.read.schema(df.schema).parquet(f"{folder}/in")
    layout.compact(table, f"{folder}/compact", ["partition_dt"])
    layout.cluster(table, f"{folder}/cluster", ["partition_dt"], ["channel_id"], files=3)
    layout.cluster(table, f"{folder}/z", ["partition_dt"], ["channel_id", "views"], files=3, bits=2)
    expected = sorted(map(repr, table.select(sorted(table.columns)).collect()))
    for name in ("compact", "cluster", "z"):
        out = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        assert sorted(map(repr, out.select(sorted(out.columns)).collect())) == expected


def test_empty_table_keeps_schema_and_partitioning(spark, scratch):
    from clipledger.sinks.tables import empty_table
    df = spark.createDataFrame([(1, "a", 9), (2, None, 10)], "id int, t string, month int")
    replace_table(df, "to_empty", f"{scratch}/full", partition_by=["month"], comment="kept")
    empty_table(spark, "to_empty", f"{scratch}/empty")
    assert spark.table("to_empty").count() == 0
    assert spark.table("to_empty").dtypes == [("id", "int"), ("t", "string"), ("month", "int")]
    assert [c.name for c in spark.catalog.listColumns("to_empty") if c.isPartition] == ["month"]
    assert table_comment(spark, "to_empty") == "kept"
    assert spark.read.parquet(f"{scratch}/full").count() == 2


def test_a_day_with_most_rows_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "if(id < 3000, null, concat('day ', id % 50)) as day")
    write_new(rows, f"{scratch}/days", partition_by=["day"], spread=4)
    files = Counter(os.path.basename(os.path.dirname(f)) for f in glob.glob(f"{scratch}/days/*/*.parquet"))
    assert files.pop("day=__HIVE_DEFAULT_PARTITION__") == 4
    assert len(files) == 50 and set(files.values()) == {1}
    assert spark.read.parquet(f"{scratch}/days").count() == 4000
