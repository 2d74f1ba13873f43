"""Copying a table through the pandas API on Spark."""

from __future__ import annotations

from clipledger.plans.frames import copy_table


def test_copy_replaces_a_table_with_another_schema(spark, scratch):
    nan = float("nan")
    source = spark.createDataFrame([(1, nan, "a"), (2, None, None), (2, None, None)],
                                   "id int, x double, t string")
    source.createOrReplaceTempView("copy_source")
    spark.createDataFrame([("old",)], "other string").write.option(
        "path", f"{scratch}/old").saveAsTable("copy_target")
    out = copy_table(spark, "copy_source", "copy_target", f"{scratch}/new")
    assert out.dtypes == [("id", "int"), ("x", "double"), ("t", "string")]
    rows = sorted(map(repr, out.collect()))
    assert rows == sorted(map(repr, source.collect()))
    assert out.where("isnan(x)").count() == 1 and out.where("x IS NULL").count() == 2
