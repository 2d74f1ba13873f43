"""Clearing, extending and merging stored tables, set-aside copies, balanced classes and recovered labels."""

from __future__ import annotations

import datetime as dt

import pytest

from clipledger import schemas
from clipledger.plans import audience, labels, upkeep
from clipledger.sinks.tables import append_by_position, replace_table
from tests.compare import normalise


def _audience(spark, rows):
    names = schemas.DEMOGRAPHICS.fieldNames()
    full = [tuple({"date": d, "channel_id": "UC1", "video_id": v, "video_title": "t", "country_code": "KR",
                   "views_percentage": share}.get(n) for n in names) for d, v, share in rows]
    return audience.audience_table(spark.createDataFrame(full, schemas.DEMOGRAPHICS))


def _changes(table, kind):
    """Rows of ``table`` as delivered change rows of one kind, their dates as text."""
    return table.selectExpr(*[f"cast({c} as string) as {c}" if c in ("date", "video_publish_datetime") else c
                              for c in table.columns], f"'{kind}' as type")


def _shares(spark):
    return sorted((r.video_id, r.views_percentage, r.month) for r in spark.table("published").collect())


def test_each_delivery_changes_the_published_table_and_conflicts_change_nothing(spark, scratch):
    day = dt.date(2023, 9, 1)
    replace_table(_audience(spark, [(day, "a", 1.0), (day, "b", 2.0)]), "published", f"{scratch}/0",
                  partition_by=["month"], comment="shares")
    edited = _audience(spark, [(dt.date(2023, 10, 1), "a", 5.0)])
    new = _audience(spark, [(day, "c", 3.0)])
    first = _changes(edited, "update").unionByName(_changes(new, "insert"))
    assert upkeep.publish_audience_changes(first, "published", f"{scratch}/1")
    assert _shares(spark) == [("a", 5.0, 10), ("b", 2.0, 9), ("c", 3.0, 9)]
    # The second delivery meets the row that the first one added.
    assert upkeep.publish_audience_changes(_changes(new, "delete"), "published", f"{scratch}/2")
    assert _shares(spark) == [("a", 5.0, 10), ("b", 2.0, 9)]
    clash = _changes(edited, "update").unionByName(_changes(edited, "delete"))
    assert not upkeep.publish_audience_changes(clash, "published", f"{scratch}/3")
    assert _shares(spark) == [("a", 5.0, 10), ("b", 2.0, 9)]
    assert [c.name for c in spark.catalog.listColumns("published") if c.isPartition] == ["month"]


def test_a_cleared_table_takes_new_rows_by_position(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", None)], "name string, day int")
    replace_table(rows, "to_clear", f"{scratch}/full", partition_by=["day"])
    assert tuple(upkeep.clear_table(spark, "to_clear", f"{scratch}/empty").first()) == (2, 0, 2)
    append_by_position(spark.createDataFrame([("c", 3), ("d", None)], "day string, name int"), "to_clear")
    assert sorted(map(tuple, spark.table("to_clear").collect())) == [("c", 3), ("d", None)]


def test_distinct_rows_and_surplus_copies_make_up_the_table(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "COPIES", 3)
    nan = float("nan")
    rows = [("x", 1.0)] * 9 + [("x", None), (None, None), (None, None), ("n", nan), ("n", nan), ("z", 0.0), ("z", -0.0)]
    distinct, surplus = upkeep.split_copies(spark.createDataFrame(rows, "name string, v double"))
    assert normalise(distinct.collect()) == normalise([("x", 1.0), ("x", None), (None, None), ("n", nan), ("z", 0.0)])
    assert normalise(surplus.collect()) == normalise([("x", 1.0)] * 8 + [(None, None), ("n", nan), ("z", 0.0)])


def test_classes_are_cut_to_the_smallest_chosen_one(spark):
    sizes = {"big": 5000, "middle": 900, "small": 300, "rare": 2, None: 1000}
    rows = [(label, i) for label, n in sizes.items() for i in range(n)]
    kept = labels.under_sampled(spark.createDataFrame(rows, "program_title string, n int"), k=3).collect()
    assert len(set(kept)) == len(kept) == 900
    assert {label: sum(r.program_title == label for r in kept) for label in sizes} == {
        "big": 300, "middle": 300, "small": 300, "rare": 0, None: 0}
    # Rows of a large class come from all of it.
    assert 2000 < sum(r.n for r in kept if r.program_title == "big") / 300 < 3000


def test_labels_are_filled_only_where_one_is_known(spark):
    activity = spark.createDataFrame(
        [("c", "one", None), ("c", "one", "A"), ("c", "two", None), ("c", "two", "A"), ("c", "named", None),
         ("c", "none", None), (None, "one", None)], "channel_id string, video_id string, program_title string")
    catalogue = spark.createDataFrame(
        [("c", "two", "a"), ("c", "named", ""), ("c", "named", ""), (None, "one", "B")],
        "channel_id string, video_id string, cnts_nm string")
    got = labels.backfill_labels(activity, catalogue).collect()
    assert normalise(got) == normalise(
        [("c", "one", "A", True), ("c", "one", "A", False), ("c", "two", None, False), ("c", "two", "A", False),
         ("c", "named", "", True), ("c", "none", None, False), (None, "one", None, False)])
