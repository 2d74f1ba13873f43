"""Applying change rows: every outcome of the merge rules, and a property test."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipledger.operators.changes import ConflictingChanges, apply_changes

TARGET = "k string, v int"
CHANGES = "k string, v int, type string"


def run(spark, target, changes):
    t = spark.createDataFrame(target, TARGET)
    c = spark.createDataFrame(changes, CHANGES)
    return sorted((tuple(r) for r in apply_changes(t, c, ["k"]).collect()),
                  key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))


def test_update_rewrites_every_matched_row(spark):
    assert run(spark, [("a", 1), ("a", 2)], [("a", 9, "update")]) == [("a", 9), ("a", 9)]


def test_delete_removes_every_matched_row(spark):
    assert run(spark, [("b", 1), ("b", 2)], [("b", None, "delete")]) == []


def test_insert_only_when_unmatched(spark):
    assert run(spark, [("c", 1)], [("c", 9, "insert")]) == [("c", 1)]
    assert run(spark, [], [("d", 9, "insert"), ("d", 9, "insert")]) == [("d", 9), ("d", 9)]


def test_unmatched_update_and_delete_do_nothing(spark):
    assert run(spark, [], [("e", 9, "update"), ("f", 1, "delete")]) == []


def test_update_takes_nulls(spark):
    assert run(spark, [("g", 1)], [("g", None, "update")]) == [("g", None)]


def test_other_types_do_nothing(spark):
    changes = [("h", 9, None), ("h", 9, "noop"), ("h", 9, "Update"), ("h", 9, "update "),
               ("h", 9, "DELETE")]
    assert run(spark, [("h", 1)], changes) == [("h", 1)]


def test_null_keys_never_match(spark):
    got = run(spark, [(None, 1)], [(None, 8, "update"), (None, 9, "insert")])
    assert got == [(None, 1), (None, 9)]


def test_two_edits_on_one_row_fail(spark):
    with pytest.raises(ConflictingChanges):
        run(spark, [("i", 1)], [("i", 8, "update"), ("i", None, "delete")])


def test_two_edits_on_missing_key_are_ignored(spark):
    assert run(spark, [("j", 1)], [("z", 8, "update"), ("z", 9, "update")]) == [("j", 1)]


def model(target, changes):
    """Plain-Python statement of the merge rules."""
    edits = {}
    for k, v, t in changes:
        if k is not None and t in ("update", "delete"):
            edits.setdefault(k, []).append((v, t))
    keys = {k for k, _ in target}
    for k, _ in target:
        if k is not None and len(edits.get(k, [])) >= 2:
            raise ConflictingChanges("conflict")
    out = []
    for k, v in target:
        hit = edits.get(k) if k is not None else None
        if not hit:
            out.append((k, v))
        elif hit[0][1] == "update":
            out.append((k, hit[0][0]))
    for k, v, t in changes:
        if t == "insert" and (k is None or k not in keys):
            out.append((k, v))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))


keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(0, 3))
types = st.sampled_from(["update", "delete", "insert", "noop", None])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(keys, values), max_size=6),
       st.lists(st.tuples(keys, values, types), max_size=5))
def test_merge_matches_python_model(spark, target, changes):
    try:
        expected = model(target, changes)
    except ConflictingChanges:
        with pytest.raises(ConflictingChanges):
            run(spark, target, changes)
        return
    assert run(spark, target, changes) == expected


def test_audience_merge_can_rederive_the_month(spark):
    import datetime as dt

    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from clipledger import schemas
    from clipledger.plans.audience import merge_audience_changes

    report_schema = StructType(schemas.DEMOGRAPHICS.fields + [StructField("source_file", StringType())])
    key = {"channel_id": "UC1", "video_id": "v1", "video_title": "t", "country_code": "KR"}
    report_row = {**key, "date": dt.date(2023, 9, 30), "source_file": "f"}
    report = spark.createDataFrame(
        [tuple(report_row.get(f.name) for f in report_schema.fields)], report_schema)
    # Change rows carry dates as text; this one's month disagrees with its date.
    text_cols = ("date", "video_publish_datetime")
    change_schema = StructType(
        [StructField(f.name, StringType() if f.name in text_cols else f.dataType)
         for f in schemas.DEMOGRAPHICS.fields]
        + [StructField("month", IntegerType()), StructField("type", StringType())])
    change_row = {**key, "date": "2023-10-02", "month": 9, "type": "update"}
    changes = spark.createDataFrame(
        [tuple(change_row.get(f.name) for f in change_schema.fields)], change_schema)
    as_given = merge_audience_changes(report, changes).first()
    rederived = merge_audience_changes(report, changes, rederive_month=True).first()
    assert (as_given.date, as_given.month) == (dt.date(2023, 10, 2), 9)
    assert rederived.month == 10
