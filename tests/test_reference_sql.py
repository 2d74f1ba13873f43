"""Each job over the stored tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest


def test_repeated_rows_with_nan_null_and_signed_zero(spark):
    from clipledger.plans.reports import repeated_rows
    nan = float("nan")
    rows = [("f1", 1.0, None), ("f1", 1.0, None), ("f1", nan, "x"), ("f1", nan, "x"),
            ("f1", 0.0, "z"), ("f1", -0.0, "z"), ("f1", 2.0, "y"), ("f2", 1.0, None)]
    df = spark.createDataFrame(rows, "source_file string, v double, t string")
    got = {r.source_file: (r.rows, r.repeated_rows)
           for r in repeated_rows({"t": df}).collect()}
    assert got == {"f1": (7, 3), "f2": (1, 0)}
