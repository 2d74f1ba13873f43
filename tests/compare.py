"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value, digits: int):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        if value == 0:
            return (3, 0.0)
        return (3, float(f"{value:.{digits}g}"))
    if isinstance(value, Decimal):
        return (3, float(f"{float(value):.{digits}g}"))
    if isinstance(value, int):
        return (3, float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, value.isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    return (5, str(value))


def normalise(rows, digits: int = 9):
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 9):
    expected = duck_con.execute(sql).fetchall()
    got = spark_rows(spark_df)
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
