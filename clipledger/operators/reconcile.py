"""Comparing two copies of the catalogue and finding missing keys.

Per-key counts of both sides are stacked and grouped once (a NULL key is one
key), rather than joined: one shuffle, and a hot key is pre-aggregated on the
map side.  ``not_in`` keeps SQL ``NOT IN`` rules without broadcasting the whole
right side: it is an ordinary anti join plus two scalar facts about the right
side (is it empty, does it hold a NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def key_count_differences(left: DataFrame, right: DataFrame, key: str,
                          left_name: str = "left_rows",
                          right_name: str = "right_rows") -> DataFrame:
    """Keys whose row counts differ between ``left`` and ``right`` (0 when absent)."""
    stacked = (left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
               .unionByName(right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = (stacked.groupBy(key)
              .agg(F.sum("_l").cast("bigint").alias(left_name),
                   F.sum("_r").cast("bigint").alias(right_name)))
    return counts.where(F.col(left_name) != F.col(right_name))


def total_counts(left: DataFrame, right: DataFrame, left_name: str = "left_rows",
                 right_name: str = "right_rows") -> DataFrame:
    """One row: both sides' row counts and their difference (left minus right)."""
    lc = left.agg(F.count(F.lit(1)).alias(left_name))
    rc = right.agg(F.count(F.lit(1)).alias(right_name)).scalar()
    return lc.select(left_name, rc.alias(right_name),
                     (F.col(left_name) - rc).alias("difference"))


def not_in(df: DataFrame, key: str, other: DataFrame, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN`` ``other``'s key, under SQL NULL rules.

    If ``other`` holds a NULL key nothing is returned; if it is empty every row
    is returned; otherwise rows with a NULL key are not returned.
    """
    other_key = other_key or key
    right = other.select(F.col(other_key).alias("_k"))
    right_rows = right.select(F.count(F.lit(1))).scalar()
    right_nulls = right.select(F.count_if(F.col("_k").isNull())).scalar()
    keys = right.where(F.col("_k").isNotNull()).distinct()
    kept = df.join(keys, df[key] == keys["_k"], "left_anti")
    return kept.where((right_rows == 0) | ((right_nulls == 0) & F.col(key).isNotNull()))


def newest_runs(snapshots: DataFrame, n: int = 1, day: str = "snapshot_day",
                landed: str = "landed_at") -> DataFrame:
    """The ``n`` newest runs (by day, then landing instant) as ``(day, landed, run_rank)``.

    Runs are few (one or two per day), so ordering the distinct runs is cheap.
    """
    runs = snapshots.select(day, landed).distinct()
    newest = runs.orderBy(F.col(day).desc(), F.col(landed).desc()).limit(n)
    order = Window.orderBy(F.col(day).desc(), F.col(landed).desc())
    return newest.withColumn("run_rank", F.row_number().over(order))


def newest_run_rows(snapshots: DataFrame, day: str = "snapshot_day",
                    landed: str = "landed_at") -> DataFrame:
    """Rows of the newest run only (a semi join with a one-row side)."""
    run = newest_runs(snapshots, 1, day, landed).drop("run_rank")
    return snapshots.join(F.broadcast(run), [day, landed], "left_semi")
