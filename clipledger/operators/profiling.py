"""Label profiling for modelling: NULL share, class counts, balance, top-K classes.

Counting is a grouped aggregate with map-side partial counts, so a label
holding a third of all rows costs one counter per task, not one task.
The top-K pick is a bounded ordered take (at most K rows per partition), and
the training-set join broadcasts those K rows, so the skewed label side is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "program_title"


def null_ratio(df: DataFrame, column: str = LABEL) -> DataFrame:
    """One row: rows whose ``column`` is NULL, all rows, and their ratio (one pass)."""
    return (df.agg(F.count_if(F.col(column).isNull()).alias("null_rows"),
                   F.count(F.lit(1)).alias("total_rows"))
            .withColumn("null_ratio",
                        F.try_divide(F.col("null_rows").cast("double"), F.col("total_rows"))))


def labelled(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Rows that carry a label (empty text is a label, NULL is not)."""
    return df.where(F.col(column).isNotNull())


def value_counts(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Rows per distinct labelled value, as ``(column, count)``."""
    return labelled(df, column).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Distinct values of ``column``, NULL included once."""
    return df.select(column).distinct()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the exact number of distinct values of ``column``, NULL counting as one value."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def class_balance(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Number of classes, labelled rows, and the smallest and largest class size."""
    counts = value_counts(df, column)
    return counts.agg(F.count(F.lit(1)).alias("classes"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("labelled_rows"),
                      F.min("count").alias("min_count"), F.max("count").alias("max_count"))


def rarest_first(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Every labelled value with its count, rarest first (ties by value)."""
    return value_counts(df, column).orderBy(F.col("count").asc(), F.asc_nulls_first(column))


def top_k(df: DataFrame, k: int = 200, column: str = LABEL) -> DataFrame:
    """The ``k`` most frequent labelled values; ties at the cut break on the value."""
    return value_counts(df, column).orderBy(F.col("count").desc(), F.col(column).asc()).limit(k)


def top_k_rows(df: DataFrame, k: int = 200, column: str = LABEL) -> DataFrame:
    """All labelled rows whose label is among the top ``k``, plus the label's ``count``.

    The chosen labels are at most ``k`` rows, so broadcasting them is bounded
    by the parameter, not by the data.
    """
    chosen = top_k(df, k, column)
    rows = labelled(df, column)
    joined = rows.join(F.broadcast(chosen), column, "inner")
    return joined.select(*rows.columns, "count")
