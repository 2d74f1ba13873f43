"""Pearson correlation of numeric columns over complete rows.

MLlib computes the matrix from an assembled feature vector in one
distributed pass; ``correlation_pairs`` turns it into one row per ordered pair.
Constant columns and fewer than two rows give NULL instead of a division
error or NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    return df.na.drop(how="any")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, correlation)`` for every ordered pair of ``columns``.

    The matrix is computed by MLlib over the rows as given (pass complete rows)
    in one distributed pass of mean-centred outer products; only the
    ``len(columns)``-square matrix reaches the driver.  NaN entries (a constant
    column) and inputs of fewer than two rows give NULL.
    """
    cols = list(columns)
    spark = df.sparkSession
    schema = "column_a STRING, column_b STRING, correlation DOUBLE"
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    # Row count and which columns vary, from one small aggregate.
    stats = rows.agg(F.count(F.lit(1)),
                     *[(F.max(c) > F.min(c)).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    varies = [bool(stats[i + 1]) for i in range(len(cols))]
    if stats[0] < 2 or not any(varies):
        return spark.createDataFrame([(a, b, None) for a in cols for b in cols], schema)
    matrix = Correlation.corr(assemble_features(rows, cols), "features", "pearson").first()[0]
    values = matrix.toArray()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(values[i][j])
            if not (varies[i] and varies[j]) or math.isnan(v):
                v = None
            elif i == j:
                v = 1.0
            else:
                v = max(-1.0, min(1.0, v))
            out.append((a, b, v))
    return spark.createDataFrame(out, schema)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features"
                      ) -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def correlation_matrix(df: DataFrame, columns: Sequence[str]):
    """Pearson correlation matrix (MLlib) of ``columns`` over complete rows.

    The matrix is ``len(columns)`` squared, small whatever the row count.
    """
    vectors = assemble_features(complete_rows(df.select(*columns)), columns)
    return Correlation.corr(vectors, "features", "pearson").first()[0]
