"""Reading the video catalogue out of a relational database over JDBC.

Connection settings (URL, user, password, driver) are always arguments; the
library holds none.  Reads are split into parallel slices on a numeric or
date column so that no single task pulls the whole table, and aggregates the
database can answer itself are sent as a query, so only the result travels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str,
               properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (a name or an aliased subquery) in ``num_partitions`` parallel slices.

    Slicing needs a numeric, date or timestamp ``partition_column`` and its
    bounds; rows outside the bounds are still read, by the first and last slice.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database and read only its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Mapping[str, str] | None = None) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                     properties).first()
    return row[0], row[1]


def count_changed_since(spark: SparkSession, url: str, table: str, date_column: str,
                        day: dt.date, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Have the database count rows whose ``date_column`` is on or after ``day``.

    NULL dates are not counted.  The day is sent in JDBC's portable date
    escape, so the comparison is typed in every database.
    """
    query = (f"SELECT COUNT(*) AS changed_rows FROM {table} "
             f"WHERE {date_column} >= {{d '{day.isoformat()}'}}")
    return read_query(spark, url, query, properties).selectExpr(
        "CAST(changed_rows AS BIGINT) AS changed_rows")
