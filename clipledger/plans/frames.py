"""pandas-style access to stored tables (pandas API on Spark).

The frame stays distributed: no rows go through pandas on the driver.  The
default index is the distributed one, so opening a table adds no extra pass
and no single-partition sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipledger.session import fresh_folder
from clipledger.sources import tables as T


def copy_table(spark: SparkSession, source: str, target: str, location: str) -> DataFrame:
    """Open table ``source`` as a pandas-on-Spark frame and save it as table ``target``.

    The target is replaced even when its schema differs; no index column is added.
    """
    import pyspark.pandas as ps

    with ps.option_context("compute.default_index_type", "distributed"):
        frame = ps.read_table(source)
        frame.to_table(target, format="parquet", mode="overwrite", path=location)
    return spark.table(target)


def pandas_table_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the activity report into a new table through the pandas API on Spark."""
    T.read_table(spark, tables_dir, T.ACTIVITY).createOrReplaceTempView("activity_report_source")
    location = f"{fresh_folder(spark, 'pandas_table_copy')}/table"
    return copy_table(spark, "activity_report_source", "activity_report_copy", location)


# Reference SQL (DuckDB): the copy holds exactly the source's rows.
ACTIVITY_COPY_SQL = "SELECT * FROM activity_report"
