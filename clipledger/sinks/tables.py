"""Writing named tables and folders with replace, create-once and fail-if-present rules.

Tables are Parquet.  A named table is registered in the session catalogue
at an explicit location, so it lives in shared storage the caller chooses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _grouped_by_partition(df: DataFrame, partition_by: Sequence[str],
                          spread: int | None = None) -> DataFrame:
    """Route each table partition's rows to one task before a partitioned write.

    Without it every task writes a file into every partition it sees (tasks x
    partitions small files).  By default a rebalance lets adaptive execution
    coalesce small partitions and split a skewed one over several tasks, which
    suits fact tables of any size.  ``spread`` instead hash-partitions into
    exactly that many tasks; use it for tables with many small partitions, where
    the file count, not the bytes, sets the write time.  A partition with more
    rows than a task's even share is then dealt over all tasks.
    """
    if not partition_by:
        return df
    if spread:
        hot = F.lit(False)
        for key in _large_partitions(df, partition_by, spread):
            hot = hot | reduce(and_, [F.col(c).eqNullSafe(F.lit(key[c])) for c in partition_by])
        share = F.when(hot, F.xxhash64(*df.columns)).otherwise(0)
        return df.repartition(spread, *partition_by, share)
    return df.hint("rebalance", *partition_by)


def _large_partitions(df: DataFrame, partition_by: Sequence[str], spread: int) -> list[Row]:
    """Keys of the partitions that hold over 1/``spread`` of all rows, so fewer than ``spread``."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") * spread > total).select(*partition_by).collect())


def replace_table(df: DataFrame, name: str, location: str,
                  partition_by: Sequence[str] = (), comment: str | None = None,
                  max_records_per_file: int | None = None, spread: int | None = None) -> None:
    """Create or replace table ``name`` at ``location``: rows, schema and partitioning together.

    The table is registered at ``location`` (an external table), so replacing
    it repoints the name and leaves the files of an earlier location alone.
    Pass a new location for each replacement; a location that already holds
    files is overwritten.  Never point ``location`` at files the query reads.
    """
    writer = (_grouped_by_partition(df, partition_by, spread).write.mode("overwrite")
              .format("parquet").option("path", location))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.saveAsTable(name)
    if comment is not None:
        set_comment(df.sparkSession, name, comment)


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {_quote(name)} IS '{escaped}'")


def table_comment(spark: SparkSession, name: str) -> str | None:
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
            .where("col_name = 'Comment'").select("data_type").collect())
    return rows[0][0] if rows else None


def create_table_if_absent(df: DataFrame, name: str, location: str,
                           partition_by: Sequence[str] = (), comment: str | None = None) -> bool:
    """Materialise ``df`` as table ``name`` once; later calls change nothing.

    Returns True when the table was created by this call.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    writer = (_grouped_by_partition(df, partition_by).write.mode("ignore")
              .format("parquet").option("path", location))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if comment is not None:
        set_comment(spark, name, comment)
    return True


def write_new(df: DataFrame, location: str, partition_by: Sequence[str] = (),
              spread: int | None = None) -> None:
    """First write of a table at ``location``; fails, writing nothing, if it exists."""
    writer = _grouped_by_partition(df, partition_by, spread).write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def replace_folder(df: DataFrame, location: str, partition_by: Sequence[str] = (),
                   max_records_per_file: int | None = None) -> None:
    """Replace the Parquet table at ``location`` (rows, schema and partitioning).

    The caller arranges rows (rebalance, range partitioning) before writing.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(location)


def insert_into(df: DataFrame, name: str) -> None:
    """Append to an existing table, binding columns by the table's column order."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name)


def append_by_position(df: DataFrame, name: str) -> None:
    """Append to an existing table, binding columns by position whatever their names."""
    partitions = {c.name for c in df.sparkSession.catalog.listColumns(name) if c.isPartition}
    keys = [own for own, column in zip(df.columns, df.sparkSession.table(name).columns, strict=True)
            if column in partitions]
    _grouped_by_partition(df, keys).write.insertInto(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of table ``name``."""
    return (spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
            .where("col_name = 'Location'").select("data_type").first()[0])


def replace_json(df: DataFrame, folder: str) -> None:
    """Export rows as JSON lines, replacing ``folder``."""
    df.write.mode("overwrite").json(folder)


def create_empty_table(spark: SparkSession, name: str, schema, location: str,
                       partition_by: Sequence[str] = (), comment: str | None = None) -> bool:
    """Create table ``name`` with ``schema`` and no rows at ``location``, unless it exists."""
    return create_table_if_absent(spark.createDataFrame([], schema), name, location,
                                  partition_by, comment)


def empty_table(spark: SparkSession, name: str, location: str) -> None:
    """Make table ``name`` hold no rows, keeping its columns, types and partitioning.

    The name is pointed at an empty copy written at ``location`` (which must be
    new); the earlier files stay where they are, so a reader that still holds
    them is not disturbed and nothing is deleted.
    """
    table = spark.table(name)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    replace_table(spark.createDataFrame([], table.schema), name, location,
                  partition_by=partitions, comment=table_comment(spark, name))
