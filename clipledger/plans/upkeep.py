"""Keeping stored tables up to date: clearing, merging changes, and removing repeated rows.

Files are never changed in place.  A new version of a table is written to a new
folder and the table's name then points there, so a failed job leaves the
table as it was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger import schemas
from clipledger.operators.changes import ConflictingChanges, apply_changes, parse_change_text
from clipledger.plans.reports import row_hashes
from clipledger.session import fresh_folder
from clipledger.sinks.tables import empty_table, replace_table, table_comment, table_location
from clipledger.sources import tables as T

log = logging.getLogger(__name__)

#: Copies of one row that are written together when surplus rows are set aside.
COPIES = 100_000


def clear_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Empty table ``name``, keeping its definition; one row with its rows before and after.

    ``location`` is a new folder for the empty version.
    """
    before = spark.table(name).count()
    empty_table(spark, name, location)
    table = spark.table(name)
    return table.agg(F.lit(before).cast("bigint").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
                     F.lit(len(table.columns)).alias("columns"))


def publish_audience_changes(changes: DataFrame, name: str, location: str) -> bool:
    """Merge one delivery of change rows into the stored audience table ``name``.

    The merged rows become the table's new version, written to the new folder
    ``location``.  A delivery with conflicting edits is refused as a whole: the
    table stays as it was, the refusal is logged, and the result is False.
    """
    spark = changes.sparkSession
    table = spark.table(name)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    # Opened by its folder, since a table can't be replaced by a query on its own name.
    stored = T.read_location(spark, table_location(spark, name), schema=table.schema).select(*table.columns)
    try:
        merged = apply_changes(stored, parse_change_text(changes), schemas.CHANGE_KEY, "type")
    except ConflictingChanges as refusal:
        log.warning("%s: delivery refused, %s", name, refusal)
        return False
    replace_table(merged, name, location, partition_by=partitions, comment=table_comment(spark, name))
    return True


def split_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct rows, and the surplus copies, which together are all of ``rows``.

    Rows are copies when all columns are equal (NULL = NULL, NaN = NaN, 0 = -0).
    Only row hashes are counted over the whole table; rows whose hashes are
    unique go straight to the result, and the others are grouped on all columns.
    """
    columns = rows.columns
    hashed = rows.withColumns({f"_{name}": h for name, h in row_hashes(rows).items()})
    repeated = (hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h1", "_h2"))
    groups = (hashed.join(repeated, ["_h1", "_h2"], "left_semi")
              .groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")))
    distinct = (hashed.join(repeated, ["_h1", "_h2"], "left_anti").select(*columns)
                .unionByName(groups.select(*columns)))
    # A row with very many copies is dealt to several tasks, a batch of copies at a time.
    batches = (groups.where("_n > 1").withColumn("_from", F.explode(F.sequence(F.lit(2), "_n", F.lit(COPIES))))
               .repartition(rows.sparkSession.sparkContext.defaultParallelism))
    last = F.least(F.col("_from") + (COPIES - 1), F.col("_n"))
    surplus = batches.withColumn("_copy", F.explode(F.sequence("_from", last))).select(*columns)
    return distinct, surplus


def clean_revenue_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the revenue report without repeated rows, and the surplus copies in a table of their own."""
    folder = fresh_folder(spark, "clean_revenue_report")
    distinct, surplus = split_copies(T.read_table(spark, tables_dir, T.REVENUE))
    replace_table(distinct, "revenue_report_clean", f"{folder}/clean", comment="Revenue report, every row once")
    replace_table(surplus, "revenue_report_surplus", f"{folder}/surplus",
                  comment="Copies of revenue rows beyond the first")
    return spark.table("revenue_report_clean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_REVENUE_REPORT_SQL = "SELECT DISTINCT * FROM revenue_report"
