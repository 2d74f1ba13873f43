"""Opening the stored tables the jobs read.

A *tables folder* holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOGUE = "video_catalog"
SNAPSHOTS = "catalog_snapshots"
ACTIVITY = "activity_report"
REVENUE = "revenue_report"
DEMOGRAPHICS = "demographics_report"
CHANGES = "demographics_changes"

INPUT_TABLES = (CATALOGUE, SNAPSHOTS, ACTIVITY, REVENUE, DEMOGRAPHICS, CHANGES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_location(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema=None) -> DataFrame:
    """Open a table stored at ``path``; an explicit schema keeps partition keys typed."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Open a catalogue table or view by plain or qualified name."""
    return spark.table(name)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON lines; with a schema, types are kept (inference would turn dates into text)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
