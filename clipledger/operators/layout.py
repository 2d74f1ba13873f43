"""Rewriting a partitioned table's files, and reporting its physical layout.

Rewrites never touch the files they read: they write a new copy at another
location that the caller then points readers at.

* ``compact``: a rebalance on the partition key lets adaptive execution merge
  small partitions and split a large one, so each table partition ends up in
  a few files of about the advisory size (``maxRecordsPerFile`` caps them).
* ``cluster``: rows are range-partitioned on (partition key, clustering key,
  row hash) and sorted within tasks, so within a table partition the files
  hold disjoint key ranges that touch in at most one shared value.  The row
  hash lets range boundaries fall inside a hot value, so a channel holding a
  third of all rows is spread over many tasks instead of one.  Several
  clustering columns are combined into one Z-order value from sampled range
  buckets per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.sinks.tables import replace_folder

#: Rows that one task arranges when a table outgrows the session's shuffle partitions.
TASK_ROWS = 200_000


def compact(df: DataFrame, location: str, partition_by: Sequence[str],
            max_records_per_file: int | None = 5_000_000) -> None:
    """Write ``df`` to ``location`` as a few large files per table partition."""
    replace_folder(df.hint("rebalance", *partition_by), location, partition_by,
                   max_records_per_file=max_records_per_file)


def _bucket_bounds(df: DataFrame, column: str, buckets: int, sample_rows: int) -> list:
    """Sorted range boundaries of ``column`` from a sample of about ``sample_rows`` (at most ``buckets - 1``)."""
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = (df.select(column).where(F.col(column).isNotNull())
              .sample(False, fraction, seed=17).distinct().orderBy(column))
    values = [r[0] for r in sample.collect()]
    if len(values) <= 1:
        return values
    step = len(values) / buckets
    bounds = sorted({values[min(len(values) - 1, int(i * step))] for i in range(1, buckets)})
    return bounds


def _bucket(column: str, bounds: list) -> Column:
    """Order-preserving bucket number of ``column`` (NULL in bucket 0)."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.coalesce(F.size(F.filter(arr, lambda b: b < F.col(column))) + 1, F.lit(0))


def z_value(columns: Sequence[str], bounds: dict, bits: int) -> Column:
    """Interleave the bits of each column's bucket number into one sortable value."""
    buckets = [_bucket(c, bounds[c]) for c in columns]
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z + F.shiftleft(F.shiftright(b, bit).bitwiseAND(1).cast("bigint"),
                                bit * len(buckets) + j)
    return z


def _range_tasks(df: DataFrame) -> int | None:
    """Number of ranges for a table too large for the session's shuffle partitions, else None.

    Adaptive execution merges small ranges but never splits a large one.
    """
    needed = -(-df.count() // TASK_ROWS)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def cluster(df: DataFrame, location: str, partition_by: Sequence[str],
            columns: Sequence[str] = ("channel_id",), files: int | None = None,
            max_records_per_file: int | None = 5_000_000, bits: int = 8,
            sample_rows: int = 20_000) -> None:
    """Write ``df`` to ``location`` so that files hold narrow ranges of ``columns``.

    One column: range partitioning on (partition key, column, row hash), then
    a sort within each task.  Several columns: the same on their Z-order value.
    ``files`` fixes the number of writing tasks; by default adaptive execution
    sizes them from the data, and a large table gets more of them by its rows.
    """
    files = files or _range_tasks(df)
    keyed = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    if len(columns) == 1:
        order = [*partition_by, columns[0], "_tie"]
    else:
        bounds = {c: _bucket_bounds(df, c, 2 ** bits, sample_rows) for c in columns}
        keyed = keyed.withColumn("_z", z_value(columns, bounds, bits))
        order = [*partition_by, "_z", *columns, "_tie"]
    ranged = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    arranged = ranged.sortWithinPartitions(*order).drop("_tie", "_z")
    replace_folder(arranged, location, partition_by, max_records_per_file=max_records_per_file)


def file_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Per stored file: its partition values, size in bytes and rows.

    Reads only file metadata and the partition columns.
    """
    return (df.select(*partition_by, F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size"))
            .groupBy(*partition_by, "file_path", "file_size")
            .agg(F.count(F.lit(1)).alias("rows")))


def partition_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Per table partition: data files, bytes and rows."""
    return (file_layout(df, partition_by).groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").cast("bigint").alias("bytes"),
                 F.sum("rows").cast("bigint").alias("rows")))


def column_ranges(df: DataFrame, partition_by: Sequence[str], column: str) -> DataFrame:
    """Per stored file: smallest and largest ``column`` value (what data skipping sees)."""
    return (df.select(*partition_by, F.col("_metadata.file_path").alias("file_path"), column)
            .groupBy(*partition_by, "file_path")
            .agg(F.min(column).alias("lo"), F.max(column).alias("hi")))


def load_history(df: DataFrame, stamp: str = "record_insert_dt", date_col: str = "date"
                 ) -> DataFrame:
    """What each load left in a table: surviving rows and date span per load stamp."""
    return (df.groupBy(stamp)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("min_date"),
                 F.max(date_col).alias("max_date")))
