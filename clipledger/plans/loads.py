"""Loading landed report files into partitioned tables.

A *feed* describes one daily report: its declared columns (bound by position),
whether files carry a header line, the partition key derived from ``date``
and whether rows are stamped with the load instant.  Batch loads and the
streaming ingest share the same feed definition, header flag included.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger import schemas
from clipledger.functions.dates import day_key, load_stamp, month_number
from clipledger.sinks.tables import replace_table
from clipledger.sources.landing import read_landed


@dataclass(frozen=True)
class Feed:
    """One daily report feed and the table it loads into."""

    name: str
    schema: StructType
    key: str
    key_pattern: str | None
    stamped: bool
    comment: str
    header: bool = True
    # Values may hold quoted line breaks; False lets large files be split.
    multi_line: bool = True

    @property
    def columns(self) -> list[str]:
        out = list(self.schema.fieldNames()) + [self.key]
        return out + ["record_insert_dt"] if self.stamped else out

    def key_column(self):
        """``month`` as the month number (INT) or the date formatted with ``key_pattern``."""
        if self.key_pattern is None:
            return month_number("date")
        return day_key("date", self.key_pattern)

    def keyed(self, rows: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
        """The feed's rows in declared order plus the partition key (and load stamp)."""
        cols = [F.col(c) for c in self.schema.fieldNames()] + [self.key_column().alias(self.key)]
        if self.stamped:
            cols.append(load_stamp(as_of).alias("record_insert_dt"))
        return rows.select(*cols)

    def table_schema(self) -> StructType:
        extra = "INT" if self.key_pattern is None else "STRING"
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}"
                        for f in self.schema.fields)
        ddl += f", {self.key} {extra}"
        if self.stamped:
            ddl += ", record_insert_dt TIMESTAMP"
        return schemas.struct(ddl)


REVENUE_FEED = Feed("revenue", schemas.REVENUE, "month", None, False,
                    "Daily estimated revenue per video, partitioned by month number")
ACTIVITY_FEED = Feed("activity", schemas.ACTIVITY, "partition_dt", "yyyyMM", True,
                     "Daily activity per video, partitioned by year-month, stamped per load")
DEMOGRAPHICS_FEED = Feed("demographics", schemas.DEMOGRAPHICS, "month", None, False,
                         "Daily audience shares per video, partitioned by month number")
# The streaming audience table keys rows by two-digit month text.
DEMOGRAPHICS_STREAM_FEED = Feed("demographics", schemas.DEMOGRAPHICS, "month", "MM", False,
                                "Daily audience shares per video, partitioned by two-digit month")
# The streaming activity table is stamped per appended micro-batch.
ACTIVITY_STREAM_FEED = ACTIVITY_FEED


def read_feed(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Every landed file of ``feed`` under ``folder``, bound to the declared columns."""
    return read_landed(spark, folder, feed.schema, header=feed.header,
                       multi_line=feed.multi_line)


def load_report(spark: SparkSession, feed: Feed, folder: str, table_name: str, location: str,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Replace table ``table_name`` with every landed file of ``feed``, partitioned by its key.

    Rows are rebalanced on the key before writing, so each partition gets a
    few large files and a busy month is split over several tasks.  Returns the
    stored table with the feed's columns in order.
    """
    rows = feed.keyed(read_feed(spark, feed, folder), as_of)
    replace_table(rows, table_name, location,
                  partition_by=[feed.key], comment=feed.comment)
    return spark.table(table_name).select(*feed.columns)
