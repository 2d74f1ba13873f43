"""Restartable streaming ingest of landed report files.

Each new file under the landing folder is read exactly once (the file source
records seen files in the checkpoint), keyed like the batch load and appended
to a partitioned Parquet table whose commit log makes the append exactly-once.
Restarting from the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipledger.plans.loads import REVENUE_FEED, Feed
from clipledger.sources.landing import LANDING_CSV_OPTIONS


def feed_stream(spark: SparkSession, feed: Feed, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of every file landed under ``folder``, keyed and stamped like the load.

    The stamp (``record_insert_dt``) is the micro-batch's instant, shared by
    the rows appended together.
    """
    reader = (spark.readStream.schema(feed.schema).options(**LANDING_CSV_OPTIONS)
              .option("header", feed.header).option("multiLine", feed.multi_line)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feed.keyed(reader.csv(folder))


def start_feed_ingest(spark: SparkSession, feed: Feed, folder: str, table_path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending ``feed``'s landed files to the table at ``table_path``.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps running with ``processing_time`` triggers.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    # No shuffle: a day's file belongs almost wholly to one month, so each
    # reading task writes about one file, and a large file is never funnelled
    # into a single writing task.
    writer = (feed_stream(spark, feed, folder, max_files_per_trigger).writeStream.format("parquet")
              .partitionBy(feed.key).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start(table_path)


def run_feed_ingest(spark: SparkSession, feed: Feed, folder: str, table_path: str,
                    checkpoint: str) -> None:
    """One scheduled run: ingest everything landed so far, then stop."""
    start_feed_ingest(spark, feed, folder, table_path, checkpoint).awaitTermination()


def read_ingested(spark: SparkSession, feed: Feed, table_path: str) -> DataFrame:
    """The ingested table, with the partition key typed as declared (``07`` stays text)."""
    return spark.read.schema(feed.table_schema()).parquet(table_path).select(*feed.columns)


def start_channel_revenue(spark: SparkSession, folder: str, sums_path: str, checkpoint: str) -> StreamingQuery:
    """Add the revenue files landed under ``folder`` since the last run to the totals, then stop.

    Each micro-batch stores its own sums per channel and day in a folder named
    after the batch, which a repeated batch replaces, so no file counts twice.
    Late rows just add to their day; no state is kept between batches.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("channel_id", "date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("estimated_partner_revenue").cast("double")).alias("estimated_partner_revenue"))
        sums.write.mode("overwrite").parquet(f"{sums_path}/batch={batch_id}")
    return (feed_stream(spark, REVENUE_FEED, folder).writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def channel_revenue(spark: SparkSession, sums_path: str) -> DataFrame:
    """Current rows and partner revenue per channel and day, over all files read so far."""
    sums = spark.read.schema("channel_id STRING, date DATE, rows BIGINT, estimated_partner_revenue DOUBLE").parquet(sums_path)
    return sums.groupBy("channel_id", "date").agg(
        F.sum("rows").alias("rows"), F.sum("estimated_partner_revenue").alias("estimated_partner_revenue"))
