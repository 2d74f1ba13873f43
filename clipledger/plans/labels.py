"""Label profiling and training-set jobs over the activity report.

The modelling label is ``program_title``: most rows lack it and the rest are
heavily skewed (one label can hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipledger.operators import profiling, sketches
from clipledger.session import fresh_folder
from clipledger.sinks.tables import replace_table
from clipledger.sources import tables as T

TRAINING_SET_SIZES = (200, 400)


def save_training_sets(activity: DataFrame, location_root: str,
                       sizes=TRAINING_SET_SIZES, name_prefix: str = "activity_top") -> dict:
    """Save one training table per K: the rows of the K largest classes, plus ``count``.

    The largest K is selected from the activity rows; each smaller K is then
    selected from the table just saved, whose ``count`` column carries the
    class sizes.  Ties break on the label in both, so the smaller table's
    classes are exactly the top-K of the whole report, read from a fraction of
    the rows.
    """
    spark = activity.sparkSession
    names = {}
    source = None
    for k in sorted(sizes, reverse=True):
        name = f"{name_prefix}{k}_class_dataset"
        if source is None:
            rows = profiling.top_k_rows(activity, k)
        else:
            chosen = (source.select("program_title", "count").distinct()
                      .orderBy(F.col("count").desc(), F.col("program_title").asc()).limit(k))
            rows = source.join(F.broadcast(chosen.select("program_title")), "program_title",
                               "left_semi")
        replace_table(rows, name, f"{location_root}/{name}",
                      comment=f"Labelled activity rows of the {k} most frequent program labels")
        names[k] = name
        source = spark.table(name)
    return names


def under_sampled(activity: DataFrame, k: int = 200, seed: int = 17) -> DataFrame:
    """As many random rows of each of the ``k`` most frequent labels as the smallest of them has.

    Every row draws a number and each label's lowest draws are kept.  Rows that
    draw far too high to be among them (by over eight standard deviations) are
    dropped in the scan, so only little more than the result is shuffled and
    ranked.
    """
    everything = Window.partitionBy()  # over the k chosen labels only
    chosen = profiling.top_k(activity, k).withColumn("_size", F.min("count").over(everything))
    enough = F.col("_size") + 8 * F.sqrt("_size") + 50
    drawn = (profiling.labelled(activity).withColumn("_draw", F.rand(seed))
             .join(F.broadcast(chosen), profiling.LABEL).where(F.col("_draw") * F.col("count") <= enough))
    place = F.row_number().over(Window.partitionBy(profiling.LABEL).orderBy("_draw"))
    return drawn.withColumn("_place", place).where("_place <= _size").select(*activity.columns)


def backfill_labels(activity: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The activity rows with missing program labels filled where the video has one known label.

    A video's known labels are those of its other activity rows and its content
    names in the catalogue.  With none or several the label stays NULL.
    ``label_filled`` marks the filled rows.  Only unlabelled rows are joined.
    """
    video = ["channel_id", "video_id"]
    known = (profiling.labelled(activity).select(*video, F.col(profiling.LABEL).alias("_label"))
             .unionByName(catalogue.where(F.col("cnts_nm").isNotNull()).select(*video, F.col("cnts_nm").alias("_label")))
             .groupBy(*video).agg(F.min("_label").alias("_label"), F.max("_label").alias("_last"))
             .where("_label = _last").drop("_last"))
    filled = (activity.where(F.col(profiling.LABEL).isNull()).join(known, video, "left")
              .withColumns({profiling.LABEL: F.col("_label"), "label_filled": F.col("_label").isNotNull()}))
    return (profiling.labelled(activity).withColumn("label_filled", F.lit(False))
            .unionByName(filled.select(*activity.columns, "label_filled")))


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.ACTIVITY)


def label_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the activity report lacks the program label."""
    return profiling.null_ratio(_activity(spark, tables_dir))


def label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per program label, unlabelled rows dropped."""
    return profiling.value_counts(_activity(spark, tables_dir))


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of label classes, labelled rows and the smallest and largest class."""
    return profiling.class_balance(_activity(spark, tables_dir))


def top_k_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent program labels with their row counts."""
    return profiling.top_k(_activity(spark, tables_dir), 200)


def labels_rarest_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every program label with its rows, rarest first."""
    return profiling.rarest_first(_activity(spark, tables_dir))


def distinct_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct program labels, NULL included once."""
    return profiling.distinct_values(_activity(spark, tables_dir))


def top_k_class_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the K = 200 and K = 400 training tables; return the K = 200 one."""
    names = save_training_sets(_activity(spark, tables_dir), fresh_folder(spark, "training_sets"))
    return spark.table(names[200])


def undersampled_class_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return a training table with equally many rows of each of the 200 largest classes."""
    name = "activity_balanced200_class_dataset"
    replace_table(under_sampled(_activity(spark, tables_dir)), name, f"{fresh_folder(spark, 'training_sets')}/{name}",
                  comment="Equally many labelled activity rows of the 200 most frequent program labels")
    return spark.table(name)


def program_label_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return the activity report with program labels recovered from the same video."""
    name = "activity_backfilled_labels"
    replace_table(backfill_labels(_activity(spark, tables_dir), T.read_table(spark, tables_dir, T.CATALOGUE)),
                  name, f"{fresh_folder(spark, 'label_backfill')}/{name}",
                  comment="Activity report with missing program labels filled from the same video")
    return spark.table(name)


def approx_top_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy program labels (at least 0.5 % of rows) and their estimated counts."""
    return sketches.heavy_hitters(_activity(spark, tables_dir), "program_title",
                                  phi=0.005, epsilon=0.001)


def approx_distinct_videos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct videos per channel and month."""
    return sketches.distinct_videos_by_channel_month(_activity(spark, tables_dir))


def active_videos_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active videos in the 28 days up to each channel's day, from stored daily sketches."""
    folder = fresh_folder(spark, "video_sketches")
    sketches.daily_video_sketches(_activity(spark, tables_dir)).write.parquet(folder)
    return sketches.trailing_active_videos(spark.read.parquet(folder), 28)


def table_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the activity report, the first check after a load."""
    return profiling.table_shape(_activity(spark, tables_dir))


def distinct_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct program labels, NULL counting as one."""
    return profiling.distinct_count(_activity(spark, tables_dir), "program_title")


def limit_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview: any 10 rows of the activity report."""
    return _activity(spark, tables_dir).limit(10)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE program_title IS NULL) AS null_rows, count(*) AS total_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE program_title IS NULL) / count(*) END AS null_ratio
FROM activity_report
"""

LABEL_COUNTS_SQL = """
SELECT program_title, count(*) AS count FROM activity_report
WHERE program_title IS NOT NULL GROUP BY program_title
"""

CLASS_BALANCE_SQL = f"""
SELECT count(*) AS classes, coalesce(sum(count), 0)::BIGINT AS labelled_rows,
       min(count) AS min_count, max(count) AS max_count
FROM ({LABEL_COUNTS_SQL})
"""

LABELS_RAREST_FIRST_SQL = LABEL_COUNTS_SQL

DISTINCT_LABELS_SQL = "SELECT DISTINCT program_title FROM activity_report"

TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 46 AS columns FROM activity_report"

DISTINCT_COUNT_SQL = """
SELECT count(*) AS distinct_values FROM (SELECT DISTINCT program_title FROM activity_report)
"""

PROGRAM_LABEL_BACKFILL_SQL = """
WITH k AS (
  SELECT channel_id, video_id, min(label) AS label
  FROM (SELECT channel_id, video_id, program_title AS label FROM activity_report
        UNION ALL SELECT channel_id, video_id, cnts_nm FROM video_catalog)
  WHERE label IS NOT NULL GROUP BY ALL HAVING count(DISTINCT label) = 1)
SELECT a.* REPLACE (coalesce(a.program_title, k.label) AS program_title),
       a.program_title IS NULL AND k.label IS NOT NULL AS label_filled
FROM activity_report a LEFT JOIN k ON a.channel_id = k.channel_id AND a.video_id = k.video_id
"""
