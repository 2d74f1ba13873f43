"""Modelling jobs: correlation of activity measures, a program-label classifier and a
daily view-count regression, all with MLlib pipelines that are saved for re-scoring.

The label classifier hashes a video's id and title words into a sparse
feature vector and fits multinomial Naive Bayes: one aggregation pass per
fit, whatever the number of rows.  The regression is a least-squares fit of
views on the daily measures that accompany them (solved from one pass of
summary statistics), with predictions floored at zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger import schemas
from clipledger.operators.correlation import complete_rows, correlation_pairs
from clipledger.operators.profiling import top_k_rows
from clipledger.plans.reports import daily_video_country_report
from clipledger.session import fresh_folder
from clipledger.sources import tables as T

HOLDOUT_FROM = dt.date(2023, 10, 1)
LABEL = "program_title"


def activity_correlations(activity: DataFrame) -> DataFrame:
    """Correlation of every pair of the 31 numeric activity columns over complete rows."""
    return correlation_pairs(complete_rows(activity), schemas.ACTIVITY_NUMERIC)


def split_by_day(df: DataFrame, holdout_from=HOLDOUT_FROM):
    """Training rows (before the day) and held-out rows (on or after); NULL dates unused."""
    return (df.where(F.col("date") < F.lit(holdout_from)),
            df.where(F.col("date") >= F.lit(holdout_from)))


def title_tokens(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: the video id and the title's words (split on spaces and punctuation)."""
    words = F.split(F.lower(F.coalesce(F.col("video_title"), F.lit(""))), r"[\s\p{Punct}]+")
    words = F.filter(words, lambda w: w != "")
    vid = F.array(F.concat(F.lit("id:"), F.coalesce(F.col("video_id"), F.lit(""))))
    return df.withColumn("tokens", F.concat(vid, words))


def label_pipeline(num_features: int = 1 << 14) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=0.1),
    ])


def fit_label_model(training: DataFrame) -> PipelineModel:
    """Fit the label pipeline; its input is kept for the indexer and Naive Bayes passes."""
    rows = title_tokens(training.select("video_id", "video_title", LABEL)).persist()
    try:
        return label_pipeline().fit(rows)
    finally:
        rows.unpersist()


def predict_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One prediction per distinct (video_id, video_title) of ``rows``."""
    pairs = rows.select("video_id", "video_title").distinct()
    scored = model.transform(title_tokens(pairs))
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return back.transform(scored).select("video_id", "video_title", "predicted_label")


REGRESSION_FEATURES = ("likes", "subscribers_gained", "watch_time_minutes",
                       "estimated_partner_revenue", "ad_impressions")


def regression_frame(daily: DataFrame) -> DataFrame:
    """Daily rows with views, NULL measures as 0 plus a presence flag per measure."""
    cols = []
    for c in REGRESSION_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNotNull().cast("double").alias(f"has_{c}"))
    return daily.where(F.col("date").isNotNull() & F.col("views").isNotNull()).select(
        "date", "channel_id", "video_id", "country_code",
        F.col("views").cast("double").alias("views"), *cols)


def views_pipeline() -> Pipeline:
    inputs = [f"{p}_{c}" for c in REGRESSION_FEATURES for p in ("f", "has")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="views", regParam=0.0,
                         standardization=True),
    ])


def fit_views_model(training: DataFrame) -> PipelineModel:
    """Fit the regression; its input is kept for the summary and solver passes."""
    rows = training.persist()
    try:
        return views_pipeline().fit(rows)
    finally:
        rows.unpersist()


def predict_views(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    value = F.greatest(F.lit(0.0), F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0)))
    return scored.select("date", "channel_id", "video_id", "country_code",
                         value.alias("predicted_views"))


# ---------------------------------------------------------------- jobs over a tables folder

def correlation_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric activity columns over complete rows."""
    return activity_correlations(T.read_table(spark, tables_dir, T.ACTIVITY))


def program_title_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the top-200 class rows before the hold-out day, save, predict held-out videos."""
    dataset = top_k_rows(T.read_table(spark, tables_dir, T.ACTIVITY), 200)
    training, held_out = split_by_day(dataset)
    model = fit_label_model(training)
    path = f"{fresh_folder(spark, 'program_title_classifier')}/model"
    model.write().overwrite().save(path)
    return predict_labels(PipelineModel.load(path), held_out)


def view_count_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit daily views per video and country before the hold-out day, save, predict after."""
    daily = daily_video_country_report(T.read_table(spark, tables_dir, T.ACTIVITY),
                                       T.read_table(spark, tables_dir, T.REVENUE))
    training, held_out = split_by_day(regression_frame(daily))
    model = fit_views_model(training)
    path = f"{fresh_folder(spark, 'view_count_regression')}/model"
    model.write().overwrite().save(path)
    return predict_views(PipelineModel.load(path), held_out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMERIC = list(schemas.ACTIVITY_NUMERIC)
_COMPLETE = " AND ".join(
    [f"{f.name} IS NOT NULL" for f in schemas.ACTIVITY.fields]
    + ["source_file IS NOT NULL"]
    + [f"NOT isnan({f.name})" for f in schemas.ACTIVITY.fields
       if f.dataType.typeName() == "double"])


def _pair_sql(a: str, b: str) -> str:
    """One output row: the correlation of columns ``a`` and ``b`` over complete rows."""
    value = "1.0" if a == b else (
        f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))))")
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
            f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN {value} END AS correlation FROM c")


CORRELATION_PAIRS_SQL = (
    f"WITH c AS (SELECT * FROM activity_report WHERE {_COMPLETE})\n"
    + "\nUNION ALL\n".join(_pair_sql(a, b) for a in _NUMERIC for b in _NUMERIC))
