"""Correlation, the label classifier and the view regression."""

from __future__ import annotations

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clipledger.operators.correlation import (complete_rows, correlation_matrix,
                                              correlation_pairs)
from clipledger.operators.profiling import top_k_rows
from clipledger.plans import models, reports
from clipledger.sources import tables as T


def test_correlation_signs_and_constant_columns(spark):
    df = spark.createDataFrame([(x, 2 * x, -x, 5) for x in (1, 2, 3)], "x int, y int, z int, w int")
    got = {(r.column_a, r.column_b): r.correlation
           for r in correlation_pairs(df, ["x", "y", "z", "w"]).collect()}
    assert math.isclose(got[("x", "y")], 1.0) and math.isclose(got[("x", "z")], -1.0)
    assert got[("x", "w")] is None and got[("w", "w")] is None and got[("x", "x")] == 1.0
    assert got[("y", "z")] == got[("z", "y")]
    one_row = correlation_pairs(df.limit(1), ["x", "y"]).collect()
    assert all(r.correlation is None for r in one_row)


def test_correlation_matrix_agrees_with_pairs(spark, sf001):
    df = T.read_table(spark, sf001, T.ACTIVITY)
    cols = ["views", "likes", "watch_time_minutes"]
    matrix = correlation_matrix(df, cols).toArray()
    complete = complete_rows(df.select(*cols))
    pairs = {(r.column_a, r.column_b): r.correlation
             for r in correlation_pairs(complete, cols).collect()}
    assert math.isclose(matrix[0][1], pairs[("views", "likes")], rel_tol=1e-6)


def test_label_classifier_beats_majority_and_reloads(spark, sf001, scratch):
    dataset = top_k_rows(T.read_table(spark, sf001, T.ACTIVITY), 200)
    training, held_out = models.split_by_day(dataset)
    model = models.fit_label_model(training)
    model.write().overwrite().save(f"{scratch}/model")
    predictions = models.predict_labels(PipelineModel.load(f"{scratch}/model"), held_out)
    assert predictions.count() == held_out.select("video_id", "video_title").distinct().count()
    scored = held_out.join(predictions, [held_out.video_id.eqNullSafe(predictions.video_id),
                                         held_out.video_title.eqNullSafe(predictions.video_title)])
    accuracy = scored.agg(F.avg((F.col("program_title") == F.col("predicted_label"))
                                .cast("double"))).first()[0]
    majority = training.groupBy("program_title").count().orderBy(F.desc("count")).first()[0]
    baseline = held_out.agg(F.avg((F.col("program_title") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.5 and accuracy > baseline


def test_view_regression_halves_the_mean_error(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    daily = reports.daily_video_country_report(T.read_table(spark, sf, T.ACTIVITY),
                                               T.read_table(spark, sf, T.REVENUE))
    training, held_out = models.split_by_day(models.regression_frame(daily))
    predictions = models.predict_views(models.fit_views_model(training), held_out)
    assert predictions.where(F.col("predicted_views").isNull()
                             | F.isnan("predicted_views")).count() == 0
    mean = training.agg(F.avg("views")).first()[0]
    joined = held_out.join(predictions, ["date", "channel_id", "video_id", "country_code"])
    mse, base = joined.agg(F.avg((F.col("views") - F.col("predicted_views")) ** 2),
                           F.avg((F.col("views") - F.lit(mean)) ** 2)).first()
    assert mse <= 0.5 * base
