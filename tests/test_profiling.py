"""Label profiles, top-K selection with ties, and the bounded-memory sketches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clipledger.operators import profiling, sketches
from clipledger.sources import tables as T


def labels(spark, values):
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)],
                                 "program_title string, row_id int")


def test_top_k_takes_exactly_k_and_all_above_the_cut(spark):
    df = labels(spark, ["a"] * 3 + ["b"] * 2 + ["c"] * 2 + [None] * 9)
    top = {r.program_title: r["count"] for r in profiling.top_k(df, 2).collect()}
    assert len(top) == 2 and top["a"] == 3 and set(top) <= {"a", "b", "c"}
    rows = profiling.top_k_rows(df, 2).collect()
    assert len(rows) == 5 and {r.program_title for r in rows} == set(top)
    assert all(r["count"] == top[r.program_title] for r in rows)


def test_empty_text_is_a_label_and_null_is_not(spark):
    df = labels(spark, ["", "", "x", None])
    counts = {r.program_title: r["count"] for r in profiling.value_counts(df).collect()}
    assert counts == {"": 2, "x": 1}
    assert profiling.distinct_values(df).count() == 3
    balance = profiling.class_balance(df).first()
    assert tuple(balance) == (2, 3, 1, 2)
    profile = profiling.null_ratio(df).first()
    assert tuple(profile) == (1, 4, 0.25)


def test_profiles_of_no_labelled_rows(spark):
    df = labels(spark, [None, None])
    assert tuple(profiling.class_balance(df).first()) == (0, 0, None, None)
    empty = spark.createDataFrame([], "program_title string")
    assert tuple(profiling.null_ratio(empty).first()) == (0, 0, None)


def test_rarest_first_orders_by_count(spark):
    df = labels(spark, ["a"] * 3 + ["b"] + ["c"] * 2)
    assert [r["count"] for r in profiling.rarest_first(df).collect()] == [1, 2, 3]


def test_heavy_hitters_against_exact_counts(spark):
    # One label holds a third of the rows; many labels are rare.
    values = ["hot"] * 3000 + [f"l{i % 40}" for i in range(4000)] + \
        [f"rare{i}" for i in range(2000)] + [None] * 500
    df = spark.createDataFrame([(v,) for v in values], "program_title string").repartition(7)
    phi, eps = 0.005, 0.001
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "program_title", phi, eps).collect()}
    exact = {r[0]: r[1] for r in profiling.value_counts(df).collect()}
    n = sum(exact.values())
    for label, count in exact.items():
        if count >= phi * n:
            assert label in got
        if count < (phi - eps) * n:
            assert label not in got
    for label, estimate in got.items():
        assert abs(estimate - exact[label]) <= eps * n


def test_heavy_hitters_on_stored_activity(spark):
    df = T.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), T.ACTIVITY)
    exact = {r[0]: r[1] for r in profiling.value_counts(df).collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "program_title").collect()}
    assert {k for k, v in exact.items() if v >= 0.005 * n} <= set(got)
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_distinct_estimates_within_ten_percent(spark):
    df = T.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), T.ACTIVITY)
    est = sketches.distinct_videos_by_channel_month(df)
    exact = (df.groupBy("channel_id", F.date_format("date", "yyyyMM").alias("month"))
             .agg(F.count_distinct("video_id").alias("exact")))
    joined = est.join(exact, [est.channel_id.eqNullSafe(exact.channel_id),
                              est.month.eqNullSafe(exact.month)]).collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        if r.exact == 0:
            assert r.videos_estimate == 0
        else:
            assert abs(r.videos_estimate - r.exact) <= 0.1 * r.exact


def test_table_shape_and_distinct_count_with_null(spark):
    df = labels(spark, ["a", "a", None, "b", None])
    assert tuple(profiling.table_shape(df).first()) == (5, 2)
    assert profiling.distinct_count(df, "program_title").first()[0] == 3


def test_training_sets_hold_their_own_k_classes(spark, scratch):
    from clipledger.plans.labels import save_training_sets
    values = ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 3 + ["e"] * 1 + [None] * 4
    df = labels(spark, values)
    names = save_training_sets(df, scratch, sizes=(2, 4), name_prefix="test_top")
    small = spark.table(names[2])
    large = spark.table(names[4])
    assert {r.program_title for r in small.select("program_title").distinct().collect()} == {"a", "b"}
    assert {r.program_title for r in large.select("program_title").distinct().collect()} == \
        {"a", "b", "c", "d"}
    assert small.count() == 9 and large.count() == 15
    assert {r.program_title: r["count"] for r in large.collect()}["c"] == 3


def test_daily_sketches_answer_any_range_of_days(spark, sf001, odd_dir):
    from clipledger.operators import sketches
    from clipledger.plans import labels
    from tests.conftest import duck_for
    for tables_dir in (sf001, odd_dir):
        duck = duck_for(tables_dir)
        wanted = {(c, d): n for c, d, n in duck.execute("""
            SELECT k.channel_id, k.date, count(DISTINCT a.video_id)
            FROM (SELECT DISTINCT channel_id, date FROM activity_report WHERE date IS NOT NULL) k
            JOIN activity_report a ON a.channel_id IS NOT DISTINCT FROM k.channel_id AND a.date BETWEEN k.date - 27 AND k.date
            GROUP BY 1, 2""").fetchall()}
        got = {(r.channel_id, r.date): r.videos_estimate for r in labels.active_videos_any_period_job(spark, tables_dir).collect()}
        assert got.keys() == wanted.keys()
        assert all(abs(got[k] - n) <= 0.1 * n for k, n in wanted.items())
    stored = sketches.daily_video_sketches(spark.read.parquet(f"{odd_dir}/activity_report.parquet"))
    exact, = duck.execute("SELECT count(DISTINCT video_id) FROM activity_report WHERE date BETWEEN '2023-08-01' AND '2023-09-15'").fetchone()
    assert abs(sketches.active_videos(stored, "2023-08-01", "2023-09-15").first()[0] - exact) <= 0.1 * exact
