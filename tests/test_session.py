"""Where jobs put their output."""

from __future__ import annotations

from clipledger.session import fresh_folder, shared_root


def test_job_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/clipledger/job/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    assert root == (configured.rstrip("/") if configured else current.rsplit("/", 1)[0])


def test_session_is_pinned_to_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
