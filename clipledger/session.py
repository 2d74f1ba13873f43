"""Session construction and shared-folder resolution."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "clipledger",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    The session zone is pinned to UTC so that date keys and load stamps do not
    depend on the machine's zone; adaptive execution is on so joins switch to
    broadcast only after the runtime size of a side is known, skewed shuffle
    partitions are split and small ones coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate tables into.

    This is the checkpoint folder the cluster names (``spark.checkpoint.dir``),
    falling back to the SQL warehouse, which is shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/clipledger/{job}/{uuid.uuid4().hex}"
