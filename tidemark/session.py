"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "tidemark", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; the session time zone is UTC
    because every timestamp in the sales and API data is UTC. The master and the
    number of shuffle partitions stay as submitted unless they are given.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: day boundaries and literals are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Jobs write intermediate and output tables under it, so that they survive the
    loss of an executor and cut long lineages. It must be a location every
    executor can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and work tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run's table."""
    return f"{checkpoint_root(spark)}/tidemark-work/{label}-{uuid.uuid4().hex}"
