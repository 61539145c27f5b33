"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI arithmetic, zone-free times, AQE for
# runtime re-planning (coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillhouse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in conf.items():
        if spark.conf.isModifiable(k):  # the others only take effect when a session starts
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    It comes from ``spark.checkpoint.dir`` (or ``setCheckpointDir``) and must
    be a folder that every executor can reach; a session without one is refused.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        if not configured:
            raise RuntimeError("this job needs a shared work folder: set spark.checkpoint.dir "
                               "when the session is created")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
