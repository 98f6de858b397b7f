"""Session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder by themselves. Output snapshots and streaming checkpoints
go under, in order of preference:

1. the Spark setting ``spark.tagpulse.outputDir``;
2. ``tagpulse`` inside the checkpoint directory that the cluster names in
   ``spark.checkpoint.dir`` (or that was set with ``SparkContext.setCheckpointDir``);
3. ``tagpulse`` inside the session's table warehouse, ``spark.sql.warehouse.dir``.

All of them must be shared storage on a cluster (HDFS, an object store or a network file system).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tagpulse.outputDir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tagpulse", **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution re-plans shuffles at run time: it coalesces small shuffle partitions and
    splits skewed ones. Hot hashtags are absorbed by partial aggregation before any shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes the shuffle files of each query when the query ends. Otherwise they stay until the
    driver happens to collect its garbage, so a job of many large steps would hold those of all steps."""
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory of the session, or None when none is set."""
    jsc = spark.sparkContext._jsc
    found = jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Root folder for snapshots, tables and stream checkpoints written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if shared:
        return shared.rstrip("/") + "/tagpulse"
    raise RuntimeError(
        f"No shared output folder: set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to shared storage"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of a job; each run publishes new versions of its outputs there."""
    return f"{output_root(spark)}/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, named by time and a random suffix."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
