"""Spark session defaults and shared folders for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the pipeline relies on: UTC rendering, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for the decoder.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication keys, open windows) lives in RocksDB,
    # off the JVM heap, so a day of keys does not pressure executors.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A busy client's requests are joined to sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str | None = None, app_name: str = "logtide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the pipeline's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is created and
    registered; on a cluster the setting is required, because executors must
    all see the folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="logtide-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job
    (output tables, stream checkpoints). Never reused, never removed here."""
    return os.path.join(checkpoint_root(spark), "logtide", f"{name}-{uuid.uuid4().hex[:12]}")
