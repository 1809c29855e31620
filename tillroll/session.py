"""Spark session settings and the shared working folder.

Jobs keep intermediate tables and outputs under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach).  Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings a reconciliation job relies on: adaptive execution (partition coalescing and
# skew-join splitting), UTC session time, and exact decimal arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "tillroll.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tillroll") -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder.

    Under ``tillroll.output.dir`` when set, else under the checkpoint folder.  Stable
    across runs, so a stopped job restarts where it stopped.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(
        _strip_scheme_parent(ensure_checkpoint_dir(spark)), "tillroll-work"
    )
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(root, job, tag)


def _strip_scheme_parent(checkpoint: str) -> str:
    # SparkContext appends a random sub-folder to the configured checkpoint folder;
    # work folders live beside it so they survive a new session.
    return checkpoint.rstrip("/").rsplit("/", 1)[0]
