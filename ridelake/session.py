"""Spark session settings and the shared scratch area used by the jobs.

Every job in this package works in UTC: dates such as ``trip_date`` are UTC
calendar dates, and streams key their watermarks on UTC instants.  The
session time zone is pinned to UTC whenever a table is loaded.

Jobs that cut lineage, checkpoint streams or write intermediate tables put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
must be a shared file system (HDFS, S3, ...); the setting is read from the
session and only filled in with a fresh local folder when it is unset, as in
local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ridelake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so date and hour functions read UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise makes
    a private local folder and registers it as the checkpoint directory.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    # Only when nothing is configured (local use): a private folder, registered
    # as the context's checkpoint directory so later calls find it there.
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="ridelake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    path = f"{scratch_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and cut its lineage.

    Used where a result feeds several branches of a plan (so it is computed
    once) and inside iterative jobs (so plans do not grow per round).  The
    checkpoint is reliable: it survives the loss of the executor that
    computed it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
