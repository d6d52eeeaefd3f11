"""Session settings and the shared work folder.

Jobs that write tables, models or stream checkpoints put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared storage
that every executor and the driver can reach. Each run takes a fresh
sub-folder, so a job never touches folders it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution with skew handling, UTC
# timestamps, Arrow for pandas exchange and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "zonecast", conf: dict | None = None) -> SparkSession:
    """Create or return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The value comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder; a cluster session
    without it is an error, because a machine-local folder would be invisible
    to executors.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_CONF) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running zonecast jobs on a cluster")
        root = tempfile.mkdtemp(prefix="zonecast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/zonecast/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
