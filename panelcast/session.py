"""Spark session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``.
When it is unset and Spark runs in local mode (tests, a laptop), a fresh
folder under the system temporary directory is taken instead; on a cluster
an unset value is an error, because a machine-local folder would be lost
with its executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "panelcast", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder: ``spark.checkpoint.dir`` or, in local mode only, a new temporary one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="panelcast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df):
    """Cut a long lineage with a reliable checkpoint in the shared folder (survives executor loss)."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
