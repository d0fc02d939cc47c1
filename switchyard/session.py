"""Where jobs keep intermediate tables and streaming progress.

Jobs cut long lineages by writing a table into the shared folder the cluster
names in ``spark.checkpoint.dir``. On a local session without that setting a
fresh private folder is created for the session, so tests and single-machine
runs work; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local,
    a new folder is made and recorded as the session's checkpoint folder.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="switchyard-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
