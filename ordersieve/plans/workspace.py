"""Where jobs keep intermediate tables.

Intermediate tables, stream checkpoints and merge state go under the
shared folder the cluster names in ``spark.checkpoint.dir``, so they
survive the loss of any executor. A job never picks a machine-local
folder by itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """No shared folder is configured for intermediate data."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, where the machine's own
    disk is all there is, a new temporary folder is taken and set as the
    session's checkpoint folder. On a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordersieve-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise WorkspaceError("set spark.checkpoint.dir to a folder shared by the cluster")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fixed folder for one job's state, shared between its runs."""
    return f"{shared_dir(spark)}/ordersieve/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; earlier runs are left alone."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex}"
