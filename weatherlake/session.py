"""Where jobs write: a shared folder taken from the session.

Jobs that land tables (staging appends, fact tables, rejects, models) write
below ``spark.checkpoint.dir``, the folder a cluster shares between driver and
executors.  Each run takes a fresh sub-folder so that runs never overwrite one
another.  Only a local session without that setting gets a temporary folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job output, from ``spark.checkpoint.dir``; also made the checkpoint folder.

    A local session without the setting gets a fresh temporary folder.  On a
    cluster the setting is required, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="weatherlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under :func:`work_dir`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
