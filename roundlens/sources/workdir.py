"""Shared work folders for written tables, models and stream checkpoints.

Jobs that must write (CSV hand-off, quarantine table, models, incremental
store, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that is a shared file system every
executor and a restarted driver can reach. Only a local-mode session with
no such setting gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for an unset local session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roundlens-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/roundlens/{job}/{uuid.uuid4().hex}"


def stored_rows(frame: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write rows to a new shared folder and read them back."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.parquet(path)
