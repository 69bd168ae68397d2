"""Where jobs put intermediate and output tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint`` uses), each run under a fresh
subfolder so reruns never clobber or delete earlier output. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only for a
    local master that has none configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
            )
        configured = tempfile.mkdtemp(prefix="cohortlab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, "jobs", job, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def write_and_read(df, path: str, mode: str = "errorifexists"):
    """Write ``df`` as Parquet at ``path`` and continue from the written
    table (its lineage cut), reading it back with the known schema so no
    inference pass is needed."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
