"""Where jobs keep intermediate tables, sink output and stream checkpoints.

Everything goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that lineage cuts and stream checkpoints
survive the loss of any executor.  Only a local-mode session without that
setting gets a private temporary folder, which is then recorded as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster session without ``spark.checkpoint.dir``: a folder on
    one machine would not be visible to executors elsewhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tripflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
