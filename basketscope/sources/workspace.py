"""Shared work folders for written tables and checkpoints.

Jobs that write tables (reports, curated tables, stores kept between
deliveries) and jobs that cut lineage with ``checkpoint()`` use the
folder the cluster names in ``spark.checkpoint.dir``, which must be on
storage every executor and the driver can reach.  Each run takes a new,
uniquely named sub-folder, so nothing written earlier is touched.
A local session without that setting gets a fresh folder under the
system temporary directory; a cluster session without it is an error,
because a machine-local folder would not survive the loss of a node.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(HDFS, S3, ...) that all executors can reach"
        )
    local = tempfile.mkdtemp(prefix="basketscope-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output, under the shared root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/basketscope/{name}-{uuid.uuid4().hex}"
