"""Shared work folders of a session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then registered as its
    checkpoint folder; a cluster session must name a shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="framewise-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    base = shared_dir(spark)
    if "://" not in base:
        base = os.path.abspath(base)
        os.makedirs(base, exist_ok=True)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
