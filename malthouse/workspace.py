"""Where jobs keep the tables they write: a folder under the cluster's checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    On a cluster the setting must name a shared file system. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="malthouse-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_workdir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/malthouse/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet location of a named input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
