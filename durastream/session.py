"""Session helpers: table loading and shared scratch space.

Jobs that must write intermediate tables, staged files or streaming
checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir`` so that every executor can reach them and lost
executors can be replaced without losing work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own, because on a cluster a
    machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="durastream-")
    spark.conf.set(CHECKPOINT_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def local_path(path: str) -> str:
    """``path`` as Python's own file functions take it: a ``file:`` URI without its scheme."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/durastream/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path
