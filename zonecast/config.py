"""Defaults shared by the jobs, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default study settings: the airport and the next zone, a mid-month start.
DEFAULT_TREATED_ZONES = (132, 138)
DEFAULT_INTERVENTION = "2024-01-15 00:00:00"
DEFAULT_FORECAST_ZONE = 132
DEFAULT_TRAIN_CUTOFF = "2024-01-25 00:00:00"
DEFAULT_TRAIN_FRACTION = 0.8
SEED = 42


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, and the session's
    checkpoint folder is then set to it; on a cluster the setting is required,
    because a machine-local folder would not be visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonecast-"))
        base = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "zonecast", *parts)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def source_folder(spark: SparkSession, kind: str, name: str, data_dir: str) -> str:
    """The folder of what the job ``name`` keeps for the tables in ``data_dir``, the same in every run."""
    source = data_dir.rstrip("/") if ":" in data_dir else os.path.abspath(data_dir)
    return work_dir(spark, kind, name, hashlib.sha1(source.encode()).hexdigest()[:12])


def table_path(data_dir: str, table: str) -> str:
    """Path of an input table stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")
