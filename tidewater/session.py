"""Session helpers: scratch folders and table loading.

Jobs that write intermediate or output tables need a shared folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; jobs
read that setting and create their own run folders beneath it. Only a local
session without the setting gets a fresh folder under the system temp area.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` when set. A local-mode session without it
    gets a new temporary folder, registered as the context's checkpoint
    folder so ``DataFrame.checkpoint`` works too. A cluster session without
    the setting is an error: a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their intermediate and output tables")
    local = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
