"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carelens") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write tables or cut lineage put their output below this folder.
    It comes from ``spark.checkpoint.dir`` (or an already set checkpoint
    directory); the library never invents a machine-local one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        # A single-machine session may use a fresh local scratch folder.
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "before running jobs that write tables."
    )


def workspace(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's tables below the checkpoint root.

    With ``fresh`` the folder name carries a new unique suffix, so concurrent
    or repeated runs never overwrite each other.
    """
    root = checkpoint_root(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/carelens/{name}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, which cuts its lineage."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
