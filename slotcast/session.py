"""Session helpers: a shared checkpoint folder and scratch folders under it."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    On a cluster the setting names a shared file system. Only a local-mode session that
    lacks it (tests, laptops) gets a fresh temporary folder; any other session must set it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for cluster runs")
        configured = tempfile.mkdtemp(prefix="slotcast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/slotcast-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used before a result feeds several expensive consumers (model fits, fold loops), so a
    lost executor recomputes from the checkpoint rather than from the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return a plan that reads it.

    Like :func:`cut_lineage`, but compressed, and readers take only the columns they need. The rows
    come back in no particular order.
    """
    path = scratch_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``{base}/{name}.parquet``."""
    return os.path.join(base, f"{name}.parquet")
