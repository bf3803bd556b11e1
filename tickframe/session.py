"""Spark session helpers and the shared storage location of the jobs.

Jobs that persist tables (the price store, the feature table, reports,
streaming checkpoints) write under a *store root*.  On a cluster that root
must be a shared file system, so it is taken from the session:

* ``tickframe.store.dir`` when the user sets it, otherwise
* ``<spark.checkpoint.dir>/tickframe-store``.

``spark.checkpoint.dir`` is only set here when the session leaves it unset
(local runs and tests); a cluster's own setting is never overridden.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "tickframe.store.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickframe", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the panel jobs.

    Adaptive execution is on so that shuffle partitions coalesce at small
    scale and skewed joins split at large scale; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset
    and the session runs on this machine alone."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("executors on other machines need a shared folder: set spark.checkpoint.dir "
                             f"(and {STORE_CONF}, if stored tables belong elsewhere)")
        configured = tempfile.mkdtemp(prefix="tickframe-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def cut(df):
    """Materialise ``df`` in the session's checkpoint folder and cut its
    lineage, so later stages neither recompute it nor lose it with an
    executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep their tables."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tickframe-store"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of one input table below a tables folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
