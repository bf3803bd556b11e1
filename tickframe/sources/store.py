"""Stored tables with atomic replacement.

A stored table is a folder of immutable versions, ``<table>/v=<stamp>``.
A replace writes a complete new version and readers always pick the newest
version that finished (Spark's ``_SUCCESS`` marker), so a reader never sees
a half-written table and a plan never overwrites the path it reads from.
Old versions are left in place for the operator's retention policy; this
module never deletes anything.

Appends (the nightly session load) add files to the newest version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Finished versions of a stored table, oldest first."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                names.append(p.getName())
    return [f"{table.rstrip('/')}/{n}" for n in sorted(names)]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest finished version of a stored table, or None."""
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table``; returns its path."""
    now = time.time_ns() // 1_000_000
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1000)) + f"{now % 1000:03d}"
    path = f"{table.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_to_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Append rows to the current version (creating the first one if needed)."""
    current = latest_version(df.sparkSession, table)
    if current is None:
        return replace_table(df, table, partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(current)
    return current


def read_table_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one version folder of a stored table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stored(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest finished version of a stored table, or None if absent."""
    current = latest_version(spark, table)
    if current is None:
        return None
    return read_table_version(spark, current, schema)
