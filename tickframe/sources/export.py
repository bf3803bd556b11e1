"""Writing results out: header-bearing CSV reports and relational tables.

Reports are one row per member or sector, so a report is written as a
single CSV file for people to open; tables for a database go through
Spark's JDBC writer, which inserts from every partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JDBC_MODES = ("overwrite", "append")


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with one header row and no index column; NULL is
    an empty field.  Fails rather than replace an existing report."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(path))
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`export_csv`; empty fields are NULL."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "").csv(path)


def export_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to a database table, replacing it or appending to it.

    ``overwrite`` truncates instead of dropping when the table exists, so
    its definition and grants survive; ``append`` inserts rows as they are.
    """
    if mode not in JDBC_MODES:
        raise ValueError(f"mode must be one of {JDBC_MODES}, not {mode!r}")
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", mode == "overwrite")
              .mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
