"""Small helpers that every text operator shares: reading the input columns,
writing a step's rows to the shared folder, and checking arguments."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import run_folder, table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(folder, "documents"))


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text (NULL read as empty), under fixed names, so that
    no further column of the input can clash with those an operator adds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared storage and read it
    back. Later steps then neither repeat the work nor lose it with an executor."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def by_slices(function: Callable[[pa.RecordBatch], pa.RecordBatch], max_bytes: int = 1 << 20
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``function`` to slices of the incoming batches that hold at most
    ``max_bytes`` (or one row), so that its working arrays stay small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
            waiting = [(at, min(step, batch.num_rows - at)) for at in range(0, batch.num_rows, step)][::-1]
            while waiting:
                at, rows = waiting.pop()
                part = batch.slice(at, rows)
                if rows > 1 and part.nbytes > 2 * max_bytes:
                    waiting += [(at + rows // 2, rows - rows // 2), (at, rows // 2)]
                    continue
                yield function(part)
    return run


def per_worker(build: Callable, *args):
    """``build(*args)``, made once in each worker process. Spark ships this
    package's functions by value, so what a module keeps is gone after a task."""
    kept = vars(sys.modules.setdefault("_tickframe_worker", types.ModuleType("_tickframe_worker")))
    key = f"{build.__qualname__}{args}"
    if key not in kept:
        kept[key] = build(*args)
    return kept[key]
