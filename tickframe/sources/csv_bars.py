"""Delivered bars as the vendor sends them: CSV files with the vendor's column names.

Columns are found by their header in each file, whatever their order or case. One file
holds one delivery (a session, a backfill or a correction), so a file is read whole by
one task and many files are read side by side. The same conversion serves a batch read
and a stream of arriving files.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import parse_number
from tickframe.operators.frames import snake_case
from tickframe.sources.tables import BARS_SCHEMA

TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in BARS_SCHEMA.names])


def parse_file(content: bytes, path: str) -> pa.Table:
    """All rows of one delivered file as text columns of the bars table. An empty field
    is NULL, a quoted empty one is an empty text; further columns are ignored."""
    if not content.strip():
        return pa.table({name: pa.array([], pa.string()) for name in BARS_SCHEMA.names})
    header = csv.open_csv(io.BytesIO(content), parse_options=csv.ParseOptions(newlines_in_values=True)).schema.names
    found = {snake_case(name): name for name in header}
    missing = [name for name in BARS_SCHEMA.names if name not in found]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    options = csv.ConvertOptions(column_types=dict.fromkeys(header, pa.string()), null_values=[""], strings_can_be_null=True,
                                 quoted_strings_can_be_null=False, include_columns=[found[name] for name in BARS_SCHEMA.names])
    table = csv.read_csv(io.BytesIO(content), parse_options=csv.ParseOptions(newlines_in_values=True), convert_options=options)
    return table.rename_columns(BARS_SCHEMA.names)


def bars_from_files(files: DataFrame) -> DataFrame:
    """Bars from rows of (path, content), a batch or a stream. A price or volume that is
    not a number is NULL."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                yield from parse_file(content.as_py(), path.as_py()).to_batches(max_chunksize=50_000)

    def typed(field: T.StructField) -> F.Column:
        if isinstance(field.dataType, T.DoubleType):
            return parse_number(field.name)
        if isinstance(field.dataType, T.LongType):
            return F.coalesce(F.col(field.name).try_cast("long"), parse_number(field.name).cast("long"))
        return F.col(field.name).try_cast(field.dataType)

    text = files.select("path", "content").mapInArrow(parse, TEXT_SCHEMA)
    return text.select(*[typed(field).alias(field.name) for field in BARS_SCHEMA])


def read_csv_bars(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files below ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
    return bars_from_files(files.load(folder))


def stream_csv_bars(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The CSV files below ``folder`` as a stream, in the order of their arrival."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bars_from_files(files.load(folder))
