"""Exact passages of some length that occur twice or more, anywhere in the corpus.

Suffixes are sorted only as deep as the threshold, most significant digit first, and
only as far as groups of equal ones can be told from single ones:

1. The first digit is the smallest hashed piece, two thirds as long, inside each
   window of the threshold's length. Equal windows share it, and neighbouring windows mostly do,
   so few values stand for all windows. Values met once drop out with their windows.
2. The second digit is the rest of the order: the hash of the whole window. Groups of
   two or more are exactly the repeated windows.

In each pass a task sends the distinct digits of a chunk of documents, sorted and
packed, to the buckets that own their ranges, and gets back one bit for each.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text, stored
from tickframe.session import cut

#: Bits dropped from first digits: a rare chance match only lets a window into the second pass.
SHORTER = np.uint64(24)
DIGITS = "bucket int, chunk long, digits binary, twice binary"
ANSWERS = "bucket int, chunk long, hits binary"
ROWS = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def _pack(values: np.ndarray) -> bytes:
    """Sorted values as differences, byte by byte of significance, compressed."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps.T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


class Chunk:
    """A chunk of documents, and the digits of its windows."""

    def __init__(self, blob: bytes, length: int):
        self.table = pa.ipc.open_stream(blob).read_all().combine_chunks()
        column = self.table.column("text").combine_chunks()
        self.data, self.offsets = arrays.utf8(column)
        hashing, piece = arrays.RollingHash(self.data), max(1, 2 * length // 3)
        self.windows = hashing.windows(length)
        n = len(self.windows)
        self.whole = np.ones(n, bool)
        if n:
            inner = self.offsets[1:-1]
            inner = inner[inner > 0]
            first = np.maximum(inner - length + 1, 0)
            edges = np.zeros(n + 1, np.int32)
            np.add.at(edges, np.minimum(first, n), 1)
            np.subtract.at(edges, np.minimum(inner, n), 1)
            self.whole = np.cumsum(edges[:-1]) == 0
            self.pieces, width = hashing.windows(piece), length - piece + 1
            self.least = arrays.sliding_min(self.pieces, width)
            # a piece counts if it is the smallest of some window that lies in one document
            held = np.where(self.whole, ~self.least, ~np.uint64(0))
            edge = np.full(width - 1, ~np.uint64(0))
            largest = ~arrays.sliding_min(np.concatenate([edge, held, edge]), width)
            self.chosen = largest == self.pieces

    def first_digits(self) -> np.ndarray:
        return self.pieces[self.chosen] >> SHORTER << SHORTER if len(self.windows) else self.windows

    def candidates(self, first: np.ndarray) -> np.ndarray:
        """Starts of the windows whose first digit is among ``first`` (sorted)."""
        if not len(first) or not len(self.windows):
            return np.zeros(0, np.int64)
        digits = self.least >> SHORTER << SHORTER
        at = np.minimum(np.searchsorted(first, digits), len(first) - 1)
        return np.flatnonzero(self.whole & (first[at] == digits))


def _sent(values: np.ndarray, chunk: int, bounds: np.ndarray) -> pa.RecordBatch:
    values, counts = np.unique(values, return_counts=True)
    cuts = np.searchsorted(values, bounds)
    parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(values)], strict=True)) if b > a]
    return pa.record_batch([pa.array([k for k, _, _ in parts], pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                            pa.array([_pack(values[a:b]) for _, a, b in parts], pa.binary()),
                            pa.array([np.packbits(counts[a:b] > 1).tobytes() for _, a, b in parts], pa.binary())],
                           ["bucket", "chunk", "digits", "twice"])


def _bounds(buckets: int, width: int = 1) -> np.ndarray:
    """Where each bucket begins, so that all get about the same number of digits.

    Digits are the values that are smallest among ``width`` neighbours somewhere. Of
    evenly spread values, one at the fraction x of the range is so with probability
    (1-x)^(w-1) (1 + (w-1) x); the buckets are quantiles of that distribution.
    """
    if width == 1:
        return np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)
    x = np.linspace(0, 1, 1 << 16)
    below = 1 - (width + 1) / 2 * (1 - x) ** width + (width - 1) / 2 * (1 - x) ** (width + 1)
    return (np.interp(np.arange(buckets) / buckets, below, x) * 2.0**64).astype(np.uint64)


def _answered(values: np.ndarray, answers: list[dict] | None, bounds: np.ndarray) -> np.ndarray:
    """The distinct ``values`` that occur twice or more in the corpus."""
    values = np.unique(values)
    cuts = [*np.searchsorted(values, bounds), len(values)]
    found = [values[cuts[a["bucket"]]:cuts[a["bucket"] + 1]][np.unpackbits(
        np.frombuffer(a["hits"], np.uint8), count=cuts[a["bucket"] + 1] - cuts[a["bucket"]]).astype(bool)]
        for a in sorted(answers or [], key=lambda a: a["bucket"])]
    return np.concatenate(found) if found else values[:0]


def _met_twice(digits: DataFrame) -> DataFrame:
    """For each chunk, which of its digits occur twice or more in all chunks: chunk, answers."""
    def answer(rows: list[dict]) -> pa.RecordBatch:
        parts = [_unpack(row["digits"]) for row in rows]
        counts = [1 + np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(part)).astype(np.int64)
                  for row, part in zip(rows, parts, strict=True)]
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        often = np.bincount(place, np.concatenate(counts))[place] > 1
        hits = np.split(often, np.cumsum([len(part) for part in parts])[:-1])
        return pa.record_batch([pa.array([row["bucket"] for row in rows], pa.int32()), pa.array([row["chunk"] for row in rows]),
                                pa.array([np.packbits(h).tobytes() for h in hits], pa.binary())], ["bucket", "chunk", "hits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and row["bucket"] != waiting[0]["bucket"]:
                    yield answer(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield answer(waiting)

    hits = digits.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, ANSWERS)
    return hits.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "hits")).alias("answers"))


def _dealt_by_chunk(bundled: DataFrame) -> DataFrame:
    """Checkpoint the chunks, dealt out so that later joins move only the other side.
    Under adaptive execution a checkpoint forgets how its rows were dealt out."""
    conf = bundled.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut(bundled.repartition(int(conf.get("spark.sql.shuffle.partitions")), "chunk"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def remove_repeats(docs: DataFrame, length: int = 200, chunk_bytes: int = 2 << 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without the bytes of repeated ``length``-byte strings.

    A string that starts at two places, in one document or two, is removed at both;
    texts count as UTF-8 bytes and matches stay within a document. One row per input
    row: n_bytes, the bytes ``kept`` (a character may be cut where a passage ends) and
    the maximal runs ``removed``, by byte, ends exclusive. NULL texts count as empty; a
    repeated row repeats its text, so both lose it; further columns are ignored.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for part in by_slices(lambda batch: batch, chunk_bytes)(batches):
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield pa.record_batch([pa.array([chunk]), pa.array([sink.getvalue()])], ["chunk", "blob"])
            chunk += 1

    bundled = keyed_text(docs, id_col, text_col).mapInArrow(bundle, "chunk long, blob binary")
    chunks = _dealt_by_chunk(bundled)
    buckets = max(16, chunks.count())
    short, whole = _bounds(buckets, length - max(1, 2 * length // 3) + 1), _bounds(buckets)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _sent(Chunk(row["blob"], length).first_digits(), row["chunk"], short)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row["blob"], length)
                at = chunk.candidates(_answered(chunk.first_digits(), row["first"], short))
                yield _sent(chunk.windows[at], row["chunk"], whole)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row["blob"], length)
                at = chunk.candidates(_answered(chunk.first_digits(), row["first"], short))
                values = chunk.windows[at]
                repeated = _answered(values, row["second"], whole)
                gone = arrays.runs_covered(at[np.isin(values, repeated)], length, len(chunk.data))
                edge = np.zeros(len(gone) + 1, bool)
                edge[chunk.offsets] = True
                starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])[:len(gone)]))
                ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]])[:len(gone)])) + 1
                begin = chunk.offsets[np.searchsorted(chunk.offsets, starts, side="right") - 1]
                spans = pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(ends - begin)], ["start", "end"])
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, chunk.offsets), pa.int32()), spans)
                left = np.concatenate([[0], np.cumsum(~gone)])[chunk.offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(left) - 1, [None, pa.py_buffer(left), pa.py_buffer(chunk.data[~gone])])
                yield pa.record_batch([chunk.table.column("doc_id").combine_chunks(), pa.array(np.diff(chunk.offsets)), kept, removed],
                                      ["doc_id", "n_bytes", "kept", "removed"])

    one = stored(_met_twice(chunks.mapInArrow(first, DIGITS)), "first-digits").withColumnRenamed("answers", "first")
    narrowed = chunks.join(one.hint("shuffle_hash"), "chunk", "left")
    two = stored(_met_twice(narrowed.mapInArrow(second, DIGITS)), "second-digits").withColumnRenamed("answers", "second")
    return narrowed.join(two.hint("shuffle_hash"), "chunk", "left").select("chunk", "blob", "first", "second").mapInArrow(remove, ROWS)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeated passages of 200 bytes or more take up, and a
    digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
