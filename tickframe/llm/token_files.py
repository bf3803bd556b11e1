"""Token-id files that are read document by document.

A file is a row of independent zstandard frames of at most ``frame_ids`` token
ids each, then a skippable frame with the index of documents, then a trailing
seek table in the public zstandard seekable format: the sizes of every frame and
a checksum of its content. Any zstandard tool expands the whole file; a reader
of some documents expands only the frames that hold them and checks each one.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import documents, keyed_text, per_worker, stored, tokenizer_path
from tickframe.llm.token_ids import IdEncoder
from tickframe.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
#: Magic numbers of a skippable frame, of the seek table's frame and of its footer.
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER, HEAD = "<III", "<IBI", "<II"
FILES = "part int, path string, documents long, tokens long"
ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another; ``width`` is the bytes of one id (2 or 4)."""

    def __init__(self, sink: io.IOBase, width: int = 4, frame_ids: int = 1 << 17):
        self.sink, self.width, self.size = sink, width, frame_ids * width
        self.waiting, self.frames = bytearray(), []
        self.keys: list[int | None] = []
        self.lengths: list[int] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids))
        self.waiting += ids.astype(f"<u{self.width}").tobytes()
        while len(self.waiting) >= self.size:
            self._frame(bytes(self.waiting[:self.size]))
            del self.waiting[:self.size]

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        if self.waiting:
            self._frame(bytes(self.waiting))
        missing = np.array([key is None for key in self.keys], np.uint8)
        keys = np.array([key or 0 for key in self.keys], "<i8")
        index = self.compressor.compress(bytes([self.width]) + struct.pack("<Q", len(keys)) + missing.tobytes()
                                         + keys.tobytes() + np.array(self.lengths, "<i8").tobytes())
        self.sink.write(struct.pack(HEAD, INDEX_MAGIC, len(index)) + index)
        entries = [*self.frames, (struct.calcsize(HEAD) + len(index), 0, _checksum(b""))]
        table = b"".join(struct.pack(ENTRY, *entry) for entry in entries) + struct.pack(FOOTER, len(entries), 0x80, FOOTER_MAGIC)
        self.sink.write(struct.pack(HEAD, SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Random access to the documents of one file; ``expanded`` counts the frames it opened."""

    def __init__(self, source: io.IOBase):
        self.source, self.expanded = source, 0
        source.seek(-struct.calcsize(FOOTER), io.SEEK_END)
        count, _, magic = struct.unpack(FOOTER, source.read(struct.calcsize(FOOTER)))
        if magic != FOOTER_MAGIC:
            raise ValueError("no seek table at the end of the token file")
        source.seek(-struct.calcsize(FOOTER) - count * struct.calcsize(ENTRY), io.SEEK_END)
        *self.frames, index = struct.iter_unpack(ENTRY, source.read(count * struct.calcsize(ENTRY)))
        self.at = [0, *np.cumsum([f[0] for f in self.frames], dtype=np.int64).tolist()]
        self.ends = np.cumsum([f[1] for f in self.frames], dtype=np.int64).tolist()
        source.seek(self.at[-1] + struct.calcsize(HEAD))
        data = zstandard.ZstdDecompressor().decompress(source.read(index[0] - struct.calcsize(HEAD)))
        self.width, (n,) = data[0], struct.unpack_from("<Q", data, 1)
        missing = np.frombuffer(data, np.uint8, n, 9)
        keys = np.frombuffer(data, "<i8", n, 9 + n)
        self.keys = [None if gone else key for gone, key in zip(missing.tolist(), keys.tolist(), strict=True)]
        self.lengths = np.frombuffer(data, "<i8", n, 9 + 9 * n)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self._frame = lru_cache(maxsize=2)(self._expand)

    def _expand(self, k: int) -> bytes:
        self.source.seek(self.at[k])
        data = zstandard.ZstdDecompressor().decompress(self.source.read(self.frames[k][0]))
        if len(data) != self.frames[k][1] or _checksum(data) != self.frames[k][2]:
            raise ValueError(f"frame {k} of the token file is damaged")
        self.expanded += 1
        return data

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` in the file."""
        begin, end = (int(x) * self.width for x in self.starts[position:position + 2])
        parts, k = [], bisect_right(self.ends, begin)
        while begin < end:
            first = self.ends[k] - self.frames[k][1]
            parts.append(self._frame(k)[begin - first:end - first])
            begin, k = self.ends[k], k + 1
        return np.frombuffer(b"".join(parts), f"<u{self.width}")

    def select(self, keys: Iterable[int | None] | None = None) -> Iterator[tuple[int, int | None, np.ndarray]]:
        """(position, key, ids) of the documents with one of ``keys``, by default of all."""
        wanted = None if keys is None else set(keys)
        for position, key in enumerate(self.keys):
            if wanted is None or key in wanted:
                yield position, key, self.ids(position)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      frame_ids: int = 1 << 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending key order.

    Returns one row per file, in order: part, path, documents, tokens. A NULL text
    counts as empty (only the end id); NULL keys come first; repeated rows are all
    kept; further columns are ignored; an empty table gives no file. A task that
    runs again writes a file of its own, and only files listed here count.
    """
    folder = folder or run_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = per_worker(IdEncoder, tokenizer_file), None
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if out is None:
                    part = TaskContext.get().partitionId()
                    storage, at = _storage(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst")
                    storage.create_dir(at.rsplit("/", 1)[0], recursive=True)
                    sink = storage.open_output_stream(at, compression=None)
                    out = TokenFileWriter(sink, width, frame_ids)
                    path = f"{folder}/{at.rsplit('/', 1)[1]}"
                ids = np.frombuffer(encoder.encode(text), "<u4")
                out.add(key, np.append(ids, np.uint32(end_id)))
        if out is not None:
            out.close()
            sink.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([path]), pa.array([len(out.keys)]),
                                   pa.array([sum(out.lengths)])], ["part", "path", "documents", "tokens"])

    ordered = keyed_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), "token-file-list").orderBy("part")


def read_token_files(files: DataFrame, keys: Iterable[int] | None = None) -> DataFrame:
    """One row per document in the listed files, by default of all documents: its
    key, the ids of all documents before it, its own ids and their CRC-32."""
    wanted = None if keys is None else set(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                storage, at = _storage(row["path"])
                with storage.open_input_file(at) as source:
                    reader = TokenFileReader(source)
                    found = [(key, row["before"] + int(reader.starts[k]), len(ids),
                              zlib.crc32(ids.astype("<u4").tobytes())) for k, key, ids in reader.select(wanted)]
                columns = list(zip(*found, strict=True)) or [()] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInArrow(read, ROWS)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files with end id 2, and read them back."""
    files = write_token_files(documents(spark, folder), tokenizer_path(TOKENIZER), end_id=2)
    return read_token_files(files)
