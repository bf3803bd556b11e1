"""Web archives: pages as WARC records, written once per payload, and a reader that
splits archives of any size into byte ranges.

Each record is a gzip member of its own. A task that reads a range looks for the
first member beginning in it, follows the members from there, and owns every record
that begins inside, to its end. No index and no other task is needed.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import stored
from tickframe.llm.token_files import _storage
from tickframe.session import run_folder, table_path

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Deflate can hold bytes as they are, but no more than this many in one piece.
LONGEST_STORED = 65_535
FILES = "path string, bytes long, records long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------

def _header_value(text: str) -> str:
    """``text`` on one line: control characters as percent escapes."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record(page_id: int | None, url: str | None, payload: bytes, payload_bytes: int, sha1: bytes,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without one that
    names the response holding the same payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    name = f"uuid:{uuid.uuid4()}" if page_id is None else f"x-page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def with_first_copy(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` (page_id, payload, sha1, ...) with ``first_id``: the smallest page_id
    that has the same payload, NULL if the payload is unique or below ``min_bytes``.

    Payloads that hold over a thousandth of all copies each are at most a thousand, so
    they are broadcast; their rows then take no part in the shuffled join, where one
    task would get all copies of a payload.
    """
    repeated = stored(pages.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
                      .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1"), "repeated-payloads")
    common = F.col("copies") > (repeated.agg(F.sum("copies")).first()[0] or 0) / 1000
    few = repeated.where(common).select("sha1", F.col("first_id").alias("common_id"), F.lit(True).alias("common"))
    many = repeated.where(~common).select(F.col("sha1").alias("key"), "first_id")
    key = F.when(F.col("common").isNull(), F.col("sha1")).otherwise(F.concat_ws(" ", "sha1", "page_id"))
    joined = pages.join(F.broadcast(few), "sha1", "left").withColumn("key", key).join(many, "key", "left")
    return joined.withColumn("first_id", F.coalesce("common_id", "first_id")).drop("key", "common", "common_id")


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: str | None = None) -> DataFrame:
    """Write one WARC record per row; returns the archives: path, bytes, records.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest key is a response and the others revisit it; smaller payloads are always
    responses. A NULL payload counts as empty. If the smallest key is repeated, each of
    its rows is a response; rows without a key revisit one that has a key, if there is
    one. Further columns are ignored; an empty table gives no archive. ``date`` is the
    capture date of all records (now, if not given). A task that runs again writes an
    archive of its own, and only archives listed here count.
    """
    folder = folder or run_folder(pages.sparkSession, "web-archives")
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    marked = with_first_copy(keyed.withColumn("sha1", F.sha1("payload")), min_bytes)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = marked.select("page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
                         F.octet_length("payload").alias("payload_bytes"), F.unhex("sha1").alias("sha1"),
                         refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, size, count = None, 0, 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if sink is None:
                    storage, at = _storage(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    storage.create_dir(at.rsplit("/", 1)[0], recursive=True)
                    sink = storage.open_output_stream(at, compression=None)
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(record(*values, date)) + packer.flush()
                sink.write(member)
                size, count = size + len(member), count + 1
        if sink is not None:
            sink.close()
            yield pa.record_batch([pa.array([f"{folder}/{at.rsplit('/', 1)[1]}"]), pa.array([size]),
                                   pa.array([count])], ["path", "bytes", "records"])

    return stored(rows.mapInArrow(write, FILES), "web-archive-list")


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------

class ArchiveReader:
    """Records of one archive by byte range; ``source`` is a seekable file."""

    def __init__(self, source, size: int, block: int = 4 << 20):
        self.source, self.size, self.block = source, size, block
        self.base, self.kept = 0, memoryview(b"")

    def _bytes(self, at: int, n: int = 1 << 16) -> memoryview:
        """Up to ``n`` bytes from ``at`` on, fewer only at the end of the file."""
        n = min(n, self.size - at)
        if not self.base <= at <= at + n <= self.base + len(self.kept):
            self.source.seek(at)
            self.base, self.kept = at, memoryview(self.source.read(max(n, self.block)))
        return self.kept[at - self.base:at - self.base + n]

    def _member(self, at: int) -> tuple[bytes, int]:
        """The content of the gzip member at ``at``, and where the next one begins."""
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            chunk = self._bytes(at)
            if not len(chunk):
                raise ValueError(f"the archive ends inside the record before byte {at}")
            parts.append(inflate.decompress(chunk))
            at += len(chunk) - len(inflate.unused_data)
        return b"".join(parts), at

    def _is_record(self, at: int) -> bool:
        """Whether a record of this archive begins at ``at``.

        Gzip magic also occurs by chance, and in payloads that are archives themselves.
        The first kind does not inflate to a WARC header. The second ends within
        LONGEST_STORED bytes, so the members from a true beginning go on for longer, or
        to the end of the file.
        """
        end = at
        while end < self.size and end - at <= LONGEST_STORED:
            try:
                if not zlib.decompressobj(31).decompress(self._bytes(end), 5) == b"WARC/":
                    return False
                end = self._member(end)[1]
            except (zlib.error, ValueError):
                return False
        return True

    def first_record(self, start: int, end: int) -> int | None:
        """Where the first record that begins in [start, end) begins."""
        while 0 < start < end:
            chunk = bytes(self._bytes(start))
            hit = chunk.find(GZIP_MAGIC)
            if hit < 0:
                start += max(1, len(chunk) - len(GZIP_MAGIC) + 1)
            elif start + hit < end and self._is_record(start + hit):
                return start + hit
            else:
                start += hit + 1
        return start if start < end else None

    def records(self, start: int = 0, end: int | None = None) -> Iterator[tuple[dict[str, str], bytes]]:
        """Header fields (lower-case names) and block of each record that begins in [start, end)."""
        end = self.size if end is None else min(end, self.size)
        at = self.first_record(start, end)
        while at is not None and at < end:
            content, at = self._member(at)
            head, _, rest = content.partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            yield fields, rest[:int(fields["content-length"])]


def _page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parsed(fields: dict[str, str], block: bytes) -> tuple:
    """A row of RECORDS. A revisit has no payload here; its size and digest are those of
    the payload it stands for. A payload that does not match its digest is an error."""
    kind, digest, length, payload = fields["warc-type"], fields.get("warc-payload-digest"), None, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        found = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        length = int(found[1]) if found else None
    digest = digest and digest.removeprefix("sha1:")
    if kind == "revisit":
        payload = None
    elif digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
    return (_page_of(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind,
            _page_of(fields.get("warc-refers-to")), length if payload is None else len(payload), digest, payload)


def read_archives(files: DataFrame, split_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """All records of the archives listed in ``files`` (path, bytes), one row each.

    Archives are read in ranges of ``split_bytes``, so one large archive is shared by
    many tasks. ``payloads=False`` leaves the payload column NULL.
    """
    last: Column = F.greatest(F.col("bytes") - 1, F.lit(0))
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(split_bytes).cast("long"))).alias("start"))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                storage, at = _storage(row["path"])
                with storage.open_input_file(at) as source:
                    rows, held = [], 0
                    for fields, block in ArchiveReader(source, row["bytes"]).records(row["start"], row["start"] + split_bytes):
                        found = parsed(fields, block)
                        rows.append(found if payloads else (*found[:-1], None))
                        held += len(found[-1] or b"") if payloads else 0
                        if len(rows) == 5000 or held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, each payload once, and read them back."""
    archives = write_archives(spark.read.parquet(table_path(folder, "pages")))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
