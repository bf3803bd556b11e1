"""Web archives: round trips, revisits, and every split of an archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from tickframe.llm.web_archives import ArchiveReader, read_archives, record, write_archives

#: Made-up pages: repeated and empty payloads, a page without a key, a clashing column.
PAGES = [(5, "http://a.example/1", "same"), (3, "http://a.example/2\r\nX: y", "same"), (9, None, "same"), (1, "u", None),
         (2, "u", ""), (4, "u", "ünï 😀 " * 4000), (None, "u", "only here"), (None, "u", "same"), (-8, "u", "\r\n\r\nWARC/1.1\r\n")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "x", 0) for row in PAGES], "page_id long, url string, html string, sha1 string, key int")


@pytest.mark.parametrize("min_bytes", [0, 1, 5])
def test_each_payload_is_written_once(pages, min_bytes):
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and r.payload.decode())
           for r in read_archives(write_archives(pages, min_bytes=min_bytes), split_bytes=200).collect()}
    want = set()
    for key, _, text in PAGES:
        size = len((text or "").encode())
        firsts = [k for k, _, other in PAGES if (other or "") == (text or "") and k is not None]
        first = min(firsts, default=None) if size >= min_bytes else None
        revisit = first is not None and first != key
        want.add((key, size, digest(text), "revisit" if revisit else "response", first if revisit else None,
                  None if revisit else text or ""))
    assert {(*row[:5], row[5] or ("" if row[3] == "response" else None)) for row in got} == want
    assert len(want) == len(PAGES)


def test_urls_stay_on_one_line_and_empty_tables_give_nothing(pages):
    urls = {r.page_id: r.url for r in read_archives(write_archives(pages)).collect()}
    assert urls[3] == "http://a.example/2%0D%0AX: y" and urls[9] is None and urls[1] == "u"
    files = write_archives(pages.limit(0))
    assert files.count() == 0 and read_archives(files).count() == 0


def archive_of(payloads: list[bytes], level: int = 6) -> bytes:
    return b"".join(gzip.compress(record(k, "u", p, len(p), hashlib.sha1(p).digest(), None, "2020-01-01T00:00:00Z"), level)
                    for k, p in enumerate(payloads))


def test_any_split_gives_each_record_once():
    rng = random.Random(4)
    inner = archive_of([rng.randbytes(300) for _ in range(8)])  # an archive kept as it is inside a record
    payloads = [rng.randbytes(900), inner, b"\x1f\x8b\x08" * 50, inner * 40, b"", rng.randbytes(70_000), inner]
    for level in (0, 6):
        data = archive_of(payloads, level)
        for split in (len(data), 50_021, 9_973, 1_009):
            found = []
            for start in range(0, len(data), split):
                reader = ArchiveReader(io.BytesIO(data), len(data), block=1000)
                found += [fields["warc-record-id"] for fields, _ in reader.records(start, start + split)]
            assert found == [f"<urn:x-page:{k}>" for k in range(len(payloads))], (level, split)


def test_a_damaged_payload_is_an_error():
    data = archive_of([b"text"])
    broken = bytearray(data)
    broken[-6] ^= 1
    with pytest.raises(Exception, match="incorrect data check|inside the record"):
        list(ArchiveReader(io.BytesIO(bytes(broken)), len(broken)).records())
    with pytest.raises(ValueError, match="inside the record"):
        list(ArchiveReader(io.BytesIO(data[:-9]), len(data) - 9).records())
