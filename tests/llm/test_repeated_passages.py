"""Removed passages against a brute-force search for repeated strings."""

from __future__ import annotations

import hashlib
import io
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm.repeated_passages import Chunk, _bounds, document_repeats, remove_repeats


def brute(texts: list[bytes], length: int) -> list[tuple[int, bytes, list[tuple[int, int]]]]:
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        edges = [k for k, (a, b) in enumerate(pairwise([False, *gone, False])) if a != b]
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), kept, list(zip(edges[::2], edges[1::2], strict=True))))
    return out


def check(spark, rows, length, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeats(frame, length, **options).collect())
    want = brute([(text or "").encode() for _, text in rows], length)
    assert got == sorted((key, *row) for (key, _), row in zip(rows, want, strict=True))


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(2)
    def word() -> str:
        return "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))

    passages = [" ".join(word() for _ in range(n)) for n in (15, 18, 22, 30, 60)]
    rows = []
    for key in range(60):
        parts = [rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.4 else " ".join(word() for _ in range(20))
                 for _ in range(rng.randint(1, 5))]
        rows.append((key, " ".join(parts)))
    rows += [(60, rows[0][1]), (61, "ab" * 70), (62, "x" * 79), (63, "x" * 80), (64, "x" * 81), (65, "abcde" * 17), (66, None), (67, "")]
    check(spark, rows, 80, chunk_bytes=700)
    check(spark, [(1, "xyz" * 30)], 80)


def test_listed_documents_carry_digests_of_what_is_kept(spark, scratch_dir):
    passage = "".join(random.Random(5).choice("abcdefgh") for _ in range(250))
    rows = [(1, f"one {passage} two"), (2, f"{passage}X{passage}"), (3, "three")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch_dir, "repeats", "documents.parquet"))
    got = sorted(tuple(r) for r in document_repeats(spark, os.path.join(scratch_dir, "repeats")).collect())
    assert got == [(key, size, gone, spans, hashlib.sha256(left).hexdigest()) for key, size, gone, spans, left in (
        (1, 258, 250, 1, b"one  two"), (2, 501, 500, 2, b"X"), (3, 5, 0, 0, b"three"))]


def test_buckets_share_the_digits_evenly():
    rows = pa.table({"doc_id": [0], "text": [random.Random(1).randbytes(150_000).hex()]})
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_table(rows)
    digits = np.unique(Chunk(sink.getvalue(), 200).first_digits())
    for buckets in (16, 100):
        share = np.diff([*np.searchsorted(digits, _bounds(buckets, 68)), len(digits)]) * buckets / len(digits)
        assert share.min() > 0.5 and share.max() < 1.5


def test_odd_rows(spark, no_docs):
    check(spark, [(k or 0, t) for k, t in ODD_TEXTS], 80)
    assert remove_repeats(no_docs).count() == 0
