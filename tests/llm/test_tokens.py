"""Token counts, token ids and token files against the tokenizer libraries."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm.token_counts import ChunkedCounter, token_counts
from tickframe.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from tickframe.llm.token_ids import IdEncoder

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = st.text(st.sampled_from("ab e the of\n\t  日本①😀.é'123<|>") | st.characters(exclude_categories=["Cs"]), max_size=400)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_spliced_counts_equal_whole_encoding(text):
    counter = ChunkedCounter.shared = getattr(ChunkedCounter, "shared", None) or ChunkedCounter(PIECES, 40, 4)
    assert counter.count(text) == len(counter.encoder.encode(text))


@pytest.mark.parametrize("text", ["a" * 5000, " " * 3000, "日" * 3000, "①" * 2000, "the of " * 2000])
def test_texts_without_a_safe_boundary_widen_the_overlap(text):
    counter = ChunkedCounter(PIECES, 50, 5)
    assert counter.count(text) == len(counter.encoder.encode(text))


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_looked_up_ids_equal_the_library(text):
    encoder = IdEncoder.shared = getattr(IdEncoder, "shared", None) or IdEncoder(BYTES, cache=50)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_looked_up_ids_of_accented_and_marked_words():
    encoder = IdEncoder(BYTES, cache=50)
    letters = [chr(k) for k in range(0xA0, 0x180)]
    for text in ["x " + " ".join(f"a{c}b {c} {c}. {c}{c}, {c}'s {c}.{c}" for c in letters), "I can't. No? d'été: Ünï; it's! a.b a.. A1.",
                 "one <|endoftext|> two x<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_of_odd_rows(odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {tuple(r) for r in token_counts(odd_docs, PIECES, limit=100, chunk=1000).collect()}
    want = {(k, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for k, t in ODD_TEXTS}
    assert got == want
    assert token_counts(no_docs, PIECES).count() == 0


def test_token_files_return_every_document(spark, odd_docs, no_docs):
    library = Tokenizer.from_file(BYTES)
    files = write_token_files(odd_docs, BYTES, end_id=2, frame_ids=100)
    got = [tuple(r) for r in read_token_files(files).orderBy("start").collect()]
    start, want = 0, []
    for key, text in sorted(ODD_TEXTS, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert [r.doc_id for r in read_token_files(files, [6, 8]).orderBy("doc_id").collect()] == [6, 8]
    assert read_token_files(write_token_files(no_docs, BYTES, end_id=2)).count() == 0


def test_reader_expands_only_the_frames_of_a_document_and_checks_them():
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, 2, frame_ids=10)
    documents = [np.arange(n) for n in (3, 25, 0, 40, 2)]
    for key, ids in enumerate(documents):
        writer.add(key, ids)
    writer.close()
    reader = TokenFileReader(io.BytesIO(sink.getvalue()))
    assert reader.ids(4).tolist() == [0, 1] and reader.expanded == 1
    assert [ids.tolist() for _, _, ids in reader.select()] == [d.tolist() for d in documents]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(sink.getvalue()), read_across_frames=True).read()
    assert np.frombuffer(whole, "<u2").tolist() == np.concatenate(documents).tolist()
    damaged = bytearray(sink.getvalue())
    damaged[12] ^= 1  # deliberately corrupted for this test
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFileReader(io.BytesIO(bytes(damaged))).ids(0)
