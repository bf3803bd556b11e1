"""Exact token counts of whole documents, however long they are.

Encoding time and memory of one huge text are kept flat by encoding overlapping
chunks. Two neighbouring chunks are spliced at a position inside their overlap
where both begin a token and which no merge can ever cross: no vocabulary piece
holds the two characters beside it next to each other. The count on either side
is then that of the whole text. An overlap without such a position is widened,
in the worst case until one chunk holds the whole text.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.tables import by_slices, documents, keyed_text, per_worker, tokenizer_path

MODEL = "piece_bpe_32k.model"
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
GAP = "▁"


class ChunkedCounter:
    """Counts the tokens of texts with one sentencepiece model."""

    def __init__(self, model_file: str, chunk: int = 32_768, overlap: int = 256):
        self.encoder = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.encoder.piece_size())
        pieces = [self.encoder.id_to_piece(i) for i in ids
                  if not (self.encoder.is_control(i) or self.encoder.is_byte(i) or self.encoder.is_unknown(i))]
        self.joined = {piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1)}

    def short(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.encoder.encode(texts, num_threads=1, return_type="numpy")]

    def _begins(self, text: str, start: int, end: int) -> list[int]:
        """Where each token of ``text[start:end]`` begins in ``text``."""
        spans = self.encoder.encode(text[start:end], return_type="proto").pieces
        part = np.frombuffer(text[start:end].encode(), np.uint8)
        character = np.cumsum((part & 0xC0) != 0x80) - 1 + start
        return [int(character[s.begin]) if s.begin < len(part) else end for s in spans]

    def _splice(self, text: str, left: list[int], right: list[int], start: int, end: int) -> int | None:
        """A proven common boundary in ``text[start:end]``, the one nearest its middle."""
        common = sorted(set(left).intersection(right), key=lambda p: abs(2 * p - start - end))
        return next((p for p in common if start < p < end
                     and text[p - 1:p + 1].replace(" ", GAP) not in self.joined), None)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return self.short([text])[0]
        start, end, done, total = 0, self.chunk, 0, 0  # the ``total`` tokens before ``done`` are counted
        left = self._begins(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin, stop = end - overlap, min(end + self.chunk, len(text))
                if begin <= start:  # no position in the whole left chunk: double it
                    stop = min(2 * end - start, len(text))
                    end, left = stop, self._begins(text, start, stop)
                    break
                right = self._begins(text, begin, stop)
                cut = self._splice(text, left, right, max(begin, done), end)
                if cut is not None:
                    total += bisect.bisect_left(left, cut) - bisect.bisect_left(left, done)
                    start, end, done, left = begin, stop, cut, right
                    break
                overlap *= 2
        return total + len(left) - bisect.bisect_left(left, done)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, chunk: int = 32_768,
                 overlap: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows included; a NULL text counts as empty
    (no tokens), a NULL key stays NULL. Further columns of ``docs`` are ignored.
    ``chunk`` and ``overlap`` are in characters and never change a count.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = per_worker(ChunkedCounter, model_file, chunk, overlap)
        texts = batch.column("text").to_pylist()
        short = [text for text in texts if len(text) <= chunk]
        found: Iterator[int] = iter(counter.short(short) if short else [])
        tokens = pa.array([next(found) if len(text) <= chunk else counter.count(text) for text in texts], pa.int64())
        return pa.record_batch([batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                                tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return keyed_text(docs, id_col, text_col).mapInArrow(by_slices(count), SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, flagging those beyond a 4,096-token context."""
    return token_counts(documents(spark, folder), tokenizer_path(MODEL))
