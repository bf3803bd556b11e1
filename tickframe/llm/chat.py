"""Conversations as token streams for training, with a mask of what to learn.

The template is ``<s>``, then for each turn ``[INST]role[/INST]text</s>``. Control
strings are single reserved ids, spliced between segments that are encoded on their
own, so no text can produce one. A text that spells a control string, or one of the
tokenizer's own special strings, gets a backslash inside it (``[\\INST]``), which also
keeps the formatted string readable back. Where a text begins and ends in its conversation's stream follows from the running sum of
segment lengths, and the spans of assistant texts are the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import per_worker, stored
from tickframe.llm.token_ids import IdEncoder

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
STREAM = "conv_id long, start long, ids binary, loss_start long, loss_end long"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, n_tokens long, loss_tokens long")


@lru_cache
def _spelled(controls: tuple[str, ...], least: int) -> re.Pattern:
    """Any control string with at least ``least`` backslashes after its first character."""
    return re.compile("|".join(rf"{re.escape(c[0])}\\{{{least},}}{re.escape(c[1:])}" for c in controls if len(c) > 1))


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """Put one more backslash into every control string, escaped ones included."""
    return _spelled(controls, 0).sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """What :func:`escape` made ``text`` from."""
    return _spelled(controls, 1).sub(lambda m: m[0][0] + m[0][2:], text)


class ChatCodec:
    """Encodes turns and reads streams back. Reserved ids follow the vocabulary's last."""

    def __init__(self, tokenizer_file: str):
        self.encoder = IdEncoder(tokenizer_file)
        first = self.encoder.tokenizer.get_vocab_size()
        self.ids = {control: np.array([first + k], "<u4") for k, control in enumerate(CONTROLS)}
        self.controls = {first + k: control for k, control in enumerate(CONTROLS)}
        special = self.encoder.tokenizer.get_added_tokens_decoder()
        self.escaped = (*CONTROLS, *sorted({token.content for token in special.values()} - set(CONTROLS)))

    def turn(self, role: str, text: str, opens: bool) -> tuple[np.ndarray, int, int]:
        """Ids of a turn, and where its text begins and ends among them."""
        segments = [self.ids["<s>"]] * opens + [self.ids["[INST]"], self._plain(role), self.ids["[/INST]"],
                                                self._plain(text), self.ids["</s>"]]
        ends = np.cumsum([len(segment) for segment in segments])
        return np.concatenate(segments), int(ends[-3]), int(ends[-2])

    def _plain(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.encode(escape(text, self.escaped)), "<u4")

    def strings(self, ids: np.ndarray) -> list[str]:
        """The stream's control strings and the (escaped) texts between them."""
        out, start = [], 0
        for at in [*np.flatnonzero(ids >= min(self.controls)).tolist(), len(ids)]:
            if at > start:
                out.append(self.encoder.tokenizer.decode(ids[start:at].tolist(), skip_special_tokens=False))
            if at < len(ids):
                out.append(self.controls[int(ids[at])])
            start = at + 1
        return out


def chat_streams(conversations: DataFrame, tokenizer_file: str, learn: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one row per turn in order.

    ``start`` is the turn's place in its conversation's token stream, ``ids`` holds
    little-endian unsigned 32-bit integers, and ``loss_start``/``loss_end`` span the
    text of the role to ``learn`` (NULL for others). NULL roles and texts count as
    empty; turns with one number follow each other by role and text; repeated rows
    are all kept; further columns are ignored. A conversation of any length streams
    through its task one turn at a time.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, current, length, new = per_worker(ChatCodec, tokenizer_file), None, 0, True
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "role", "text")), strict=True):
                opens, new = new or conv != current, False
                length, current = 0 if opens else length, conv
                ids, start, end = codec.turn(role, text, opens)
                spans = (length + start, length + end) if role == learn else (None, None)
                rows.append((conv, length, ids.tobytes(), *spans))
                length += len(ids)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(list(zip(*rows, strict=True)) or [()] * 5, kinds, strict=True)],
                                  ["conv_id", "start", "ids", "loss_start", "loss_end"])

    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(assemble, STREAM)


def read_chat_streams(streams: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read streams back: per conversation its turns, and the text under the loss mask.

    Digests are SHA-256 in lower-case hex, of role, line end, text, line end for each
    turn, and of all learned texts in a row. Characters are code points.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, state = per_worker(ChatCodec, tokenizer_file), None

        def finished(state: list) -> tuple:
            return (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), *state[5:])

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["start"] == 0:
                    if state is not None:
                        done.append(finished(state))
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
                ids = np.frombuffer(row["ids"], "<u4")
                parts = codec.strings(ids)
                at = parts.index("[INST]")
                close = parts.index("[/INST]")
                role, text = (unescape("".join(part), codec.escaped) for part in (parts[at + 1:close], parts[close + 1:-1]))
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    span = ids[row["loss_start"] - row["start"]:row["loss_end"] - row["start"]]
                    learned = unescape("".join(codec.strings(span)), codec.escaped)
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                    state[7] += len(span)
                state[5] += sum(map(len, parts))
                state[6] += len(ids)
            yield _digests(done)
        yield _digests([finished(state)] if state is not None else [])

    return (streams.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInArrow(read, DIGEST))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in DIGEST.split(", ")]
    kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(list(zip(*rows, strict=True)) or [()] * len(names), kinds, strict=True)], names)


def formatted_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, store the streams, and return what reads back from them."""
    return read_chat_streams(stored(chat_streams(conversations, tokenizer_file), "chat-streams"), tokenizer_file)
