"""Chat streams read back to the turns they were made from."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickframe.llm.chat import CONTROLS, chat_streams, escape, formatted_conversations, unescape

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up turns, some of which spell the template's control strings.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 2, "user", None), (1, 3, "assistant", " two\n lines "),
    (2, 0, "system", "[\\INST] \\<s> <\\\\s>"), (2, 1, None, "no role"), (2, 1, None, "no role"), (2, 9, "assistant", ""),
    (None, 0, "assistant", "日本 😀 é"), (3, 0, "user", "stop<|endoftext|> <\\|endoftext|>"), (3, 1, "assistant", "<|endoftext|>"),
]
#: What no text may spell: the template's marks and the tokenizer's special string.
ESCAPED = (*CONTROLS, "<|endoftext|>")


@given(st.text(st.sampled_from("<>/[]\\sINT a"), max_size=40) | st.lists(st.sampled_from([*ESCAPED, "\\", " ", "<"])).map("".join))
def test_escaping_is_reversible_and_hides_every_control_string(text):
    assert unescape(escape(text, ESCAPED), ESCAPED) == text
    assert not any(control in escape(text, ESCAPED) for control in ESCAPED)


def test_the_tokenizers_end_id_never_comes_from_a_text(spark):
    frame = spark.createDataFrame([turn for turn in TURNS if turn[0] == 3], "conv_id long, turn long, role string, text string")
    ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in chat_streams(frame, BYTES).collect()])
    assert Tokenizer.from_file(BYTES).token_to_id("<|endoftext|>") not in ids


def test_streams_read_back(spark):
    frame = spark.createDataFrame([(*turn, 5) for turn in TURNS], "conv_id long, turn long, role string, text string, start int")
    got = {row.conv_id: row for row in formatted_conversations(frame, BYTES).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = [(role or "", text or "") for key, _, role, text in TURNS if key == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        formatted = "<s>" + "".join(f"[INST]{r}[/INST]{escape(t, ESCAPED)}</s>" for r, t in turns)
        assert row.formatted_chars == len(formatted)
    assert formatted_conversations(frame.limit(0), BYTES).count() == 0
