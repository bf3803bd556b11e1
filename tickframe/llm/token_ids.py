"""Byte-level BPE ids of whole texts, as packed little-endian unsigned 32-bit integers.

The tokenizer's pre-tokenizer never joins a word to the space that follows it, so
a text is encoded space by space and the ids of recurring words are looked up
instead of encoded again. The library's own pre-tokenizer and model supply them.
"""

from __future__ import annotations

import os
import re
from array import array
from sys import byteorder

from tokenizers import Tokenizer

#: A space that no word follows joins the white space beside it.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Letters of western languages, and perhaps one mark: always a pre-token each.
ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(f"([A-Za-z{ACCENTED}]+)([.,;:!?]?)").fullmatch


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if byteorder == "big":
        out.byteswap()
    return out.tobytes()


class _Pieces(dict):
    """Packed ids by pre-token; stops growing at ``limit`` entries."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        self.tokenize, self.limit = tokenizer.model.tokenize, limit

    def __missing__(self, piece: str) -> bytes:
        ids = _packed([token.id for token in self.tokenize(piece)])
        if len(self) < self.limit:
            self[piece] = ids
        return ids


class _Words(dict):
    """Packed ids by word, the space before it included; stops growing at ``limit`` entries."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        self.split, self.limit = tokenizer.pre_tokenizer.pre_tokenize_str, limit
        self.pieces = _Pieces(tokenizer, 2 * limit)
        self.spelling = str.maketrans({letter: self.split(letter)[0][0] for letter in ACCENTED})

    def __missing__(self, word: str) -> bytes:
        pieces = self.pieces
        if plain := PLAIN_WORD(word):
            letters, mark = plain.groups()
            if not word.isascii():
                letters = letters.translate(self.spelling)
            ids = pieces["Ġ" + letters] + (pieces[mark] if mark else b"")
        else:
            ids = b"".join([pieces[piece] for piece, _ in self.split(" " + word)])
        if len(self) < self.limit:
            self[word] = ids
        return ids


class IdEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Texts with irregular white space, or with the string of an added token, go
    through the library whole. ``cache`` bounds the words that are kept.
    """

    def __init__(self, tokenizer_file: str, cache: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = [content for content in added if content]
        self.word = _Words(self.tokenizer, cache).__getitem__

    def encode(self, text: str) -> bytes:
        first, space, rest = text.partition(" ")
        if not space or LOOSE_SPACE.search(text) or any(content in text for content in self.added):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        head = _packed(self.tokenizer.encode(first, add_special_tokens=False).ids) if first else b""
        return head + b"".join(map(self.word, rest.split(" ")))
