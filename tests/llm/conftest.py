"""Fixtures of the text operators: small rows built by each test."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    (1, "One short line."), (2, None), (3, ""), (4, " \n\t "), (5, "One short line."),
    (6, "Ünï – cödé 日本 😀 text\nwith two lines"), (7, "word " * 3000), (None, "a row without a key"),
    (8, "x" * 5000), (9, "tab\tand  two spaces , and \x1c a separator"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: NULLs, empty and long texts, repeated texts, and columns whose
    names the operators use themselves."""
    rows = [(key, text, "en", "s", 0, 7, 7.0) for key, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_tokens int, part int, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
