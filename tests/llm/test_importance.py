"""Importance resampling against a direct evaluation, row by row."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm.importance import crc32, resample, weights


def runs(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Word count and buckets of a text, by the definition."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


def drawn(rows: list[tuple[int | None, str | None]], target: list[str | None], percent: int, min_words: int, longest: int) -> set:
    s, t = (Counter(b for text in texts for b in runs(text, longest)[1]) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in s}
    out = []
    for key, text in rows:
        n, buckets = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        out.append((n >= min_words, key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    out.sort(key=lambda r: (not r[0], -r[4], r[1] is None, r[1] or 0))
    last = percent * sum(r[0] for r in out) // 100
    return {(*r[1:], k if k <= last else None) for k, r in enumerate(out, 1)}


@pytest.mark.parametrize(("percent", "min_words", "longest"), [(10, 20, 1), (50, 3, 3), (100, 0, 2)])
def test_draw_equals_the_definition(spark, percent, min_words, longest):
    rng = random.Random(8)
    words = [rng.choice(["ab", "Straße", "x9", "été", "zz", "日本"]) + str(rng.randint(0, 40)) for _ in range(300)]
    texts = [rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(400)]
    rows = [*enumerate(texts), *((k + 1000, text) for k, text in ODD_TEXTS if k)]
    target = [" ".join(rng.choices(words[:50], k=30)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, rank int, part int")
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words, longest)
    assert {tuple(r) for r in got.collect()} == drawn(rows, target, percent, min_words, longest)


def test_odd_rows(odd_docs, no_docs):
    got = resample(odd_docs, no_docs, percent=100, min_words=1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(drawn(ODD_TEXTS, [], 100, 1, 1), key=str)
    assert resample(no_docs, odd_docs).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 69), st.integers(0, 9_999), st.integers(1, 700)), max_size=30), st.integers(0, 2**32))
def test_weights_from_bit_planes_are_plain_sums(entries, seed):
    gains = np.random.default_rng(seed).integers(-20_000, 20_000, 10_000)
    rows, buckets = (np.repeat([e[k] for e in entries], [e[2] for e in entries]).astype(np.int64) for k in (0, 1))
    want = np.zeros(70, np.int64)
    np.add.at(want, rows, gains[buckets])
    assert weights(rows, buckets, 70, gains).tolist() == want.tolist()


@given(st.lists(st.binary(max_size=80), min_size=1, max_size=20))
def test_crc32_equals_the_library(parts):
    ends = np.cumsum([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    assert crc32(data, ends - [len(p) for p in parts], ends).tolist() == [zlib.crc32(p) for p in parts]
